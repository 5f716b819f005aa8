import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts
from txnrisk.llm.byte_bpe import resolve_tokenizer_path
from txnrisk.llm.queries import PIECE_MODEL_FILE, sentence_piece_ids
from txnrisk.llm.sentence_pieces import PieceModel, decode, encode
from txnrisk.sources.tables import read_table


@pytest.fixture(scope="module")
def model():
    return PieceModel.from_file(resolve_tokenizer_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_MODEL_FILE))
    )


def generate_random_strings(fragments, count):
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(count)]


def test_shortest_path_encoding_matches_sentencepiece_bpe(model, library):
    pieces = [
        library.id_to_piece(token_id).replace("▁", " ")
        for token_id in range(len(library))
    ]
    repetitive_texts = [
        f"{affix}{unit * repeats}{affix}"
        for unit in (" ", "a", "=", "ab")
        for repeats in range(70)
        for affix in ("", "x")
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *repetitive_texts,
        *generate_random_strings(pieces, 9000),
        *generate_random_strings(pieces[259:600], 9000),
        "▁a",
        "ta" * 3000,
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_decoding_arbitrary_ids_matches_sentencepiece(model, library):
    rng = random.Random(1)
    token_ids = [0, 1, 2, 28705, 259] * 20 + list(range(400))
    id_sequences = [rng.choices(token_ids, k=rng.randrange(7)) for _ in range(5000)]
    assert model.decode(pa.array(id_sequences, pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids) for ids in id_sequences
    ]
    assert (
        model.decode(
            pa.array([None, [None], [-1], [32000]], pa.list_(pa.int32()))
        ).to_pylist()
        == [None] * 4
    )


def with_normalization_rules(proto):
    proto.normalizer_spec.ParseFromString(
        SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    )
    spec = proto.normalizer_spec
    spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = (
        True
    )
    return proto


def load_model_and_reference(proto, model_dir, user_defined=()):
    for piece in user_defined:
        proto.pieces.add(piece=piece, type=ModelProto.SentencePiece.USER_DEFINED)
    (path := model_dir / "made_up.model").write_bytes(proto.SerializeToString())
    return PieceModel.from_file(path), SentencePieceProcessor(model_file=str(path))


def test_user_defined_pieces_are_not_normalized_or_merged(tmp_path):
    proto = with_normalization_rules(
        ModelProto.FromString(resolve_tokenizer_path(PIECE_MODEL_FILE).read_bytes())
    )
    user_defined = ["<turn>", "<turn>>", "n><t", "\n\n", "ﬁne", "▁qq", "zq", "qzq"]
    model, reference = load_model_and_reference(proto, tmp_path, user_defined)

    texts = generate_random_strings(
        [
            *user_defined,
            *"<>\n  qzﬁ漢",
            "turn",
            "the",
            "ing",
            "e\N{COMBINING ACUTE ACCENT}",
        ],
        6000,
    )
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert set(reference.piece_to_id(user_defined)) <= set(ids.flatten().to_pylist())
    assert model.decode(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]


@pytest.mark.parametrize("user_defined", [(), ("bb", "abb", "bbab", "ﬁb", "漢z")])
def test_unigram_model_with_normalization_and_no_byte_fallback(tmp_path, user_defined):
    rng = random.Random(2)
    proto = with_normalization_rules(ModelProto())
    proto.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for piece in [
        "▁",
        "a",
        "b",
        "f",
        "é",
        "ab",
        "ba",
        "aba",
        "▁a",
        "▁ab",
        "b▁a",
        "fi",
        "fia",
        "aé",
    ]:
        proto.pieces.add(piece=piece, score=-rng.uniform(1, 9))
    proto.pieces.add(piece="aa", score=-1, type=ModelProto.SentencePiece.UNUSED)
    model, reference = load_model_and_reference(proto, tmp_path, user_defined)

    texts = generate_random_strings(
        [*"aabb  \n\tzﬁａ漢\x01", "e\N{COMBINING ACUTE ACCENT}"], 3000
    )
    ids = model.encode(pa.array(texts))
    for actual, expected in zip(ids.to_pylist(), reference.encode(texts), strict=True):
        # Ignore order: segmentations that permute the same pieces have equal scores, up to rounding error.
        assert sorted(actual) == sorted(expected)
    assert model.decode(ids).to_pylist() == [
        reference.decode(reference.encode(text)) for text in texts
    ]


def test_column_encode_decode_round_trip(spark, model):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(0, 400_000)]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts)).withColumn(
        "again", decode(encode("text", model), model)
    )
    assert [row["again"] for row in collect_dicts(docs_df, "doc_id")] == texts
    assert make_documents_df(spark, []).select(encode("text", model)).count() == 0


def test_query_token_ids_match_sentencepiece(spark, odd_data_dir, library):
    texts = [
        row["text"]
        for row in collect_dicts(read_table(spark, odd_data_dir, "documents"), "doc_id")
    ]
    actual = [
        (row["ids"], row["round_trip"])
        for row in collect_dicts(sentence_piece_ids(spark, odd_data_dir), "doc_id")
    ]
    assert actual == [
        (None, None) if text is None else (library.encode(text), True) for text in texts
    ]
