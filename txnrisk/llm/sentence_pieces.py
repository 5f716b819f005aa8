"""SentencePiece encoding and decoding using a weighted finite-state transducer.

A model is compiled once into a cascade: its normaliser, a lexicon of its pieces with a fallback arc for
unknown characters, and an acceptor that assigns piece weights. In a unigram model the weight is the negated
score; for BPE models see ``merge_order``. Encoding composes each input with the cascade and takes the
shortest path, producing the same ids as the ``sentencepiece`` library. No shuffle is required.

User-defined pieces are not normalised. A unigram model prefers them to all other pieces, while a BPE
model matches them leftmost-longest and never merges them.
"""

from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from sentencepiece import sentencepiece_model_pb2 as model_format

from txnrisk.llm.merge_order import MergeOrder
from txnrisk.llm.normaliser import SPACE_MARK, Normaliser
from txnrisk.llm.texts import (
    encode_by_units,
    map_chunks,
    concat_ranges,
    start_offsets,
    flatten_text_bytes,
)
from txnrisk.llm.transducer import Lexicon, to_code_points, shortest_paths

# In a unigram model, an unknown character scores this much below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
# In a unigram model, a user-defined piece scores this much for each byte after its first.
_USER_DEFINED_BONUS = 0.1
# The smallest code points that need two, three and four bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


class PieceModel(NamedTuple):
    """A compiled unigram or BPE model. It is serialised with the tasks, and its size scales with the vocabulary."""

    normaliser: Normaliser
    lexicon: Lexicon
    user_defined: Lexicon
    merge_order: MergeOrder | None
    costs: np.ndarray
    unknown: int
    byte_ids: np.ndarray
    separable: np.ndarray
    surfaces: pa.Array
    begins_with_space: np.ndarray
    is_control: np.ndarray
    is_user_defined: np.ndarray

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Compile a ``.model`` file on the driver. Raise ``ValueError`` if it uses an unsupported feature."""
        proto = model_format.ModelProto.FromString(Path(path).read_bytes())
        piece_types = proto.SentencePiece
        trainer_spec = proto.trainer_spec
        normaliser_spec = proto.normalizer_spec

        def get_pieces(piece_type: int) -> dict[str, int]:
            return {
                piece.piece: label
                for label, piece in enumerate(proto.pieces)
                if piece.type == piece_type
            }

        labels = get_pieces(piece_types.NORMAL)
        byte_labels = get_pieces(piece_types.BYTE)
        is_bpe = trainer_spec.model_type == trainer_spec.BPE
        if (
            not (is_bpe or trainer_spec.model_type == trainer_spec.UNIGRAM)
            or trainer_spec.treat_whitespace_as_suffix
        ):
            raise ValueError(
                "Only unigram and BPE models that mark a space before its word can be compiled."
            )
        user_defined = get_pieces(piece_types.USER_DEFINED)
        unused = get_pieces(piece_types.UNUSED)
        if (is_bpe and unused) or proto.denormalizer_spec.precompiled_charsmap:
            raise ValueError(
                "Unused BPE pieces and denormalisation rules cannot be compiled."
            )
        if is_bpe and not set("".join(labels)) <= labels.keys():
            raise ValueError("Every character of a BPE piece must be a piece itself.")

        (unknown_id,) = get_pieces(piece_types.UNKNOWN).values()
        byte_ids = (
            [byte_labels[f"<0x{byte:02X}>"] for byte in range(256)]
            if trainer_spec.byte_fallback
            else []
        )
        costs = np.array([-piece.score for piece in proto.pieces])
        costs[unknown_id] = costs[list(labels.values())].max() + _UNKNOWN_PENALTY
        costs[list(user_defined.values())] = [
            _USER_DEFINED_BONUS * (1 - len(piece.encode())) for piece in user_defined
        ]
        merge_order = MergeOrder(labels, -costs) if is_bpe else None
        reachable_pieces = {
            piece: label
            for piece, label in labels.items()
            if not is_bpe or merge_order.reachable[label]
        }
        text_pieces = labels | user_defined | unused
        surfaces = {
            label: piece.replace(SPACE_MARK, " ").encode()
            for piece, label in text_pieces.items()
        }
        surfaces |= {label: bytes([byte]) for byte, label in enumerate(byte_ids)} | {
            unknown_id: trainer_spec.unk_surface.encode()
        }
        whitespace_options = (
            normaliser_spec.remove_extra_whitespaces,
            normaliser_spec.add_dummy_prefix,
            normaliser_spec.escape_whitespaces,
        )
        return cls(
            Normaliser(
                normaliser_spec.precompiled_charsmap, user_defined, *whitespace_options
            ),
            Lexicon(reachable_pieces | user_defined),
            Lexicon(user_defined),
            merge_order,
            costs,
            unknown_id,
            np.array(byte_ids, np.int32),
            _build_piece_boundary_table([*labels, *user_defined]),
            pa.array(
                [surfaces.get(label, b"") for label in range(len(costs))], pa.binary()
            ),
            np.array([piece.piece.startswith(SPACE_MARK) for piece in proto.pieces]),
            np.array([piece.type == piece_types.CONTROL for piece in proto.pieces]),
            np.array(
                [piece.type == piece_types.USER_DEFINED for piece in proto.pieces]
            ),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids. Inputs are split at positions no piece spans, since every path visits them."""
        normalised = map_chunks(self.normaliser.apply, texts.fill_null(""))
        encoded = [
            self._merge_unknown(ids)
            for _, ids in encode_by_units(normalised, self.separable, self._search)
        ]
        combined = pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks()
        return pa.ListArray.from_arrays(
            combined.offsets, combined.values, mask=texts.is_null()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids using the inverted transducer, in which every id has exactly one arc."""
        return pa.array((self._spell(ids.values) for ids in id_lists), pa.string())

    def _search(self, units: pa.Array) -> pa.ListArray:
        code_points, lengths = to_code_points(units)
        segment_lengths = (
            self._cut_at_user_defined(code_points, lengths)
            if self.merge_order
            else lengths
        )
        last_positions, labels = shortest_paths(
            self.lexicon, code_points, segment_lengths, self.unknown, self._weigh
        )
        ids_per_arc = np.ones(len(labels), np.int64)
        is_fallback = (labels == self.unknown) & bool(len(self.byte_ids))
        fallback_chars = code_points[last_positions[is_fallback]]
        ids_per_arc[is_fallback] = (
            np.searchsorted(_UTF8_LENGTH_THRESHOLDS, fallback_chars, "right") + 1
        )
        ids = np.repeat(labels, ids_per_arc)
        utf8 = fallback_chars.tobytes().decode("utf-32-le").encode()
        ids[
            concat_ranges(
                start_offsets(ids_per_arc)[is_fallback], ids_per_arc[is_fallback]
            )
        ] = self.byte_ids[np.frombuffer(utf8, np.uint8)]
        arc_offsets = np.searchsorted(
            last_positions, np.insert(np.cumsum(lengths), 0, 0)
        )
        return pa.ListArray.from_arrays(
            np.insert(np.cumsum(ids_per_arc), 0, 0)[arc_offsets].astype(np.int32), ids
        )

    def _cut_at_user_defined(
        self, code_points: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the segment lengths after splitting each user-defined piece into its own segment."""
        starts, ends, _ = self.user_defined.longest_matches(code_points, lengths)
        return np.diff(
            np.sort(np.concatenate([np.cumsum(lengths), starts, ends])), prepend=0
        )

    def _weigh(self, previous_label: np.ndarray, label: np.ndarray) -> np.ndarray:
        if self.merge_order is None:
            return self.costs[label]
        return np.where(
            self.is_user_defined[label],
            -1,
            self.merge_order.weigh(previous_label, label),
        )

    def _merge_unknown(self, id_lists: pa.ListArray) -> pa.ListArray:
        """Collapse consecutive unknown ids into one, unless byte fallback is enabled."""
        if len(self.byte_ids):
            return id_lists
        ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy()
        follows_unknown = np.insert(ids == self.unknown, 0, False)
        follows_unknown[offsets] = False
        keep_indices = np.flatnonzero((ids != self.unknown) | ~follows_unknown[:-1])
        return pa.ListArray.from_arrays(
            np.searchsorted(keep_indices, offsets).astype(np.int32), ids[keep_indices]
        )

    def _spell(self, ids: pa.Array | None) -> str | None:
        if ids is None or ids.null_count:
            return None
        token_ids = ids.to_numpy()
        if len(token_ids) and not 0 <= token_ids.min() <= token_ids.max() < len(
            self.surfaces
        ):
            return None
        runs = np.split(token_ids, np.flatnonzero(self.is_control[token_ids]))
        return "".join(map(self._spell_run, runs))[self._added_spaces(token_ids) :]

    def _spell_run(self, ids: np.ndarray) -> str:
        raw_bytes = flatten_text_bytes(self.surfaces.take(ids))[0].tobytes()
        try:
            return raw_bytes.decode()
        except UnicodeDecodeError:
            return raw_bytes.decode(errors="surrogateescape").translate(
                _INVALID_BYTE_REPLACEMENTS
            )

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces that come from the normaliser rather than the original text."""
        n_spaces = 0
        for label in (
            ids if self.normaliser.adds_prefix or self.normaliser.trims else ()
        ):
            surface = self.surfaces[label].as_py()
            has_space_prefix = bool(self.begins_with_space[label])
            n_spaces += has_space_prefix
            if surface and not (
                has_space_prefix and surface == b" " and self.normaliser.trims
            ):
                break
        return n_spaces


def encode(text: Column | str, model: PieceModel) -> Column:
    """Encode text as token ids, without BOS or EOS tokens. Null returns null, and empty text an empty array."""

    @arrow_udf("array<int>")
    def encode_pieces(texts: pa.Array) -> pa.Array:
        return model.encode(texts)

    return encode_pieces(make_valid_utf8(text))


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids. Return null if the array is null or contains a null or out-of-vocabulary id.

    Control pieces produce no text, and each fallback byte that is not part of a valid character becomes U+FFFD.
    """

    @arrow_udf("string")
    def decode_pieces(id_lists: pa.Array) -> pa.Array:
        return model.decode(id_lists)

    return decode_pieces(ids)


def encode_with_round_trip_check(text: Column | str, model: PieceModel) -> Column:
    """Return a struct of the token ``ids`` and a ``round_trip`` flag that is true if they decode to the original text."""

    @arrow_udf("ids array<int>, round_trip boolean")
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = model.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, pc.equal(model.decode(ids), texts)], ["ids", "round_trip"]
        )

    return encode_and_decode(make_valid_utf8(text))


def _build_piece_boundary_table(pieces: list[str]) -> np.ndarray:
    """Build a lookup table of the byte pairs that span a character boundary and are never adjacent within a piece."""
    separable = np.ones((256, 256), bool)
    separable[:, 0x80:0xC0] = False
    piece_bytes = np.frombuffer(
        b"\xff".join(piece.encode() for piece in pieces), np.uint8
    )
    separable[piece_bytes[:-1], piece_bytes[1:]] = False
    return separable
