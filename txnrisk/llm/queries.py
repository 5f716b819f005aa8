"""Queries that apply this subpackage's operators to the full tables in a data directory.

Vocabulary files are loaded from the directory specified by ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    crc32,
    floor,
    octet_length,
    raise_error,
    transform,
    when,
)

from txnrisk.llm import (
    archive_reader,
    archive_writer,
    jaccard_join,
    kneser_ney,
    packing,
    perplexity,
    quality_rules,
    sentence_pieces,
    token_counts,
    vector_search,
)
from txnrisk.llm.byte_bpe import ByteBpe, resolve_tokenizer_path
from txnrisk.llm.documents import filter_by_ids
from txnrisk.llm.identifiers import IDENTIFIER_TYPES
from txnrisk.sources.tables import read_table, repartition_if_few_files
from txnrisk.sources.workspace import create_scratch_folder

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2
NUM_NEIGHBOURS = 20
QUERY_ID_STEP = 20
REPORTED_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def train_trusted_model(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a Kneser-Ney language model on the documents labelled ``quality = 1``."""
    return kneser_ney.train(filter_by_ids(docs, labels.where("quality = 1")))


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with the checksum ``ids_crc32``."""
    pieces = packing.tokenize_into_pieces(
        docs,
        ByteBpe.from_file(resolve_tokenizer_path(BYTE_BPE_FILE)),
        END_OF_DOCUMENT_ID,
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under the trusted model and whether it passes its language's threshold."""
    docs = _read_documents(spark, data_dir)
    return perplexity.classify(
        docs, train_trusted_model(docs, read_table(spark, data_dir, "labels"))
    ).drop("text_hash")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th id, with embeddings quantised to steps of 1/64."""

    def quantise(component: Column) -> Column:
        scaled = 64 * component.cast("double")
        return when(F.abs(scaled) < 2.0**62, floor(scaled))

    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", transform("embedding", quantise).alias("vector")
    )
    queries = vectors.where(col("vec_id") % QUERY_ID_STEP == 0)
    return vector_search.top_k(queries, vectors, NUM_NEIGHBOURS, exclude_own_id=True)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its group of exact and near duplicates."""
    return jaccard_join.similar_groups(_read_documents(spark, data_dir))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return each piece's sequence and offset."""
    return pack_with_checksums(_read_documents(spark, data_dir))


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, token count and whether the ids decode to the original text."""
    model = sentence_pieces.PieceModel.from_file(
        resolve_tokenizer_path(PIECE_MODEL_FILE)
    )
    pieces = sentence_pieces.encode_with_round_trip_check("text", model)
    encoded_df = _read_documents(spark, data_dir).select(
        "doc_id", pieces.alias("pieces")
    )
    return encoded_df.select(
        "doc_id", array_size("pieces.ids").cast("bigint").alias("n_tokens"), "pieces.*"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with deduplicated payloads, then read the archives back and return each record's metadata."""
    packages = archive_writer.write_archives(
        repartition_if_few_files(read_table(spark, data_dir, "pages")),
        create_scratch_folder(spark).path,
    )
    validated_type = when(col("error").isNull(), col("record_type")).otherwise(
        raise_error(col("error"))
    )
    records = archive_reader.read_records(archive_reader.read_index(packages)).select(
        col("headers")[archive_writer.PAGE_ID_HEADER.lower()]
        .cast("bigint")
        .alias("page_id"),
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        archive_reader.base32_sha1("payload").alias("payload_digest"),
        validated_type.alias("record_type"),
        "record_id",
        "refers_to",
    )
    resolved_df = archive_reader.with_original_records(
        records, ["page_id", "payload_bytes", "payload_digest"]
    )
    payload_columns = (
        coalesce(f"original.{name}", name).alias(name)
        for name in ("payload_bytes", "payload_digest")
    )
    return resolved_df.select(
        "page_id",
        *payload_columns,
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    docs = _read_documents(spark, data_dir)
    rules = quality_rules.order_rules(docs, report=REPORTED_METRICS)
    verdicts_df = docs.select(
        "doc_id",
        quality_rules.apply_rule_cascade("text", rules, REPORTED_METRICS).alias(
            "verdict"
        ),
    )
    too_short, repetitive = (
        rule.rejects(col("verdict")) for rule in quality_rules.BASE_RULES
    )
    return verdicts_df.select(
        "doc_id",
        *(f"verdict.{name}" for name in REPORTED_METRICS),
        (too_short | repetitive).alias("base_failed"),
        col("verdict.rejected_by").isNull().alias("kept"),
    )


def tokens_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and per-line token counts."""
    tokenizer = ByteBpe.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))
    counts = token_counts.count_tokens(
        "text", token_counts.split_into_sections("text", r"\n"), tokenizer
    )
    counts_df = _read_documents(spark, data_dir).select(
        "doc_id", "lang", "source", counts.alias("counts")
    )
    return counts_df.select("doc_id", "lang", "source", "counts.*")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_few_files(read_table(spark, data_dir, "documents"))
