"""Pack documents into training sequences, splitting only those longer than a sequence (Ding et al., 2024).

The planner in ``cutting_stock`` receives only the histogram of piece lengths. Its plan allocates numbered
slots for each length, and each piece is assigned a slot by its rank among the pieces of that length.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
)

from txnrisk.llm.byte_bpe import ByteBpe
from txnrisk.llm.cutting_stock import Pattern, plan_patterns
from txnrisk.llm.documents import sanitize_text
from txnrisk.llm.texts import concat_ranges, release_memory
from txnrisk.operators.running import RunningAggregate, with_running_aggregates
from txnrisk.sources.tables import create_local_dataframe
from txnrisk.sources.workspace import materialize

SEQUENCE_TOKENS = 1024

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SLOT_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, copies bigint, first_sequence bigint, first_offset bigint"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: ByteBpe, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian uint32).
    Only a document's first piece can be shorter than the capacity. Null text is treated as empty and
    yields just ``end_id``. Every row is processed, even if its id is null or duplicated.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.open()
        for batch in batches:
            for chunk, encoded in encoder.encode(batch["text"]):
                yield _build_piece_batch(
                    batch["doc_id"][chunk], encoded, end_id, capacity
                )
        del encoder
        release_memory()

    return docs.select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    ).mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both gapless from 0, to rows of ``doc_id``, ``piece`` and ``length``.

    Existing columns with those two names are replaced, and all others are preserved. Duplicate rows each
    get their own slot. Raises ``ValueError`` if any length is not between 1 and ``capacity``.
    """
    nested = pieces.drop("sequence_id", "offset").select(struct("*").alias("box"))
    materialized = materialize(nested).select(
        "box", "box.doc_id", "box.piece", "box.length"
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have between 1 and {capacity} tokens."
        )
    # Safe to broadcast: the plan's size is bounded by the capacity and the solver's step, not the number of pieces.
    slots = broadcast(
        create_local_dataframe(
            pieces.sparkSession,
            list(_iter_slots(plan_patterns(histogram, capacity))),
            _SLOT_SCHEMA,
        )
    )

    rank_aggregate = {"rank": RunningAggregate(F.sum, lit(1))}
    ranked = with_running_aggregates(
        materialized,
        ["length"],
        ["doc_id", "piece"],
        rank_aggregate,
        include_current=False,
    ).fillna({"rank": 0})
    assigned = ranked.join(slots, "length").where(
        "first_rank <= rank AND rank < end_rank"
    )
    return assigned.selectExpr(
        "box.*",
        "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids``, ``doc_ids`` and ``lengths`` of its pieces."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def _build_piece_batch(
    doc_ids: pa.Array, encoded: pa.ListArray, end_id: int, capacity: int
) -> pa.RecordBatch:
    token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
    ids = np.insert(
        encoded.flatten().to_numpy().astype("<u4"), np.cumsum(token_counts), end_id
    )
    piece_counts = token_counts // capacity + 1
    first_lengths = token_counts % capacity + 1
    doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.where(piece_indices == 0, first_lengths[doc_indices], capacity)
    starts = first_lengths[doc_indices] + piece_indices * capacity - lengths
    byte_offsets = (ids.itemsize * np.insert(np.cumsum(lengths), 0, 0)).astype(np.int32)
    packed_ids = pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    )
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        starts,
        lengths,
        packed_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def _iter_slots(plan: Counter[Pattern]) -> Iterator[tuple[int, ...]]:
    next_rank, first_sequence = Counter(), 0
    for pattern, n_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, copies in pattern:
            yield length, next_rank[length], next_rank[
                length
            ] + copies * n_sequences, copies, first_sequence, offset
            next_rank[length] += copies * n_sequences
            offset += copies * length
        first_sequence += n_sequences
