"""Parquet tables with atomic batch commits.

Each batch is a regular Spark write to its own subdirectory, and becomes visible only when a new manifest
version lists it. Nothing is overwritten, so an interrupted job leaves the table unchanged and is safe to
retry. The writer compacts small batches incrementally, so the manifest stays small and neither reads
nor writes list the table directory. Concurrent writers are not supported.
"""

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from txnrisk.functions.clock import utc_date
from txnrisk.session import get_parallelism
from txnrisk.sources import storage
from txnrisk.sources.tables import create_local_dataframe

# Number of same-level batches compacted into one batch of the next level. Tiering limits write amplification.
MERGE_FACTOR = 8

Chunks = Sequence[str | date] | None

_BATCH = "batch"
_CHUNK = "chunk"
_REMOVED = "_removed"
_BULK_LEVEL = 100
_MAX_RETAINED_LABELS = 64


class _Batch(NamedTuple):
    name: str
    level: int
    chunks: list[str]


class _Manifest(NamedTuple):
    version: int
    batches: list[_Batch]
    labels: list[str]


@dataclass(frozen=True)
class AppendTable:
    """An append-only table.

    If ``chunk_column`` is set, files are partitioned into chunks by applying ``chunk_of`` (the UTC date by
    default) to that column. If ``order`` is set, each batch is clustered by those columns within its partitions.
    """

    spark: SparkSession
    path: str
    schema: str
    chunk_column: str | None = None
    chunk_of: Callable[[str], Column] = utc_date
    order: Sequence[Column] = ()

    def append(self, df: DataFrame, once: str | None = None) -> None:
        """Append rows. ``once`` is an idempotency key: the write is skipped if a recent batch used the same key."""
        conformed_df = self._conform(df)
        self._add(self._clustered(conformed_df) if self.order else conformed_df, once)

    def load(self, df: DataFrame) -> None:
        """Bulk load a batch that spans many partitions, such as the initial load."""
        self._add(
            self._clustered(self._conform(df), get_parallelism(self.spark)),
            level=_BULK_LEVEL,
        )

    def read(self, chunks: Chunks = None) -> DataFrame:
        """Read the current snapshot. If ``chunks`` is given, only those partitions are listed and read."""
        return self._read(self._manifest().batches, chunks)

    def chunks_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values that ``df`` would be written to."""
        chunks_df = df.select(self._chunk().alias(_CHUNK)).distinct()
        return [
            chunk for (chunk,) in chunks_df.select(col(_CHUNK).cast("string")).collect()
        ]

    def chunks_from(self, min_chunk: str) -> list[str]:
        """Return the stored partition values that sort at or after ``min_chunk``."""
        return [
            chunk
            for batch in self._manifest().batches
            for chunk in batch.chunks
            if chunk >= min_chunk
        ]

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return storage.exists(self.spark, self._manifest_path(1))

    def compact(self) -> list[str]:
        """Compact all batches into one and return the directories that the latest manifest no longer references."""
        manifest = self._manifest()
        if len(manifest.batches) > 1:
            manifest = self._commit(
                manifest,
                self._clustered(self._read(manifest.batches, None)),
                _BULK_LEVEL,
                kept=[],
            )
        obsolete_batches = set(
            storage.list_partition_values(self.spark, self.path, _BATCH)
        ) - {batch.name for batch in manifest.batches}
        return sorted(map(self._folder, obsolete_batches))

    def _folder(self, batch_name: str) -> str:
        return f"{self.path}/{_BATCH}={batch_name}"

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_manifests/{version:010d}.json"

    def _manifest(self) -> _Manifest:
        """Load the latest manifest. Versions are contiguous, so it can be found by binary search."""

        def is_missing(version: int) -> bool:
            return not storage.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if upper_bound == 1:
            return _Manifest(0, [], [])
        version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        payload = json.loads(
            storage.read_bytes(self.spark, self._manifest_path(version))
        )
        return _Manifest(
            version, [_Batch(*batch) for batch in payload["batches"]], payload["labels"]
        )

    def _chunk(self) -> Column:
        """Return the partition expression in its native type: dates sort much faster than strings with a shared prefix."""
        return self.chunk_of(self.chunk_column)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(
                col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(self.schema)
            )
        )

    def _clustered(self, df: DataFrame, *num_partitions: int) -> DataFrame:
        """Range-partition rows evenly in chunk order, so each task writes few files and skewed chunks are split."""
        if self.chunk_column is None:
            return df
        return df.repartitionByRange(
            *num_partitions,
            self._chunk(),
            *(self.order or [self.chunk_column, df.columns[0]]),
        )

    def _add(self, df: DataFrame, once: str | None = None, level: int = 0) -> None:
        manifest = self._manifest()
        if once in manifest.labels:
            return
        labels = (
            [*manifest.labels, once][-_MAX_RETAINED_LABELS:]
            if once
            else manifest.labels
        )
        manifest = self._commit(
            manifest._replace(labels=labels), df, level, manifest.batches
        )
        while [batch.level for batch in manifest.batches[-MERGE_FACTOR:]] == [
            level
        ] * MERGE_FACTOR:
            merged_df = self._clustered(
                self._merge(manifest.batches[-MERGE_FACTOR:], None)
            )
            level = level + 1
            manifest = self._commit(
                manifest, merged_df, level, manifest.batches[:-MERGE_FACTOR]
            )

    def _commit(
        self, manifest: _Manifest, df: DataFrame, level: int, kept: list[_Batch]
    ) -> _Manifest:
        batch_name = f"{manifest.version + 1:010d}_{uuid.uuid4().hex}"
        writer = df.write
        if self.chunk_column:
            chunked_df = df.withColumn(_CHUNK, self._chunk())
            writer = chunked_df.sortWithinPartitions(
                _CHUNK, *self.order
            ).write.partitionBy(_CHUNK)
        writer.parquet(self._folder(batch_name))
        batch = _Batch(
            batch_name,
            level,
            storage.list_partition_values(self.spark, self._folder(batch_name), _CHUNK),
        )
        new_manifest = _Manifest(manifest.version + 1, [*kept, batch], manifest.labels)
        storage.write_text_atomically(
            self.spark,
            self._manifest_path(new_manifest.version),
            json.dumps(new_manifest._asdict()),
        )
        return new_manifest

    def _scan(self, batches: list[_Batch], chunks: Chunks) -> DataFrame:
        schema = f"{self.schema}, {_REMOVED} boolean, {_BATCH} string, {_CHUNK} string"
        paths = [self._folder(batch.name) for batch in batches]
        if chunks is not None:
            requested_chunks = set(map(str, chunks))
            batch_chunk_pairs = (
                (batch.name, chunk)
                for batch in batches
                for chunk in requested_chunks.intersection(batch.chunks)
            )
            paths = [
                f"{self._folder(batch_name)}/{_CHUNK}={chunk}"
                for batch_name, chunk in batch_chunk_pairs
            ]
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def _merge(self, batches: list[_Batch], chunks: Chunks) -> DataFrame:
        """Merge the given batches into a single equivalent batch."""
        return self._scan(batches, chunks).drop(_BATCH, _CHUNK)

    def _read(self, batches: list[_Batch], chunks: Chunks) -> DataFrame:
        return self._merge(batches, chunks).drop(_REMOVED)


@dataclass(frozen=True, kw_only=True)
class KeyedTable(AppendTable):
    """A merge-on-read table with one row per key. Writes store only changed rows; reads return the latest per key."""

    key: tuple[str, ...]

    def upsert(self, df: DataFrame, once: str | None = None) -> None:
        """Insert or replace rows by key. Keys in ``df`` must be unique. The operation is idempotent."""
        self.append(df, once)

    def replace_where(
        self, df: DataFrame, condition: Column, chunks: Chunks = None
    ) -> None:
        """Replace the rows matching ``condition`` with ``df``. If given, ``chunks`` must cover all matching rows."""
        deleted_df = (
            self.read(chunks).where(condition).join(df, list(self.key), "left_anti")
        )
        changes_df = self._conform(df).unionByName(
            deleted_df.withColumn(_REMOVED, lit(True)), allowMissingColumns=True
        )
        self._add(changes_df)

    def _merge(self, batches: list[_Batch], chunks: Chunks) -> DataFrame:
        recency_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc(_BATCH))
        )
        return (
            self._scan(batches, chunks)
            .withColumn("_age", recency_rank)
            .where("_age = 1")
            .drop("_age", _BATCH, _CHUNK)
        )

    def _read(self, batches: list[_Batch], chunks: Chunks) -> DataFrame:
        df = self._scan(batches[:1], chunks).drop(_BATCH, _CHUNK)
        if len(batches) > 1:
            # The oldest batch is usually by far the largest, so filter it with an anti-join instead of sorting it.
            changed_keys = self._scan(batches[1:], chunks).select(*self.key)
            df = self._newest(batches[1:], chunks).unionByName(
                df.join(changed_keys, list(self.key), "left_anti")
            )
        return df.where(col(_REMOVED).isNull()).drop(_REMOVED)

    def _newest(self, batches: list[_Batch], chunks: Chunks) -> DataFrame:
        """Return the latest row per key. If the key includes ``chunk_column``, single-batch partitions skip deduplication."""
        batch_counts = Counter(chunk for batch in batches for chunk in batch.chunks)
        requested_chunks = set(batch_counts if chunks is None else map(str, chunks))
        single_batch_chunks = {
            chunk for chunk in requested_chunks if batch_counts[chunk] == 1
        }
        if not single_batch_chunks or self.chunk_column not in self.key:
            return self._merge(batches, chunks)
        return (
            super()
            ._merge(batches, sorted(single_batch_chunks))
            .unionByName(
                self._merge(batches, sorted(requested_chunks - single_batch_chunks))
            )
        )
