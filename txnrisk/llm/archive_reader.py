"""Read ZIP-packaged web archives (WACZ) in place, without extracting them.

``read_index`` parses each package's ZIP directory and streams its indexes into a DataFrame of byte ranges,
which can be filtered as usual. ``read_records`` then reads only those ranges, partitioned by offset, so a
package of any size is distributed across tasks. Paths must be absolute, or URIs supported by ``pyarrow.fs``.
"""

import zlib
from collections.abc import Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    conv,
    lit,
    lpad,
    regexp_extract_all,
    sha1,
    struct,
    transform,
    translate,
)
from pyspark.sql.pandas.types import from_arrow_schema

from txnrisk.functions.numbers import floor_div
from txnrisk.llm.archive_index import locate_records
from txnrisk.llm.warc_records import parse_record
from txnrisk.operators.joins import LookupTable
from txnrisk.session import get_parallelism
from txnrisk.sources.workspace import materialize

SPLIT_BYTES = 4 << 20

_TEXT, _NUMBER = pa.string(), pa.int64()
_INDEX_SCHEMA = pa.schema(
    {
        "path": _TEXT,
        "offset": _NUMBER,
        "length": _NUMBER,
        "url": _TEXT,
        "mime": _TEXT,
        "error": _TEXT,
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": _TEXT,
        "offset": _NUMBER,
        "headers": pa.map_(_TEXT, _TEXT),
        "payload": pa.binary(),
        "error": _TEXT,
    }
)
_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "url": "warc-target-uri",
}
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BATCH_ROWS = 10_000


def read_index(packages_df: DataFrame) -> DataFrame:
    """Return one row per indexed record for each distinct, non-null ``path``.

    The columns are ``path``, the record's ``offset`` and ``length`` in the package, ``url``, ``mime`` and
    ``error``. CDXJ and classic CDX indexes are supported. An archive that no index references is scanned in
    place, which returns all its records with a null ``mime``.

    A corrupt directory, index, index line or archive produces a row with an error and no byte range, without
    affecting the other parts. A file that cannot be opened fails the task.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for entries in batched(_read_index_rows(path), _BATCH_ROWS):
                yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)

    paths_df = (
        packages_df.select("path")
        .dropna()
        .repartition(get_parallelism(packages_df.sparkSession), "path")
        .distinct()
    )
    return paths_df.mapInArrow(read_partition, from_arrow_schema(_INDEX_SCHEMA))


def read_records(index_df: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Range-read the record for each row returned by ``read_index``.

    The columns are ``path``, ``offset``, ``headers`` (keyed by lowercase name), ``payload``, ``error``,
    ``record_type``, ``record_id``, ``refers_to`` and ``url``. A corrupt record has an error instead of headers
    and payload. Revisit records have an empty payload; see ``with_original_records``.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for (path, _), split_entries in groupby(entries, itemgetter("path", "split")):
            with _open_input_file(path) as file:
                rows = [
                    row
                    for group in _group_contiguous_entries(split_entries)
                    for row in _read_contiguous_records(file, group)
                ]
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    splits_df = index_df.select(
        "path",
        "offset",
        "length",
        "error",
        floor_div(col("offset"), split_bytes).alias("split"),
    )
    partitioned_df = splits_df.repartition(
        get_parallelism(index_df.sparkSession), "path", "split"
    ).sortWithinPartitions("path", "offset")
    records_df = partitioned_df.mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records_df.withColumns(
        {name: col("headers")[header] for name, header in _HEADER_COLUMNS.items()}
    )


def with_original_records(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Set ``original`` to a struct of ``columns`` from the record referenced by ``refers_to``, or null if unmatched."""
    materialized_df = materialize(records_df.drop("original"))
    referenced_ids_df = materialized_df.select("refers_to").dropna().distinct()
    candidates_df = materialized_df.select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    originals_lookup = LookupTable.of(
        candidates_df.join(referenced_ids_df, "refers_to").dropDuplicates(
            ["refers_to"]
        ),
        ["refers_to"],
    )
    return originals_lookup.attach(materialized_df, spread_by="record_id")


def base32_sha1(content: Column | str) -> Column:
    """Return the SHA-1 digest in uppercase Base32, the encoding used by web archives."""

    def hex_to_base32(hex_chunk: Column) -> Column:
        return translate(
            lpad(conv(hex_chunk, 16, 32), 8, "0"), _BASE32_DIGITS, _BASE32_ALPHABET
        )

    return array_join(
        transform(regexp_extract_all(sha1(content), lit(".{10}"), 0), hex_to_base32), ""
    )


def _open_input_file(path: str) -> pa.NativeFile:
    file_system, location = fs.FileSystem.from_uri(path)
    return file_system.open_input_file(location)


def _read_index_rows(path: str) -> Iterator[dict]:
    with _open_input_file(path) as file:
        yield from (entry | {"path": path} for entry in locate_records(file))


def _group_contiguous_entries(entries: Iterator[dict]) -> list[list[dict]]:
    """Group valid entries with contiguous byte ranges so that each group needs only one read."""
    groups, previous_end = [], None
    for entry in entries:
        if entry["error"] or entry["offset"] != previous_end:
            groups.append([])
        groups[-1].append(entry)
        previous_end = None if entry["error"] else entry["offset"] + entry["length"]
    return groups


def _read_contiguous_records(
    file: pa.NativeFile, entries: list[dict]
) -> Iterator[dict]:
    if entries[0]["error"]:
        yield entries[0]
        return
    start = entries[0]["offset"]
    buffer = file.read_at(sum(entry["length"] for entry in entries), start)
    for entry in entries:
        relative_offset = entry["offset"] - start
        try:
            headers, payload = parse_record(
                buffer[relative_offset : relative_offset + entry["length"]]
            )
            yield entry | {"headers": headers, "payload": payload}
        except (ValueError, OSError, EOFError, zlib.error) as exc:
            yield entry | {"error": repr(exc)}
