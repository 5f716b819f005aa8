"""Readers and writers for files exchanged with other tools: CSV datasets and JSON reports."""

import json
import logging
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from txnrisk.session import MAX_TASK_CELLS, get_size_limit
from txnrisk.sources import storage

logger = logging.getLogger(__name__)

# RFC 4180 quoting, with Spark's default whitespace trimming disabled.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}
_CSV_LAYOUT = {"lineSep": "\n", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# With the default empty nullValue, the reader also parses a quoted "" as null.
_UNUSED_NULL_MARKER = uuid.uuid4().hex


def rename_to_standard_columns(
    df: DataFrame, column_mapping: Mapping[str, str] | None
) -> DataFrame:
    """Rename columns to the library's standard names, given a standard-to-source mapping of those that differ."""
    source_to_standard = {
        source: name for name, source in (column_mapping or {}).items()
    }
    return (
        df.toDF(*(source_to_standard.get(name, name) for name in df.columns))
        if source_to_standard
        else df
    )


def read_dataset(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read a path ending in ``.parquet`` as Parquet, and any other as CSV with a header and an inferred schema.

    Multiline parsing allows line breaks in fields but makes files non-splittable. For very large files
    without multiline fields, pass ``multiline=False``.
    """
    if not storage.exists(spark, path):
        raise FileNotFoundError(path)
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return spark.read.options(
        **_CSV_DIALECT, inferSchema=True, multiLine=multiline
    ).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files with headers. Nulls become empty fields and empty strings become ``""``.

    Fields may contain line breaks, so the files are not splittable. Each file is therefore sized to fit one task.
    """
    max_rows_per_file = max(
        1, get_size_limit(df.sparkSession, MAX_TASK_CELLS) // len(df.columns)
    )
    df.write.options(
        **_CSV_DIALECT, **_CSV_LAYOUT, maxRecordsPerFile=max_rows_per_file
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of ``write_csv`` losslessly."""
    options = {
        **_CSV_DIALECT,
        **_CSV_LAYOUT,
        "multiLine": "true",
        "nullValue": _UNUSED_NULL_MARKER,
    }
    return spark.read.schema(schema).options(**options).csv(path)


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file or directory."""
    return spark.read.options(**_CSV_DIALECT).csv(path).columns


def write_report(spark: SparkSession, path: str, report: dict[str, Any]) -> None:
    """Write a job report to a new JSON file and log it."""
    storage.write_text(spark, path, json.dumps(report, indent=2) + "\n")
    logger.info("%s: %s", path, report)


def read_report(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON report written by ``write_report``."""
    return json.loads(storage.read_bytes(spark, path))
