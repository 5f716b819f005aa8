"""Readers for the input tables in a data folder. Each is stored as ``<name>.parquet``, either a file or a folder."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnrisk.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using its explicit schema if one is defined."""
    reader = (
        spark.read.schema(schemas.SCHEMAS_BY_TABLE[name])
        if name in schemas.SCHEMAS_BY_TABLE
        else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a stream, processing existing files first and then new files as they arrive."""
    reader = spark.readStream.schema(
        schemas.SCHEMAS_BY_TABLE.get(name) or read_table(spark, data_dir, name).schema
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    # The file stream source rejects a single-file path, but accepts a glob pattern that matches it.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow gives Spark size statistics and launches no tasks."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def repartition_if_few_files(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition an input that has fewer files than cores. Use before work that costs more than a shuffle.

    A streaming DataFrame cannot list its input files, so pass a batch DataFrame as ``like`` to use its file count.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    input_files = (df if like is None else like).inputFiles()
    return df.repartition(num_cores) if 0 < len(input_files) < num_cores else df
