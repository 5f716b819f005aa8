"""Jobs that load the wide card dataset and write its preprocessed table and graph features."""

from collections.abc import Iterable, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    coalesce,
    col,
    expr,
    lit,
    size,
    struct,
)

from txnrisk.functions.features import quoted
from txnrisk.models.card_features import (
    KEY_COLUMN,
    CardPreprocessor,
    get_available_features,
)
from txnrisk.operators.graph import GRAPH_FEATURES, CardGraph, summary
from txnrisk.operators.profiling import narrow, plan_narrowing
from txnrisk.operators.wide import WideTable
from txnrisk.sources import storage
from txnrisk.sources.files import read_dataset, rename_to_standard_columns, write_report
from txnrisk.sources.workspace import write_and_reload


def read_card_files(
    spark: SparkSession,
    transactions_path: str,
    identity_path: str,
    column_mapping: Mapping[str, str] | None = None,
    multiline: bool = True,
) -> WideTable:
    """Read the required transactions data and the optional identity data from Parquet or CSV.

    ``column_mapping`` maps standard column names to source column names where they differ. Disabling
    ``multiline`` lets Spark split a large CSV file across tasks, but fields must not contain line breaks.
    """

    def read_file(path: str) -> DataFrame:
        return rename_to_standard_columns(
            read_dataset(spark, path, multiline), column_mapping
        )

    return WideTable(
        read_file(transactions_path),
        read_file(identity_path) if storage.exists(spark, identity_path) else None,
        KEY_COLUMN,
    )


def with_completeness(wide_table: WideTable) -> DataFrame:
    """Return the joined table with a ``has_identity`` flag and a per-row non-null count, ``filled_cells``.

    Non-null values are counted on each side before the join, so only columns used downstream are shuffled.
    """

    def count_non_null(column_names: Iterable[str]) -> Column:
        not_null_exprs = ", ".join(
            f"{quoted(name)} IS NOT NULL" for name in column_names
        )
        return size(
            array_remove(expr(f"array({not_null_exprs})::array<boolean>"), False)
        )

    main_df = wide_table.main.withColumn(
        "_filled_main", count_non_null(wide_table.main.columns)
    )
    if wide_table.extra is None:
        joined_df = main_df.withColumn("_filled_extra", lit(None).cast("int"))
    else:
        extra_df = wide_table.extra.withColumn(
            "_filled_extra",
            count_non_null(
                name for name in wide_table.extra.columns if name != wide_table.key
            ),
        )
        joined_df = replace(wide_table, main=main_df, extra=extra_df).joined()
    completeness_columns = {
        "has_identity": col("_filled_extra").isNotNull(),
        "filled_cells": col("_filled_main") + coalesce("_filled_extra", lit(0)),
    }
    return joined_df.withColumns(completeness_columns).drop(
        "_filled_main", "_filled_extra"
    )


def prepare_dataset(wide_table: WideTable, output_dir: str) -> DataFrame:
    """Write the cleaned, encoded and downcast table, its feature list and the fitted preprocessor.

    Downcasting runs last so that all features are derived from full-precision values. Returns
    the written table with the key and label cast to fixed, data-independent types.
    """
    spark = wide_table.main.sparkSession
    preprocessor = CardPreprocessor.fit(wide_table)
    prepared_df = write_and_reload(
        narrow(preprocessor.transform(wide_table).joined(), plan_narrowing(wide_table)),
        f"{output_dir}/table",
    )
    preprocessor.save(spark, f"{output_dir}/preparation")
    write_report(
        spark,
        f"{output_dir}/features.json",
        {"features": get_available_features(prepared_df)},
    )
    return prepared_df.withColumns(
        {
            KEY_COLUMN: col(KEY_COLUMN).cast("bigint"),
            "is_fraud": col("is_fraud").cast("int"),
        }
    )


def write_graph_features(transactions: DataFrame, output_dir: str) -> DataFrame:
    """Write and return per-transaction graph features, and write a report of graph and feature statistics."""
    graph = CardGraph.fit(transactions)
    features_df = write_and_reload(
        graph.with_features(transactions).select(KEY_COLUMN, *GRAPH_FEATURES),
        f"{output_dir}/features",
    )
    agg_exprs = (
        struct(avg(name).alias("mean"), F.max(name).alias("max")).alias(name)
        for name in GRAPH_FEATURES
    )
    report = {
        "graph": summary(graph.links).first().asDict(),
        "features": features_df.agg(*agg_exprs).first().asDict(recursive=True),
    }
    write_report(transactions.sparkSession, f"{output_dir}/report.json", report)
    return features_df
