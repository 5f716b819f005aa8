"""Versioned state for point-in-time lookups of each user's latest velocity window.

The latest window starts in the minute of the user's most recent event, so it contains only that minute's events.
Each message creates a new version of its minute's window, valid from its arrival time. ``latest`` holds the current
version per user. ``history`` holds earlier versions, partitioned by an upper bound on when they were superseded, so
a micro-batch reads only the versions superseded after its earliest request.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    desc,
    flatten,
    lit,
    row_number,
    size,
)

from txnrisk.functions.clock import truncate_to_period, shift_timestamp
from txnrisk.operators.feature_store import WINDOW_COLUMNS
from txnrisk.operators.joins import LookupTable, asof_join
from txnrisk.operators.rollups import VELOCITY_SLIDE, VELOCITY_WINDOW
from txnrisk.operators.timeline import get_max_time, get_time_range
from txnrisk.sources import schemas
from txnrisk.sources.batch_tables import AppendTable, KeyedTable
from txnrisk.sources.workspace import materialize

_WINDOW_VERSION_SCHEMA = (
    f"{schemas.VELOCITY_WINDOWS}, known_at timestamp, from_topic boolean"
)
# A stored window may become valid later than one built from the topic, so each user has a current version per source.
_CURRENT_KEY = ("user_id", "from_topic")
# Higher values in these columns mean a more recent version. Windows from the topic supersede stored ones.
_RECENCY_ORDER_COLUMNS = ("window_start", "from_topic", "txn_count_10m")


@dataclass(frozen=True)
class ServingState:
    """Tables of current and historical window versions."""

    latest: KeyedTable
    history: AppendTable

    @classmethod
    def in_folder(
        cls, spark: SparkSession, base_path: str, stored_windows_df: DataFrame
    ) -> Self:
        """Open the state. On first use, initialize it from the stored windows, each valid from its ``window_end``."""
        array_fields = "categories array<string>, countries array<string>"
        latest = KeyedTable(
            spark,
            f"{base_path}/latest",
            f"{_WINDOW_VERSION_SCHEMA}, {array_fields}",
            key=_CURRENT_KEY,
        )
        history = AppendTable(
            spark,
            f"{base_path}/history",
            f"{_WINDOW_VERSION_SCHEMA}, replaced_by timestamp",
            "replaced_by",
        )
        if not latest.exists():
            versions_df = stored_windows_df.withColumns(
                {"known_at": col("window_end"), "from_topic": lit(False)}
            )
            history.load(
                versions_df.withColumn(
                    "replaced_by", lit(get_max_time(versions_df, "known_at"))
                )
            )
            latest.load(
                _get_latest_versions(versions_df).withColumns(
                    dict.fromkeys(["categories", "countries"], array())
                )
            )
        return cls(latest, history)

    def versions(self, users_df: DataFrame, events_df: DataFrame) -> DataFrame:
        """Return the given users' current versions, plus new versions built from their events and flagged ``is_new``."""
        current_df = materialize(
            LookupTable.of(users_df.distinct(), ["user_id"]).prune(
                self.latest.read(), spread_by="user_id"
            )
        )
        new_versions_df = _build_cumulative_versions(
            events_df, current_df.where("from_topic")
        ).withColumn("is_new", lit(True))
        return materialize(
            current_df.withColumn("is_new", lit(False)).unionByName(new_versions_df)
        )

    def with_window(self, requests_df: DataFrame, versions_df: DataFrame) -> DataFrame:
        """Join each request to the latest window version available as of its ``received_at`` time."""
        min_received_at, _ = get_time_range(requests_df, "received_at")
        superseded_df = self.history.read(
            self.history.chunks_from(str(min_received_at.date()))
        ).where(col("replaced_by") > min_received_at)
        columns = ["user_id", *WINDOW_COLUMNS, "known_at", "from_topic"]
        candidates_df = versions_df.select(*columns).unionByName(
            superseded_df.select(*columns)
        )
        joined_df = asof_join(
            requests_df,
            candidates_df,
            "user_id",
            "received_at",
            _RECENCY_ORDER_COLUMNS,
            known_at="known_at",
        )
        return joined_df.withColumn("total_amount_10m", F.round("total_amount_10m", 2))

    def advance(self, versions_df: DataFrame, batch_label: str) -> None:
        """Commit a micro-batch's new versions. Idempotent for a given ``batch_label``."""
        updated_users = LookupTable.of(
            versions_df.where("is_new").select("user_id").distinct(), ["user_id"]
        )
        if updated_users.size_bytes:
            affected_df = updated_users.prune(versions_df, spread_by="known_at")
            self.history.append(
                affected_df.withColumn(
                    "replaced_by", lit(get_max_time(affected_df, "known_at"))
                ),
                batch_label,
            )
            self.latest.upsert(_get_latest_versions(affected_df), batch_label)


def _get_latest_versions(versions_df: DataFrame) -> DataFrame:
    recency_rank = row_number().over(
        Window.partitionBy(*_CURRENT_KEY).orderBy(*map(desc, _RECENCY_ORDER_COLUMNS))
    )
    return versions_df.withColumn("age", recency_rank).where("age = 1").drop("age")


def _build_cumulative_versions(
    events_df: DataFrame, current_df: DataFrame
) -> DataFrame:
    """Build running totals per user, minute and arrival time, seeded from the current version if its minute matches."""
    window_start = truncate_to_period("event_ts", VELOCITY_SLIDE).alias("window_start")
    increments_df = events_df.groupBy(
        "user_id", window_start, col("arrived_at").alias("known_at")
    ).agg(
        count("*").alias("txn_count_10m"),
        F.sum("amount").alias("total_amount_10m"),
        collect_set("merchant_cat").alias("categories"),
        collect_set("country").alias("countries"),
    )
    seed_df = current_df.select(*increments_df.columns, lit(True).alias("carried"))
    running_window = Window.partitionBy("user_id", "window_start").orderBy(
        desc("carried"), "known_at"
    )

    def collect_running_distinct(array_column: str) -> Column:
        return array_distinct(flatten(collect_set(array_column).over(running_window)))

    running_totals = {
        name: F.sum(name).over(running_window)
        for name in ("txn_count_10m", "total_amount_10m")
    }
    running_totals |= {
        "categories": collect_running_distinct("categories"),
        "countries": collect_running_distinct("countries"),
    }
    cumulative_df = increments_df.unionByName(
        seed_df, allowMissingColumns=True
    ).withColumns(running_totals)
    derived_columns = {
        "known_at": F.max("known_at").over(running_window),
        "window_end": shift_timestamp("window_start", VELOCITY_WINDOW),
        "unique_merchants_10m": size("categories").cast("bigint"),
        "unique_countries_10m": size("countries").cast("bigint"),
        "from_topic": lit(True),
    }
    return (
        cumulative_df.withColumns(derived_columns)
        .where(col("carried").isNull())
        .drop("carried")
    )
