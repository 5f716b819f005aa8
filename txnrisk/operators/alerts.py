"""Group a time series of rule checks into episodes of consecutive breaches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros, when

from txnrisk.operators.running import RunningAggregate, with_running_aggregates
from txnrisk.sources.workspace import materialize


def find_alert_episodes(
    checks_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    breached: Column,
    *aggregates: Column
) -> DataFrame:
    """Return one row per key and run of consecutive ``breached`` checks, with the given aggregates.

    ``pending_at`` is the time of the episode's first check. ``resolved_at`` is the time of the first check after
    the episode, or null if there is none. All checks in an episode share it, so it also serves as the grouping key.
    """
    flagged_df = materialize(
        checks_df.withColumns(
            {"_breached": breached, "_latest_first": -unix_micros(time_col)}
        )
    )
    resolved_at_agg = {
        "resolved_at": RunningAggregate(F.min, when(~col("_breached"), col(time_col)))
    }
    return (
        with_running_aggregates(flagged_df, keys, ["_latest_first"], resolved_at_agg)
        .where("_breached")
        .groupBy(*keys, "resolved_at")
        .agg(F.min(time_col).alias("pending_at"), *aggregates)
    )
