"""Point-in-time fraud ring and account takeover features from the user-device graph just before each payment."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, max_by, struct

from txnrisk.functions.clock import MICROSECOND, shift_timestamp
from txnrisk.functions.numbers import to_indicator
from txnrisk.operators.graph import RING_DEVICE_CARDS, SHARED_DEVICE_CARDS
from txnrisk.operators.joins import asof_join
from txnrisk.operators.running import RunningAggregate, with_running_aggregates
from txnrisk.sources.workspace import materialize


def compute_point_in_time_degrees(
    payments_df: DataFrame,
    user: str = "user_id",
    device: str = "device_id",
    key: str = "transaction_id",
    time: str = "event_ts",
    label: str = "is_fraud",
) -> DataFrame:
    """Return each payment's key and time, with its user and device degrees in the graph of all earlier payments.

    An edge takes the label of its latest payment, with ties broken by the greatest key; only a label of 1 counts
    as fraud. Rather than building a graph per payment, each payment is converted to a delta and the deltas are
    accumulated over time. Null and previously unseen nodes have degree 0.
    """
    is_fraud = to_indicator(col(label).eqNullSafe(1))
    df = payments_df.select(key, time, user, device, is_fraud).toDF(
        "key", "time", "user", "device", "fraud"
    )
    edges_df = df.where(col("user").isNotNull() & col("device").isNotNull())
    edge_states_df = materialize(
        edges_df.groupBy("user", "device", "time").agg(
            max_by("fraud", "key").alias("fraud")
        )
    )
    previous_state_agg = {"previous": RunningAggregate(F.max, struct("time", "fraud"))}
    deltas_df = materialize(
        with_running_aggregates(
            edge_states_df,
            ["user", "device"],
            ["time"],
            previous_state_agg,
            include_current=False,
        )
        .withColumn("new_edges", to_indicator(col("previous").isNull()))
        .withColumn("new_frauds", col("fraud") - coalesce("previous.fraud", lit(0)))
        .where("new_edges != 0 OR new_frauds != 0")
    )
    device_totals_df = _compute_running_totals(
        deltas_df, "device", {"device_degree": "new_edges", "fraud_edges": "new_frauds"}
    )
    df = materialize(
        asof_join(df, device_totals_df, "device", "time", ["since"]).drop("since")
    )
    df = asof_join(
        df,
        _compute_running_totals(deltas_df, "user", {"user_degree": "new_edges"}),
        "user",
        "time",
        ["since"],
    )
    device_degree = col("device_degree")
    return df.fillna(0, ["device_degree", "user_degree", "fraud_edges"]).select(
        col("key").alias(key),
        col("time").alias(time),
        device_degree,
        "user_degree",
        (col("fraud_edges") / greatest(device_degree, lit(1))).alias(
            "device_fraud_rate"
        ),
        to_indicator(device_degree > SHARED_DEVICE_CARDS).alias("is_shared_device"),
        to_indicator(device_degree > RING_DEVICE_CARDS).alias("is_ring_member"),
    )


def _compute_running_totals(
    deltas_df: DataFrame, node_col: str, delta_cols: Mapping[str, Column | str]
) -> DataFrame:
    """Compute each node's running totals, effective from one microsecond after each change (``since``)."""
    grouped = deltas_df.groupBy(
        node_col, shift_timestamp("time", MICROSECOND).alias("since")
    )
    summed_df = materialize(
        grouped.agg(*(F.sum(delta).alias(name) for name, delta in delta_cols.items()))
    )
    return materialize(
        with_running_aggregates(
            summed_df,
            [node_col],
            ["since"],
            {name: RunningAggregate(F.sum, col(name)) for name in delta_cols},
        )
    )
