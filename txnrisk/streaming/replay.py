"""Backfill the velocity store by replaying stored payments through the topic."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_micros

from txnrisk.functions.clock import EPOCH, to_micros
from txnrisk.functions.numbers import floor_div
from txnrisk.operators.messages import to_messages
from txnrisk.operators.timeline import get_time_range
from txnrisk.sources.topics import FolderTopic, KafkaTopic
from txnrisk.sources.workspace import materialize, scratch_scope
from txnrisk.streaming.features import WindowTarget, start_velocity
from txnrisk.streaming.runner import run

REPLAY_STEPS = 3

# A step's window state stays in executor memory until the step ends, so a larger history needs more steps.
_PAYMENTS_PER_CORE_PER_STEP = 400_000
# Windows per state row. At this size, a payment updates at most two state rows instead of ten.
_BUNDLE = 10


def publish_payments(payments: DataFrame, topic: FolderTopic | KafkaTopic) -> None:
    """Publish payments oldest first, so that each user's messages are in event-time order."""
    topic.publish(to_messages(payments.orderBy("event_ts", "transaction_id")))


@scratch_scope()
def replay_history(
    payments: DataFrame,
    topic: FolderTopic | KafkaTopic,
    messages: DataFrame,
    target: WindowTarget,
    checkpoint: str,
    steps: int = REPLAY_STEPS,
) -> None:
    """Publish payments one time interval at a time, running the velocity stream over ``messages`` after each.

    An interval is published only after the previous one has been consumed, so no event in any partition
    falls behind the watermark. The stream must not limit its micro-batch size.
    The history is split into at least ``steps`` intervals of equal length.
    """
    min_ts, max_ts = get_time_range(payments)
    num_cores = payments.sparkSession.sparkContext.defaultParallelism
    steps = max(
        steps, math.ceil(payments.count() / (_PAYMENTS_PER_CORE_PER_STEP * num_cores))
    )
    elapsed_micros = unix_micros("event_ts") - to_micros(min_ts - EPOCH)
    with_step_df = payments.withColumn(
        "_step", floor_div(elapsed_micros, to_micros(max_ts - min_ts) // steps + 1)
    )
    if steps > REPLAY_STEPS:
        # Sorting by step enables data skipping, so each step avoids scanning the full history.
        with_step_df = materialize(with_step_df.sortWithinPartitions("_step"))
    for step in range(steps):
        publish_payments(with_step_df.where(col("_step") == step).drop("_step"), topic)
        run(
            start_velocity(
                messages,
                target,
                checkpoint,
                live=False,
                close_windows=True,
                exact=True,
                bundle=_BUNDLE,
            )
        )
