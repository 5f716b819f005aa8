"""Heuristic quality rules, run as a short-circuit cascade.

Each rule's cost and selectivity are profiled on a sample. The rules are then ordered by rejections per
second, and each runs only on the texts that passed the earlier ones. The order affects the amount of work
and which rule is reported as the rejection reason, but never whether a text is kept.

Null text is treated as empty, so it is rejected for having too few words. Each row is evaluated on its own
full text, so duplicate rows get the same result.
"""

import time
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, count

from txnrisk.llm.documents import sanitize_text
from txnrisk.llm.text_measures import LazyTextMetrics
from txnrisk.llm.texts import chunks, map_chunks

SAMPLE_ROWS = 2_000


class QualityRule(NamedTuple):
    """A named predicate that returns a boolean mask of the rejected texts in a batch."""

    name: str
    rejects: Callable[[LazyTextMetrics], np.ndarray]


BASE_RULES = (
    QualityRule("too_few_words", lambda metrics: metrics["n_words"] < 10),
    QualityRule(
        "repeated_passages",
        lambda metrics: 100 * metrics["n_repeat_words"] > 20 * metrics["n_words"],
    ),
)
RULES = (
    *BASE_RULES,
    QualityRule(
        "many_symbols", lambda metrics: 10 * metrics["n_symbols"] > metrics["n_words"]
    ),
    QualityRule(
        "repeated_lines",
        lambda metrics: 100 * metrics["dup_line_bytes"] > 20 * metrics["n_bytes"],
    ),
    QualityRule(
        "short_words", lambda metrics: metrics["word_chars"] < 2 * metrics["n_words"]
    ),
    QualityRule(
        "long_words", lambda metrics: metrics["word_chars"] > 20 * metrics["n_words"]
    ),
    QualityRule(
        "few_letters",
        lambda metrics: 100 * metrics["n_letters"] < 40 * metrics["word_chars"],
    ),
    QualityRule(
        "mostly_capitals",
        lambda metrics: 2 * metrics["n_capitals"] > metrics["n_letters"],
    ),
)


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the documents whose ``text`` passes every rule, with their columns unchanged."""
    return docs.where(
        apply_rule_cascade("text", order_rules(docs, rules, sample_rows))[
            "rejected_by"
        ].isNull()
    )


def apply_rule_cascade(
    text: Column | str, rules: Sequence[QualityRule], report: Sequence[str] = ()
) -> Column:
    """Run the rules in the given order.

    Returns a struct of the metrics named in ``report``, which are computed for every text, and
    ``rejected_by``: the name of the first rule that rejects the text, or null.
    """

    def evaluate_chunk(texts: pa.Array) -> pa.StructArray:
        remaining, indices, reasons = (
            LazyTextMetrics(texts),
            np.arange(len(texts)),
            np.full(len(texts), None, object),
        )
        reported_metrics = [pa.array(remaining[name], pa.int64()) for name in report]
        for rule in rules:
            is_rejected = rule.rejects(remaining)
            reasons[indices[is_rejected]] = rule.name
            remaining, indices = remaining.where(~is_rejected), indices[~is_rejected]
        return pa.StructArray.from_arrays(
            [*reported_metrics, pa.array(reasons, pa.string())],
            [*report, "rejected_by"],
        )

    @arrow_udf("".join(f"{name} bigint, " for name in report) + "rejected_by string")
    def apply_rules(texts: pa.Array) -> pa.Array:
        return map_chunks(evaluate_chunk, texts)

    return apply_rules(sanitize_text(text))


def order_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
    report: Sequence[str] = (),
) -> list[QualityRule]:
    """Profile every rule on about ``sample_rows`` documents and order the rules by rejections per second.

    Metrics in ``report`` are computed regardless, so they are excluded from a rule's cost.
    """

    def profile_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            batch["text"][chunk] for batch in batches for chunk in chunks(batch["text"])
        ):
            metrics = LazyTextMetrics(texts)
            precomputed, seconds, rejection_masks = (
                {name: metrics[name] for name in report},
                [],
                [],
            )
            for rule in rules:
                start_time = time.thread_time()
                rejection_masks.append(
                    rule.rejects(LazyTextMetrics(texts, precomputed))
                )
                seconds.append((time.thread_time() - start_time) / len(texts))
            failed_rules = pa.array(
                [np.flatnonzero(row) for row in np.transpose(rejection_masks)],
                pa.list_(pa.int64()),
            )
            yield pa.record_batch(
                {"failed": failed_rules, "seconds": [seconds] * len(texts)}
            )

    if not rules:
        return []
    sample = docs.select(sanitize_text("text").alias("text")).sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    seconds_per_rule = array(
        *(F.sum(col("seconds")[index]) for index in range(len(rules)))
    )
    profiles = sample.mapInArrow(
        profile_rules, "failed array<bigint>, seconds array<double>"
    )
    failure_stats = (
        profiles.groupBy("failed")
        .agg(count("*").alias("texts"), seconds_per_rule.alias("seconds"))
        .collect()
    )
    costs = sum(
        (np.array(row.seconds) for row in failure_stats), np.full(len(rules), 1e-9)
    )
    return [
        rules[index]
        for index in greedy_order(
            {frozenset(row.failed): row.texts for row in failure_stats}, costs
        )
    ]


def greedy_order(
    failure_counts: Mapping[frozenset[int], int], costs: Sequence[float]
) -> list[int]:
    """Order rules greedily, given the number of texts that fail each combination of rules (Babu et al., 2004).

    A rule's rejections count only texts that pass all earlier rules, so when two rules reject the same
    texts, the more expensive one moves to the end. Ties go to the cheaper rule.
    """
    order: list[int] = []
    while len(order) < len(costs):
        rejections = Counter()
        for failed_rules, n_texts in failure_counts.items():
            if failed_rules.isdisjoint(order):
                rejections.update(dict.fromkeys(failed_rules, n_texts))
        priorities = {
            rule: (rejections[rule] / cost, -cost)
            for rule, cost in enumerate(costs)
            if rule not in order
        }
        order.append(max(priorities, key=priorities.get))
    return order
