"""Monitoring queries over the score log: model quality, service health and business impact."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import ranking, service_metrics
from txnrisk.sources.tables import read_table, stream_table
from txnrisk.sources.workspace import new_output_path
from txnrisk.streaming.metrics import alert_rate_table, start_alert_rate_stream
from txnrisk.streaming.runner import run


def _load_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_log")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average precision of the logged scores, a ranking metric suited to imbalanced fraud labels."""
    return ranking.average_precision(_load_score_log(spark, data_dir))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision-recall curve and cost-benefit trade-off, using each logged score as a threshold."""
    return ranking.precision_recall_curve(_load_score_log(spark, data_dir))


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current and most profitable thresholds, assuming a false negative costs ten false positives."""
    return ranking.threshold_metrics(_load_score_log(spark, data_dir))


def business_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's cost savings and reduction in false positives relative to the legacy rules."""
    return ranking.business_impact(_load_score_log(spark, data_dir))


def canary_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rollout metrics between the canary and stable backends."""
    return service_metrics.compare_backends(_load_score_log(spark, data_dir))


def traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and fraud alerts per minute, with their rates and running totals."""
    return service_metrics.compute_traffic_totals(_load_score_log(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative score histogram over a five-minute window sliding every 15 seconds."""
    return service_metrics.compute_score_histogram(_load_score_log(spark, data_dir))


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency from fixed buckets over a five-minute window sliding every 15 seconds."""
    return service_metrics.compute_latency_quantiles(_load_score_log(spark, data_dir))


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly median and tail latency with a quantile sketch, which unlike fixed buckets has no upper bound."""
    return service_metrics.compute_hourly_latency(_load_score_log(spark, data_dir))


def rolling_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision of fraud alerts over a one-hour window sliding every minute."""
    return service_metrics.compute_rolling_precision(_load_score_log(spark, data_dir))


def sustained_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which high latency or a spike in high scores lasted long enough to fire an alert."""
    return service_metrics.evaluate_alert_rules(_load_score_log(spark, data_dir))


def alert_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the score log into a table of the fraction of high-risk requests per five-minute sliding window."""
    output_dir = new_output_path(spark, "alert_rate_stream")
    table = alert_rate_table(spark, f"{output_dir}/table")
    run(
        start_alert_rate_stream(
            stream_table(spark, data_dir, "score_log"),
            table,
            f"{output_dir}/checkpoint",
            live=False,
        )
    )
    return table.read()
