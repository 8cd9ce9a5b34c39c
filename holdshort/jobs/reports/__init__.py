"""Reports on queueing, taxi times, external predictions and logged model runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdshort.jobs.airport import Airport
from holdshort.models import evaluation
from holdshort.plans import outside_scores, queueing, run_reports
from holdshort.session import checkpointed
from holdshort.sources.store import OutputStore


def queue_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long departures queue for their own runway, by local month and by day of year."""
    return queueing.queue_time_profile(Airport(spark, data_dir).main_departures)


def queue_dwell_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each departure's dwell seconds per runway queue, and write them pivoted to one column per queue."""
    wide_tables, long_table = queueing.pivot_dwell_times(
        Airport(spark, data_dir).main_departures, "sample_id"
    )
    store = OutputStore(spark, out_dir)
    for index, table in enumerate(wide_tables):
        store.materialize(f"queue_dwell_{index}" if index else "queue_dwell", table)
    return long_table


def queue_error_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate queueing with taxi time and with the external service's prediction errors, per runway."""
    airport = Airport(spark, data_dir)
    return queueing.queue_error_correlation(
        airport.with_outside_prediction(airport.main_departures)
    )


def approx_taxi_time_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Approximate the p50, p90 and p99 taxi times per runway and gate, per runway and overall, without sorting.

    A quantile's rank error is at most about the group size divided by ``accuracy``.
    """
    return (
        Airport(spark, data_dir)
        .history.filter("horizon = 0")
        .rollup("final_trwy", "depgnr")
        .agg(
            F.expr(
                "elt(bit_count(grouping_id()) + 1, 'gate', 'runway', 'all') AS grain"
            ),
            F.count("*").alias("n_flights"),
            F.percentile_approx("t_taxi", [0.5, 0.9, 0.99], accuracy).alias("p"),
        )
        .selectExpr(
            "grain",
            "final_trwy",
            "depgnr",
            "n_flights",
            "p[0] AS p50",
            "p[1] AS p90",
            "p[2] AS p99",
        )
    )


def residual_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the external service's residuals per horizon and split as quartiles, whiskers and outliers."""
    airport = Airport(spark, data_dir)
    residuals = airport.with_outside_prediction(airport.dataset).selectExpr(
        "horizon", "dtype", "prediction - t_taxi AS residual"
    )
    return evaluation.residual_box_stats(checkpointed(residuals), ["horizon", "dtype"])


def scored_files_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each scored file to its horizon, and flag files that duplicate the previous one."""
    airport = Airport(spark, data_dir)
    return outside_scores.match_scored_datasets(
        airport.table("external_scores"), airport.history
    )


def run_leaderboard(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Rank the logged runs on each test dataset by their fraction of errors under two minutes."""
    return run_reports.leaderboard(Airport(spark, data_dir).run_results, places)


def model_comparison_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tabulate the logged runs by model and training horizon against test horizon."""
    return run_reports.model_comparison(Airport(spark, data_dir).run_results)
