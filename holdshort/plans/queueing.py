"""Departure queue times, parsed from serialized ``t_spent`` records."""

import json
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.columns import LOCAL_TIMEZONE
from holdshort.functions.text import get_entry_value, parse_record_entries, strict_long
from holdshort.functions.times import to_local_time
from holdshort.session import checkpointed

QUEUE_SUFFIX = "_queue"
COLUMNS_PER_TABLE = 1_000

# Both ends of runway 04/22 share one holding area, and runway 06 has none.
SHARED_QUEUE = "04/22"
RUNWAY_WITHOUT_QUEUE = "06"


def _dwell_seconds(entries: Column | str, label: Column | str) -> Column:
    return F.zeroifnull(strict_long(get_entry_value(entries, label)))


def own_queue_time(departures: DataFrame) -> DataFrame:
    """Keep departures whose final runway has a queue and add ``queue_seconds``, the time spent in that queue."""
    runway = F.col("final_trwy")
    label = F.concat(
        F.when(runway.isin(*SHARED_QUEUE.split("/")), SHARED_QUEUE).otherwise(runway),
        F.lit(QUEUE_SUFFIX),
    )
    return (
        departures.filter(runway != RUNWAY_WITHOUT_QUEUE)
        .withColumn(
            "queue_seconds",
            get_entry_value(parse_record_entries(F.col("t_spent")), label),
        )
        .withColumn("queue_seconds", F.zeroifnull(strict_long(F.col("queue_seconds"))))
    )


def queue_time_profile(
    departures: DataFrame, timezone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Compute the mean queue time for the final runway, per local month and per local day of year."""
    return (
        own_queue_time(departures)
        .groupBy(to_local_time("t_taxi_end", timezone).cast("date").alias("day"))
        .agg(F.count("*").alias("n"), F.sum("queue_seconds").alias("seconds"))
        .selectExpr(
            "*",
            "stack(2, 'month', month(day), 'day', dayofyear(day)) AS (grain, period_no)",
        )
        .groupBy("grain", F.year("day").alias("local_year"), "period_no")
        .agg(
            F.sum("n").alias("n_flights"),
            F.expr("sum(seconds) / sum(n) AS mean_queue_seconds"),
        )
    )


def pivot_dwell_times(
    departures: DataFrame, key: str, suffix: str = QUEUE_SUFFIX
) -> tuple[list[DataFrame], DataFrame]:
    """Return zero-filled dwell seconds for every observed label ending in ``suffix``, in wide and long format.

    Each wide table has at most ``COLUMNS_PER_TABLE`` label columns, since Spark plans much wider tables poorly.
    """
    parsed = F.filter(
        parse_record_entries(F.col("t_spent")),
        lambda entry: entry["key"].endswith(suffix),
    )
    entries = checkpointed(departures.select(key, parsed.alias("entries")))
    labels = sorted(
        label
        for (label,) in entries.select(F.explode("entries.key")).distinct().collect()
    )
    wide_dfs = [
        entries.select(
            key, *(_dwell_seconds("entries", label) for label in chunk)
        ).toDF(key, *_disambiguate_column_names(chunk))
        for chunk in list(batched(labels, COLUMNS_PER_TABLE)) or [()]
    ]
    long_df = entries.withColumn(
        "label", F.explode(F.from_json(F.lit(json.dumps(labels)), "array<string>"))
    )
    return wide_dfs, long_df.select(
        key, "label", _dwell_seconds("entries", F.col("label")).alias("queue_seconds")
    )


def _disambiguate_column_names(labels: Sequence[str]) -> list[str]:
    """Append an index to labels that differ from an earlier one only in case, as column names are case-insensitive."""
    lowercased = [label.lower() for label in labels]
    return [
        label if lowercased.index(lowercased[i]) == i else f"{label}_{i}"
        for i, label in enumerate(labels)
    ]


def queue_error_correlation(predictions: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of queue time with taxi time and with ``prediction`` error, per runway."""

    def correlate_with_queue_time(column: str) -> Column:
        has_variance = F.expr(
            f"min(queue_seconds) < max(queue_seconds) AND min({column}) < max({column})"
        )
        stddev_product = F.stddev_pop("queue_seconds") * F.stddev_pop(column)
        return F.when(
            has_variance,
            F.try_divide(F.covar_pop("queue_seconds", column), stddev_product),
        )

    return (
        own_queue_time(predictions)
        .withColumn("error", F.expr("t_taxi - prediction"))
        .groupBy("final_trwy")
        .agg(
            F.count("*").alias("n_flights"),
            F.avg("queue_seconds").alias("mean_queue_seconds"),
            F.avg("error").alias("mean_error"),
            correlate_with_queue_time("t_taxi").alias("corr_taxi"),
            correlate_with_queue_time("error").alias("corr_error"),
        )
    )
