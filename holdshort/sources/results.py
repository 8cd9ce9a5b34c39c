"""Read and write the results log, to which every modelling job appends one flat record of scores per line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdshort.functions.text import (
    get_entry_value,
    parse_record_entries,
    strict_double,
)
from holdshort.functions.times import MAX_VALID_EPOCH, parse_utc
from holdshort.operators.ranking import with_rank
from holdshort.sources.deliveries import LINE_ORDER, read_lines
from holdshort.sources.feeds import ParseResult

RESULTS_LOG = "results"

# Maps each score column to its key in a log record.
SCORE_KEYS = {
    "rmse": "RMSE",
    "mae": "MAE",
    "pct_2min": "% <2 min",
    "pct_5min": "% <5 min",
    "pct_7min": "% <7 min",
}
TAGS = ("dataset_train", "dataset_test", "model_type", "eval_type")


def read_results(spark: SparkSession, folder: str) -> DataFrame:
    """Read the deduplicated records from all log files in ``folder``."""
    return parse_result_lines(read_result_lines(spark, folder)).good


def read_result_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all log lines, assigning a sequential ``line_id`` across files in name order."""
    lines = with_rank(read_lines(spark, folder), [], LINE_ORDER)
    return lines.selectExpr("rank + 1 AS line_id", "file_name", "line_text")


def parse_result_lines(lines: DataFrame) -> ParseResult:
    """Parse and deduplicate records, keeping the lowest ``line_id``. Malformed lines are returned separately."""
    entries = parse_record_entries(F.col("line_text"))
    record_keys = {
        "run_name": "name",
        **SCORE_KEYS,
        "run_time": "time",
        "fit_seconds": "t",
        **{tag: tag for tag in TAGS},
    }
    numeric_columns = {
        name: strict_double(F.col(name)) for name in (*SCORE_KEYS, "fit_seconds")
    }
    records = (
        lines.select(
            "line_id", F.explode(F.array_compact(F.array(entries))).alias("entries")
        )
        .select(
            "line_id",
            *(
                get_entry_value("entries", key).alias(name)
                for name, key in record_keys.items()
            ),
        )
        .withColumns(
            {**numeric_columns, "run_time": _parse_run_time(F.col("run_time"))}
        )
        .groupBy(*record_keys)
        .agg(F.min("line_id").alias("line_id"))
        .select("line_id", *record_keys)
    )
    return ParseResult(records, lines.filter(entries.isNull()))


def _parse_run_time(text: Column) -> Column:
    epoch = strict_double(text)
    from_epoch = F.when(
        F.abs(epoch) <= MAX_VALID_EPOCH,
        F.timestamp_micros(F.round(epoch * 1e6).cast("long")),
    )
    return F.coalesce(
        from_epoch, F.when(text.contains(":"), parse_utc(text, "yyyy-MM-dd HH:mm:ss"))
    )


def append_results(
    scores: DataFrame, folder: str, name: Column | str, **tags: Column | str | float
) -> None:
    """Append one record per row of ``scores``, with a run name, the current time and any additional ``tags``."""
    records = scores.select(
        F.lit(name).alias("name"),
        *(F.col(column).alias(key) for column, key in SCORE_KEYS.items()),
        F.unix_timestamp().alias("time"),
        *(F.lit(value).alias(key) for key, value in tags.items()),
    )
    records.write.json(folder, "append")
