"""Predictions returned by an external scoring service."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdshort.operators.dedup import top_per_key
from holdshort.operators.lookups import broadcast_if_small
from holdshort.session import checkpointed


def with_outside_prediction(
    samples: DataFrame, scores: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each sample to its latest non-null ``prediction``, ordering the scored files by name."""
    non_null_scores = scores.filter(F.isnotnull("predicted_t_taxi"))
    latest = top_per_key(
        non_null_scores,
        ["sample_id"],
        [F.desc("file_name"), F.desc("predicted_t_taxi")],
    )
    return samples.join(
        latest.selectExpr("sample_id", "predicted_t_taxi AS prediction"),
        "sample_id",
        how,
    )


def match_scored_datasets(scores: DataFrame, departures: DataFrame) -> DataFrame:
    """Match each scored file to a horizon by row count, and compare it with that horizon's previous file."""
    horizons = (
        departures.groupBy("horizon")
        .agg(F.count("*").alias("n_rows"))
        .groupBy("n_rows")
        .agg(F.max("horizon").alias("horizon"))
    )
    files = checkpointed(
        scores.groupBy("file_name")
        .agg(F.count("*").alias("n_rows"))
        .join(horizons, "n_rows", "left")
    )
    previous_file = F.lag("file_name").over(
        Window.partitionBy("horizon").orderBy("file_name")
    )
    pairs = (
        files.filter(F.isnotnull("horizon"))
        .select("file_name", previous_file.alias("previous_file"))
        .dropna()
    )

    # Weight one file's rows +1 and the other's -1. The files match if the weights sum to zero for every distinct row.
    weights = pairs.selectExpr(
        "struct(*) AS pair",
        "stack(2, file_name, 1, previous_file, -1) AS (file_name, sign)",
    )
    comparisons = (
        scores.join(broadcast_if_small(weights), "file_name")
        .groupBy("pair", "sample_id", "predicted_t_taxi")
        .agg(F.sum("sign").alias("surplus"))
        .groupBy("pair")
        .agg(F.bool_and(F.col("surplus") == 0).alias("same_content"))
        .select("pair.*", "same_content")
    )
    return files.join(comparisons, "file_name", "left").select(
        "file_name", "n_rows", "horizon", "previous_file", "same_content"
    )
