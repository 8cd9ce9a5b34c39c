"""Comparisons between the model runs in the results log."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.columns import HORIZONS
from holdshort.operators.dedup import top_n_per_key


def leaderboard(results: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top runs per test dataset by share of errors under two minutes, then by mean absolute error."""
    scored = results.dropna(subset=["dataset_test", "pct_2min"])
    top_runs = top_n_per_key(
        scored,
        ["dataset_test"],
        [F.desc("pct_2min"), F.asc_nulls_last("mae"), "line_id"],
        top_n,
    )
    return top_runs.select(
        "dataset_test", "place", "line_id", "run_name", "model_type", "pct_2min", "mae"
    )


def model_comparison(
    results: DataFrame,
    labels: Mapping[str, str] | None = None,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Summarize the latest metrics per model type and training horizon.

    Accuracy is reported for every test horizon, and the other metrics for the one matching the training horizon.
    ``labels`` maps model types to display names.
    """

    def extract_horizon(dataset_col: str) -> Column:
        return F.regexp_extract(
            dataset_col, rf"_h({'|'.join(map(str, horizons))})\z", 1
        ).try_cast("long")

    def get_metric_at(test_horizon: Column | int, metric: str) -> Column:
        return F.max(
            F.when(F.col("test_horizon") == test_horizon, F.col("latest")[metric])
        )

    train_horizon_metrics = ["mae", "rmse", "pct_5min", "pct_7min"]
    model_keys = ["model_type", "train_horizon"]
    return (
        (results.replace(dict(labels), subset="model_type") if labels else results)
        .withColumns(
            {
                "train_horizon": extract_horizon("dataset_train"),
                "test_horizon": extract_horizon("dataset_test"),
            }
        )
        .dropna(subset=[*model_keys, "test_horizon"])
        .groupBy(*model_keys, "test_horizon")
        .agg(
            F.count("*").alias("n_runs"),
            F.max_by(
                F.struct("pct_2min", *train_horizon_metrics),
                F.struct("run_time", "line_id"),
            ).alias("latest"),
        )
        .groupBy(*model_keys)
        .agg(
            F.sum("n_runs").alias("n_runs"),
            *(
                get_metric_at(horizon, "pct_2min").alias(f"pct_h{horizon}")
                for horizon in horizons
            ),
            *(
                get_metric_at(F.col("train_horizon"), metric).alias(metric)
                for metric in train_horizon_metrics
            ),
        )
    )
