"""Regression metrics and holdout evaluation by split, horizon and month."""

from collections.abc import Callable, Mapping, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.columns import LABEL
from holdshort.functions.times import to_local_time
from holdshort.models.fits import (
    LabelStats,
    array_literal,
    lookup_by_fit,
    with_training_summary,
)
from holdshort.operators.lookups import broadcast_if_small
from holdshort.operators.ranking import even_quantiles
from holdshort.session import checkpointed

# Tolerances in seconds. An absolute error strictly below the tolerance counts as a hit.
TOLERANCES = {"pct_2min": 120, "pct_5min": 300, "pct_7min": 420}
METRICS = ("rmse", "mae", *TOLERANCES)

TEST_MONTHS = range(12, 24)
# Months of history to train on; 0 means an expanding window over all earlier months.
TRAINING_WINDOWS = (1, 3, 6, 9, 12, 0)


class Model(Protocol):
    """Interface that a fitted model must implement for evaluation."""

    training: Mapping[int, LabelStats]

    def predict(self, df: DataFrame) -> DataFrame: ...


Trainer = Callable[..., Model]


def hit_rate(prediction: Column, tolerance: int = TOLERANCES["pct_2min"]) -> Column:
    """Return the percentage of predictions strictly within ``tolerance`` of the label."""
    abs_error = F.abs(prediction - F.col(LABEL))
    return F.try_divide(100.0 * F.count_if(abs_error < tolerance), F.count(abs_error))


def accuracy(predictions_df: DataFrame) -> float | None:
    """Return the percentage of all predictions with an absolute error under two minutes."""
    return predictions_df.agg(hit_rate(F.col("prediction"))).first()[0]


def baseline_mae() -> Column:
    """Return the mean absolute error of always predicting ``train_mean``."""
    return F.avg(F.abs(F.col("train_mean") - F.col(LABEL))).alias("baseline_mae")


def regression_report(
    predictions_df: DataFrame, by: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Compute any ``extra_aggs`` per group, followed by the ``METRICS`` over rows with a non-null prediction."""
    prediction = F.col("prediction")
    error = prediction - F.col(LABEL)
    return predictions_df.groupBy(*by).agg(
        *extra_aggs,
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        *(
            hit_rate(prediction, seconds).alias(name)
            for name, seconds in TOLERANCES.items()
        ),
    )


def predict_with_summary(
    model: Model, df: DataFrame, by: str | None = None
) -> DataFrame:
    """Return predictions with the ``n_train`` and ``train_mean`` of each row's fit."""
    return with_training_summary(model.predict(df), model.training, by)


def predict_across_horizons(df: DataFrame, trainer: Trainer) -> DataFrame:
    """Train per horizon on TRAIN and VALIDATE, and predict every TEST row with every ``train_horizon``."""
    train_df = df.filter("dtype != 'TEST'").withColumn(
        "train_horizon", F.col("horizon")
    )
    model = trainer(train_df, by="train_horizon")
    horizons = F.explode(array_literal(list(model.training), "array<long>"))
    return predict_with_summary(
        model,
        df.filter("dtype = 'TEST'").withColumn("train_horizon", horizons),
        "train_horizon",
    )


def score_horizon_pairs(predictions_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Evaluate the output of ``predict_across_horizons`` for each pair of training and test horizons."""
    horizon_cols = ["train_horizon", F.col("horizon").alias("test_horizon")]
    return regression_report(
        predictions_df,
        [*horizon_cols, "n_train"],
        F.count("*").alias("n_test"),
        *extra_aggs,
    )


def add_month_index(df: DataFrame, ts: str) -> DataFrame:
    """Add ``month_index``, the number of UTC calendar months since the earliest month in ``df``."""
    month = 12 * F.year(to_local_time(ts)) + F.month(to_local_time(ts))
    return df.withColumn(
        "month_index", month - F.lit(df.agg(F.min(month)).first()[0]).cast("int")
    )


def rolling_backtest(
    df: DataFrame,
    trainer: Trainer,
    months: Sequence[int] = TEST_MONTHS,
    windows: Sequence[int] = TRAINING_WINDOWS,
    totals_by: Sequence[str] | None = None,
) -> DataFrame:
    """Train and evaluate one fit per test month and training window.

    For trainers that only need label sums and row counts, set ``totals_by`` to pre-aggregate the training data by
    month and those columns.
    """
    folds = dict(enumerate((window, month) for window in windows for month in months))
    train_folds_by_month = {
        index: [
            fold
            for fold, (window, month) in folds.items()
            if month - (window or month) <= index < month
        ]
        for index in range(max(months))
    }
    test_folds_by_month = {
        index: [fold for fold, (_, month) in folds.items() if month == index]
        for index in months
    }
    indexed_df = add_month_index(df, "t_taxi_end")
    label_aggs = [F.count("*").alias("n_rows"), F.sum(LABEL).alias(LABEL)]
    train_df = (
        indexed_df
        if totals_by is None
        else checkpointed(
            indexed_df.groupBy("month_index", *totals_by).agg(*label_aggs)
        )
    )

    def assign_folds(
        input_df: DataFrame, folds_by_month: Mapping[int, list[int]]
    ) -> DataFrame:
        return input_df.withColumn(
            "fold",
            F.explode(lookup_by_fit(folds_by_month, "array<int>", "month_index")),
        )

    predictions_df = predict_with_summary(
        trainer(assign_folds(train_df, train_folds_by_month), by="fold"),
        assign_folds(indexed_df, test_folds_by_month),
        "fold",
    )
    window_months = lookup_by_fit(
        {fold: window for fold, (window, _) in folds.items()}, "int", "fold"
    )
    group_cols = [window_months.alias("window_months"), "month_index", "n_train"]
    return regression_report(
        predictions_df.filter("n_train > 0"),
        group_cols,
        F.count("*").alias("n_test"),
        baseline_mae(),
    )


def weighted_fold_summary(fold_metrics_df: DataFrame) -> DataFrame:
    """Average the fold metrics for each training window, weighted by test row count."""
    return fold_metrics_df.groupBy("window_months").agg(
        F.count("*").alias("n_folds"),
        F.sum("n_test").alias("n_test"),
        *(
            F.expr(f"sum({metric} * n_test) / sum(n_test) AS {metric}")
            for metric in METRICS
        ),
    )


def residual_box_stats(residuals_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute box plot statistics for ``residual``: quartiles, whiskers within 1.5 IQR and the outlier count."""
    quartiles_df = even_quantiles(residuals_df, by, "residual", 4).selectExpr(
        *by,
        "n AS n_scored",
        "quantiles[1] AS q1",
        "quantiles[2] AS q2",
        "quantiles[3] AS q3",
    )
    is_inlier = F.expr(
        "residual BETWEEN q1 - 1.5D * (q3 - q1) AND q3 + 1.5D * (q3 - q1)"
    )
    return (
        residuals_df.join(broadcast_if_small(quartiles_df), list(by))
        .groupBy(*quartiles_df.columns)
        .agg(
            F.min(F.when(is_inlier, F.col("residual"))).alias("whisker_low"),
            F.max(F.when(is_inlier, F.col("residual"))).alias("whisker_high"),
            F.count_if(~is_inlier).alias("n_outliers"),
        )
    )
