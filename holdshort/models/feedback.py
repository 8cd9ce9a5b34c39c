"""Error feedback: adjust predictions using the errors on flights that recently finished taxiing."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdshort.columns import LABEL
from holdshort.models.evaluation import TOLERANCES
from holdshort.models.fits import array_literal
from holdshort.operators.trailing import trailing_means

# Tuned feedback terms as (lookback window in seconds, factor). The windows are about an hour and about a week.
FEEDBACK_TERMS = {"short_error": (3_316.894, 0.08), "long_error": (608_838.948, 0.14)}
# Twenty windows from 30 minutes to 21 days, evenly spaced on a log scale.
TRIAL_WINDOWS = tuple(round(1_800 * 1_008 ** (i / 19), 3) for i in range(20))
MAX_FACTOR_PCT = 100

Terms = Mapping[str, tuple[float, float]]


def add_lookback_errors(
    predictions_df: DataFrame,
    windows: Sequence[float],
    query_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``trailing_means``: the mean error per window of same-horizon taxis that ended before ``t_predict``."""
    errors_df = predictions_df.withColumn("error", F.col(LABEL) - F.col("prediction"))
    return trailing_means(
        predictions_df if query_df is None else query_df,
        errors_df,
        ["horizon"],
        "t_predict",
        "t_taxi_end",
        "error",
        windows,
    )


def _build_correction_expr(terms: Terms) -> str:
    return (
        " + ".join(
            f"{factor!r}D * trailing_means[{i}]"
            for i, (_, factor) in enumerate(terms.values())
        )
        or "0D"
    )


def apply_error_feedback(
    predictions_df: DataFrame, terms: Terms = FEEDBACK_TERMS
) -> DataFrame:
    """Add each term's mean error, and the prediction minus and plus the weighted sum of those errors.

    ``adjusted_minus`` is the established rule; ``adjusted_plus`` is the direction that corrects a persistent bias.
    """
    return add_lookback_errors(
        predictions_df, [window for window, _ in terms.values()]
    ).selectExpr(
        *predictions_df.columns,
        *(f"trailing_means[{i}] AS {name}" for i, name in enumerate(terms)),
        f"prediction - ({_build_correction_expr(terms)}) AS adjusted_minus",
        f"prediction + ({_build_correction_expr(terms)}) AS adjusted_plus",
    )


def _bisect_factors(predicate: Callable[[Column], Column]) -> Column:
    """Count the percentage factors, starting at 0, that satisfy ``predicate``, using binary search.

    The predicate must be monotonic: once false, it stays false for all larger factors.
    """

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            (count + step <= MAX_FACTOR_PCT + 1) & predicate(count + step - 1),
            count + step,
        ).otherwise(count)

    return F.aggregate(
        F.lit([2**bit for bit in reversed(range(MAX_FACTOR_PCT.bit_length()))]),
        F.lit(0),
        advance,
    )


def tune_feedback(
    predictions_df: DataFrame,
    windows: Sequence[float] = TRIAL_WINDOWS,
    fixed_terms: Terms = FEEDBACK_TERMS,
) -> DataFrame:
    """Grid-search one term on top of ``fixed_terms``, reporting VALIDATE accuracy per direction, window and factor.

    ``is_best`` marks each direction's best setting if it beats ``plain_pct_2min``, the accuracy without feedback.
    The percentage factors that bring a row within two minutes form an interval, so only its endpoints are aggregated.
    """
    train_val_df = predictions_df.filter("dtype != 'TEST'")
    tolerance = TOLERANCES["pct_2min"]
    all_windows = [*(window for window, _ in fixed_terms.values()), *windows]

    def compute_monotonic_error(factor_pct: Column) -> Column:
        feedback = F.col("direction") * (
            F.col("correction") + factor_pct / 100 * F.col("extra")
        )
        return (F.col("prediction") + feedback - F.col(LABEL)) * F.expr(
            "if(direction * extra < 0, -1, 1)"
        )

    interval_bounds = {
        "first": _bisect_factors(
            lambda factor: compute_monotonic_error(factor) <= -tolerance
        ),
        "end": _bisect_factors(
            lambda factor: compute_monotonic_error(factor) < tolerance
        ),
    }
    group_cols = ["direction", "window_no"]
    baseline_hits = F.count_if(F.abs(F.col("prediction") - F.col(LABEL)) < tolerance)
    hits_expr = "aggregate(changes, 0L, (total, at) -> total + if(at.factor <= factor_pct, at.change, 0))"
    rank = F.row_number().over(
        Window.partitionBy("direction").orderBy(
            F.desc("pct_2min"), "window_no", "factor_pct"
        )
    )
    return (
        add_lookback_errors(
            train_val_df,
            all_windows,
            train_val_df.filter("dtype = 'VALIDATE' AND prediction IS NOT NULL"),
        )
        .selectExpr(
            LABEL,
            "prediction",
            f"{_build_correction_expr(fixed_terms)} AS correction",
            "trailing_means",
        )
        .selectExpr(
            "*",
            f"posexplode(slice(trailing_means, {len(fixed_terms) + 1}, {len(windows)})) AS (window_no, extra)",
        )
        .selectExpr("*", "explode(array(-1, 1)) AS direction")
        .withColumns(interval_bounds)
        .selectExpr("*", "stack(2, first, 1, end, -1) AS (factor, change)")
        .groupBy(*group_cols, "factor")
        .agg(
            F.sum("change").alias("change"),
            F.count("*").alias("n_ends"),
            baseline_hits.alias("plain"),
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("collect_list(struct(factor, change)) AS changes"),
            F.expr("sum(n_ends) div 2 AS n_validate"),
            F.expr("100D * sum(plain) / sum(n_ends) AS plain_pct_2min"),
        )
        .selectExpr("*", f"explode(sequence(0, {MAX_FACTOR_PCT})) AS factor_pct")
        .select(
            *group_cols,
            "factor_pct",
            array_literal(list(windows), "array<double>")[F.col("window_no")].alias(
                "window_seconds"
            ),
            "n_validate",
            "plain_pct_2min",
            F.expr(f"100D * {hits_expr} / n_validate AS pct_2min"),
        )
        .withColumn("is_best", (rank == 1) & F.expr("pct_2min > plain_pct_2min"))
    )
