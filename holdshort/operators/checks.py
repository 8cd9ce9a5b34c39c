"""Data-quality checks that work on any table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DataCheckError(ValueError):
    """A table breaks a rule that later steps rely on."""


def require_empty(violations: DataFrame, rule: str) -> None:
    """Fail with a few examples if there are any ``violations``."""
    if examples := violations.take(3):
        raise DataCheckError(
            f"{rule}; for example {[row.asDict() for row in examples]}"
        )


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys that occur more than once, with their number of ``copies``."""
    return df.groupBy(*keys).agg(F.count("*").alias("copies")).filter("copies > 1")


def require_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``df`` after checking that no key repeats."""
    require_empty(duplicate_keys(df, keys), f"({', '.join(keys)}) must be unique")
    return df


def key_profile(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row that says how far ``keys`` is from being a key. Rows with a null in it are counted apart."""
    complete = " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
    return (
        df.groupBy(*keys)
        .count()
        .selectExpr("count", f"if({complete}, count, 0) AS copies")
        .selectExpr(
            "zeroifnull(sum(count)) AS n_rows",
            "zeroifnull(sum(count - copies)) AS n_null_key",
            "count_if(copies > 0) AS n_keys",
            "count_if(copies > 1) AS n_repeated_keys",
            "zeroifnull(sum(greatest(copies - 1, 0))) AS n_surplus",
            "zeroifnull(max(copies)) AS max_copies",
        )
    )


def table_diff(
    left: DataFrame, right: DataFrame, keys: Sequence[str], compare: Mapping[str, str]
) -> DataFrame:
    """Rows whose key is ``missing`` on one side or whose values are ``unequal``, as said in ``difference``.

    ``compare`` maps left columns to differently named right columns. A null differs from nothing.
    """
    unequal = F.expr(" OR ".join(f"`{a}` != `{b}`" for a, b in compare.items()))
    difference = F.when(F.isnull("_left") | F.isnull("_right"), "missing").when(
        unequal, "unequal"
    )
    return (
        left.withColumn("_left", F.lit(True))
        .join(right.withColumn("_right", F.lit(True)), list(keys), "full")
        .withColumn("difference", difference)
        .filter(F.isnotnull("difference"))
        .drop("_left", "_right")
    )


def all_null(columns: Sequence[str]) -> Column:
    return F.expr(" AND ".join(f"`{name}` IS NULL" for name in columns))


def null_profile(df: DataFrame, by: str, groups: Mapping[str, object]) -> DataFrame:
    """Nulls per column: one count for each ``{output column: value of by}`` and ``nulls_total``.

    Columns without nulls are left out.
    """
    counts = ", ".join(f"'{name}', count_if(`{name}` IS NULL)" for name in df.columns)
    per_group = [
        F.sum(F.when(F.col(by) == value, F.col("nulls")).otherwise(0)).alias(name)
        for name, value in groups.items()
    ]
    return (
        df.groupBy(by)
        .agg(F.expr(f"map({counts}) AS counts"))
        .select(by, F.explode("counts").alias("column_name", "nulls"))
        .groupBy("column_name")
        .agg(*per_group, F.sum("nulls").alias("nulls_total"))
        .filter("nulls_total > 0")
    )
