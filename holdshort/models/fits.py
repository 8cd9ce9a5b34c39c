"""Helpers for training multiple models at once, each identified by a fit ID."""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.columns import LABEL
from holdshort.operators.lookups import collect_at_most

MAX_FITS = 1_000


@dataclass(frozen=True)
class LabelStats:
    """Count and mean of a fit's training labels."""

    rows: int
    mean: float


def fit_id(by: str | None) -> Column:
    """Return each row's fit ID. If ``by`` is None, all rows belong to fit 0."""
    return (F.lit(0) if by is None else F.col(by)).cast("long").alias("fit")


def row_count(train_df: DataFrame) -> Column:
    """Return a row count expression. A pre-aggregated row represents ``n_rows`` rows and holds their label sum."""
    return F.sum("n_rows") if "n_rows" in train_df.columns else F.count("*")


def summarize_labels(
    train_df: DataFrame, by: str | None = None
) -> dict[int, LabelStats]:
    """Compute ``LabelStats`` for every fit that has training rows."""
    summary_df = train_df.groupBy(fit_id(by)).agg(
        row_count(train_df), F.sum(LABEL) / row_count(train_df)
    )
    return {
        fit: LabelStats(*values)
        for fit, *values in sorted(
            collect_at_most(summary_df, MAX_FITS, "fits at once")
        )
    }


def array_literal(value: object, data_type: str) -> Column:
    """Build an array column from a possibly nested list, using a single JSON literal."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def lookup_by_fit(
    values_by_fit: Mapping[int, object], data_type: str, by: str | None
) -> Column:
    """Look up the value for each row's fit, returning null for unknown fits."""
    keys = array_literal(list(values_by_fit), "array<long>")
    values = array_literal(list(values_by_fit.values()), f"array<{data_type}>")
    return F.map_from_arrays(keys, values)[fit_id(by)]


def with_training_summary(
    df: DataFrame, stats_by_fit: Mapping[int, LabelStats], by: str | None = None
) -> DataFrame:
    """Add the ``n_train`` and ``train_mean`` of each row's fit."""
    return df.withColumns(
        {
            "n_train": lookup_by_fit(
                {fit: stats.rows for fit, stats in stats_by_fit.items()}, "long", by
            ),
            "train_mean": lookup_by_fit(
                {fit: stats.mean for fit, stats in stats_by_fit.items()}, "double", by
            ),
        }
    )
