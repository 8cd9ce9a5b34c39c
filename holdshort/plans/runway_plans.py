"""Convert manually entered runway forms into plans with a publication time and a validity range."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.columns import RUNWAY_SLOTS
from holdshort.functions.times import parse_period
from holdshort.operators.dedup import top_per_key

UNUSED_SLOT = "-"
_USABLE = "form_timestamp IS NOT NULL AND valid_to IS NOT NULL"


def with_periods(forms: DataFrame) -> DataFrame:
    """Parse ``period_text`` and add the cleaned ``period_minutes`` and the derived ``valid_to``."""
    return parse_period(forms, "period_text", "t_start")


def rejected_forms(forms: DataFrame) -> DataFrame:
    """Return the rows that lack a publication time, a start time or a parseable period."""
    return (
        with_periods(forms)
        .filter(f"NOT ({_USABLE})")
        .select("row_id", "form_id", "period_text")
    )


def dedup_runway_plans(forms: DataFrame) -> DataFrame:
    """Deduplicate each publication's rows by start time, then by end time.

    Prefer the row based on the oldest forecast, then the one with the most runway slots filled in.
    """
    n_unused_slots = F.expr(
        " + ".join(f"int({slot} = '{UNUSED_SLOT}')" for slot in RUNWAY_SLOTS)
    )
    order_by = [
        F.asc_nulls_last("wfs_id"),
        n_unused_slots,
        F.asc_nulls_last("mas_datetime"),
        "row_id",
    ]
    deduped_by_start = top_per_key(forms, ["form_timestamp", "t_start"], order_by)
    return top_per_key(deduped_by_start, ["form_timestamp", "valid_to"], order_by)


def runway_plan_table(forms: DataFrame) -> DataFrame:
    """Return the valid, deduplicated plans. Empty and overlapping validity ranges are kept."""
    valid_forms = (
        with_periods(forms).filter(_USABLE).fillna(UNUSED_SLOT, list(RUNWAY_SLOTS))
    )
    return dedup_runway_plans(valid_forms).selectExpr(
        "form_timestamp AS t_publish",
        "t_start AS valid_from",
        "valid_to",
        "wfs_id",
        *RUNWAY_SLOTS,
    )
