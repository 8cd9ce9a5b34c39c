"""Build model training and test datasets from the departure table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.columns import ALL_FEATURES, LABEL, Roles
from holdshort.functions.times import add_local_calendar_columns
from holdshort.operators.ranking import chronological_split

# Below this temperature, de-icing may increase taxi time.
MIN_TEMPERATURE = 3
# The only runway whose taxi route depends on where another runway is crossed.
CROSSING_RUNWAY = "36L"


def filter_for_modelling(departures: DataFrame) -> DataFrame:
    """Keep departures with a reliable label: no de-icing, a lettered gate outside pier S, and no tracking gaps."""
    pier = F.regexp_extract("depgnr", "[A-Za-z]+", 0)
    is_fully_tracked = F.expr("s_missed_rwy = 0 AND s_missed_red_zone = 0")
    return departures.filter(
        (F.col("temp") >= MIN_TEMPERATURE) & is_fully_tracked & ~pier.isin("", "S")
    )


def with_extended_runway(departures: DataFrame) -> DataFrame:
    """Set ``center_crossing`` to null where it does not apply, and add ``trwy_ext``: the runway plus its crossing."""
    crossing = F.when(
        F.col("trwy") == CROSSING_RUNWAY, F.nullif("center_crossing", F.lit("-"))
    )
    extended_runway = F.coalesce(F.concat("trwy", F.lit("_"), crossing), "trwy")
    return departures.withColumns(
        {"center_crossing": crossing, "trwy_ext": extended_runway}
    )


def model_dataset(departures: DataFrame, tiebreaker: str = "sample_id") -> DataFrame:
    """Return filtered departures with all features and ``dtype``, a 70/15/15 split by prediction time per horizon."""
    split = chronological_split(
        filter_for_modelling(departures), ["horizon"], ["t_predict", tiebreaker]
    )
    return add_local_calendar_columns(with_extended_runway(split), "t_predict")


def select_by_role(
    dataset: DataFrame, roles: Roles = ALL_FEATURES, *extra_cols: Column | str
) -> DataFrame:
    """Select ``extra_cols``, the features, the label and the split column."""
    return dataset.select(*extra_cols, *roles.features, LABEL, "dtype")


def dataset_name(prefix: str, horizon: Column | str = "horizon") -> Column:
    """Return the dataset name for a horizon, such as ``ready_h30``."""
    return F.concat(F.lit(f"{prefix}_h"), horizon).alias("dataset")
