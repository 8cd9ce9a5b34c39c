"""Jobs that evaluate the two baseline predictors, including the end-to-end pipeline from raw data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdshort.jobs.airport import Airport
from holdshort.jobs.departures import FEATURE_WRITE_OPTIONS
from holdshort.models.evaluation import (
    Trainer,
    predict_across_horizons,
    score_horizon_pairs,
    rolling_backtest,
    weighted_fold_summary,
)
from holdshort.operators.dedup import union_all
from holdshort.plans import (
    datasets,
    departures,
    flights,
    forecasts,
    movements,
    runway_plans,
    tracks,
)
from holdshort.session import checkpointed, run_concurrently
from holdshort.sources.store import OutputStore
from holdshort.sources.tables import check_schemas

BASELINES = {}
RAW_TABLES = (
    "positions",
    "zone_files",
    "flight_log",
    "aircraft_types",
    "forecast_meta",
    "forecast_values",
    "runway_forms",
)


def _score_on_training_horizon(
    dataset: DataFrame, name: str, trainer: Trainer
) -> DataFrame:
    scores = score_horizon_pairs(
        predict_across_horizons(dataset, trainer).filter("horizon = train_horizon")
    )
    horizon_scores = scores.drop("train_horizon").withColumnRenamed(
        "test_horizon", "horizon"
    )
    return horizon_scores.select(F.lit(name).alias("model_name"), "*")
