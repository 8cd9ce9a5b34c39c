"""Jobs that feed recent errors back into predictions, and publish those errors."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdshort.columns import SELECTED_FEATURES, MAIN_HORIZON
from holdshort.jobs.airport import Airport
from holdshort.jobs.samples import load_main_samples
from holdshort.models.evaluation import regression_report
from holdshort.models.feedback import (
    FEEDBACK_TERMS,
    apply_error_feedback,
    tune_feedback,
)
from holdshort.models.linear import TUNED_HUBER, fit_linear_models
from holdshort.session import checkpointed
from holdshort.sources.store import OutputStore

_TIME_COLUMNS = ("t_predict", "t_taxi_end")
_ADJUSTED_COLUMNS = ("adjusted_minus", "adjusted_plus")


def _load_external_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    airport = Airport(spark, data_dir)
    samples = airport.main_dataset.select(
        "sample_id", "horizon", "dtype", *_TIME_COLUMNS, "t_taxi"
    )
    return checkpointed(airport.with_outside_prediction(samples))


def lookback_error_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust the external service's predictions by its mean errors over the trailing hour and week."""
    adjusted = apply_error_feedback(_load_external_predictions(spark, data_dir))
    return adjusted.select(
        "sample_id", "dtype", "prediction", *FEEDBACK_TERMS, *_ADJUSTED_COLUMNS
    )


def feedback_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the window and factor of an additional feedback term to improve validation accuracy."""
    return tune_feedback(_load_external_predictions(spark, data_dir)).drop(
        "n_validate", "plain_pct_2min"
    )
