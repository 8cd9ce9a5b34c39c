"""Jobs that export and encode the modelling datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdshort.columns import (
    ALL_FEATURES,
    CALENDAR_COLUMNS,
    SELECTED_FEATURES,
    WEATHER_MEASURES,
    RUNWAY_SLOTS,
    TRAFFIC_COUNT_COLUMNS,
)
from holdshort.jobs.airport import Airport
from holdshort.models.encoding import (
    build_preprocessor,
    fit_imputer_scaler,
    fit_one_hot_encoder,
    fit_quantile_transformer,
)
from holdshort.plans.datasets import dataset_name, filter_for_modelling, select_by_role
from holdshort.session import run_concurrently
from holdshort.sources.delimited import has_line_breaks, read_horizon_datasets
from holdshort.sources.store import OutputStore

RAW_DATASET = "raw_dep"
_SAMPLE_COLUMNS = ("sample_id", "horizon", "dtype")


def export_horizons(
    rows: DataFrame,
    store: OutputStore,
    name: str,
    columns: Sequence[str] = ("*",),
    parquet: bool = False,
) -> None:
    """Overwrite the directory ``name`` with one CSV or Parquet partition per horizon, named ``<name>_h<horizon>``."""
    export_df = rows.select(*columns, dataset_name(name))
    if parquet:
        store.materialize(name, export_df, partition_by=["dataset"])
    else:
        store.report(name, export_df, partition_by="dataset")


def horizon_files_read(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the full departure history as one CSV dataset per horizon, and read it back as a single table."""
    history = Airport(spark, data_dir).history
    store = OutputStore(spark, out_dir)
    export_horizons(history, store, RAW_DATASET)
    return read_horizon_datasets(
        spark, store.path(RAW_DATASET), history.schema, has_line_breaks(history)
    )


def _load_dataset_and_train_split(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    dataset = Airport(spark, data_dir).dataset
    return dataset, dataset.filter("dtype = 'TRAIN'")


def numeric_feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardise the numeric features using statistics from each horizon's training split."""
    dataset, train = _load_dataset_and_train_split(spark, data_dir)
    return fit_imputer_scaler(train, ALL_FEATURES.numeric, "horizon").transform(
        dataset.select(*_SAMPLE_COLUMNS, *ALL_FEATURES.numeric)
    )


def category_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each categorical value to its one-hot indicator using the categories in its horizon's training split."""
    dataset, train = _load_dataset_and_train_split(spark, data_dir)
    return fit_one_hot_encoder(train, ALL_FEATURES.categorical, "horizon").transform(
        dataset.select(*_SAMPLE_COLUMNS, *ALL_FEATURES.categorical)
    )


def calendar_quantile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantile-transform day of year and minute of day to [0, 1], fitting on each horizon's training split."""
    dataset, train = _load_dataset_and_train_split(spark, data_dir)
    transformed = fit_quantile_transformer(
        train, ALL_FEATURES.circular, "horizon"
    ).transform(dataset)
    return transformed.selectExpr(
        *_SAMPLE_COLUMNS, "local_doy_level AS doy_level", "local_mod_level AS mod_level"
    )


def model_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the ten selected features as a sparse matrix and return its entries."""
    dataset, train = _load_dataset_and_train_split(spark, data_dir)
    preprocessor = build_preprocessor(train, SELECTED_FEATURES, "horizon")
    return preprocessor.entries(
        dataset.select("sample_id", "horizon", *SELECTED_FEATURES.features)
    )
