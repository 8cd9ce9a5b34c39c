"""Schemas and readers for the input tables, each stored as ``<name>.parquet`` in one data folder."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdshort.columns import (
    FLIGHT_FIELD_POSITIONS,
    FLIGHT_NUMERIC_COLUMNS,
    WEATHER_MEASURES,
    RUNWAY_SLOTS,
)
from holdshort.operators.checks import DataCheckError
from holdshort.sources import files

POSITION_FIELDS = "t timestamp, trk long, ssr long, x double, y double, fl long, gs long, heading long, f_id string, mode_s long"
FLIGHT_FIELDS = ", ".join(
    f"{name} {'long' if name in FLIGHT_NUMERIC_COLUMNS else 'string'}"
    for name in FLIGHT_FIELD_POSITIONS
)
_MEASURE_FIELDS = ", ".join(
    f"{name} {'string' if name == 'rvrcat' else 'long'}" for name in WEATHER_MEASURES
)
_SLOT_FIELDS = ", ".join(f"{name} string" for name in RUNWAY_SLOTS)
PLAN_FIELDS = "trwy string, actype string, depgnr string, sid string, center_crossing string, wtc string"
CONDITION_FIELDS = (
    f"n_civil long, n_dep long, n_arr long, {_MEASURE_FIELDS}, {_SLOT_FIELDS}, "
    "local_doy int, local_dow int, local_mod int, local_week int"
)

SCHEMAS = {
    "positions": f"report_id long, {POSITION_FIELDS}",
    "flight_log": f"log_id long, {FLIGHT_FIELDS}",
    "feed_lines": "line_id long, file_name string, line_text string",
    "zone_files": "file_name string, body string",
    "map_shapes": "shape_id long, layer string, shape_type string, points array<struct<x: double, y: double>>",
    "aircraft_types": (
        "row_id long, manufacturer string, model string, designator string, description string, "
        "engine_type string, engine_count string, wtc string"
    ),
    "forecast_meta": (
        "forecast_id long, t_start_short string, t_publ_short string, t_start_long string, t_publ_long string, "
        "valid_for_period string"
    ),
    "forecast_values": "forecast_id long, row_code long, data_text string",
    "runway_forms": (
        "row_id long, form_id long, form_timestamp timestamp, t_start timestamp, period_text string, wfs_id long, "
        f"mas_datetime timestamp, {_SLOT_FIELDS}, remarks string"
    ),
    "departure_history": (
        "sample_id long, flt_sep_id string, horizon long, t_predict timestamp, t_taxi_end timestamp, t_taxi long, "
        "final_trwy string, rwy string, s_missed_rwy long, s_missed_red_zone long, t_spent string, trwy string, "
        "center_crossing string, actype string, wtc string, depgnr string, sid string, "
        f"n_civil long, n_dep long, n_arr long, {_MEASURE_FIELDS}, {_SLOT_FIELDS}"
    ),
    "external_scores": "sample_id long, file_name string, predicted_t_taxi double",
    "result_lines": "line_id long, file_name string, line_text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def check_schemas(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> None:
    """Validate input schemas, raising one error that lists every missing table, missing column and type mismatch."""
    errors = []
    for name in table_names:
        path = f"{data_dir}/{name}.parquet"
        if not files.exists(spark, path):
            errors.append(f"{name} is missing")
            continue
        actual_types = dict(spark.read.parquet(path).dtypes)
        errors += [
            f"{name}.{field.name} is {actual_types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
            for field in StructType.fromDDL(SCHEMAS[name])
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
    if errors:
        raise DataCheckError("; ".join(errors))
