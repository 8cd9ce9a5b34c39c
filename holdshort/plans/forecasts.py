"""Reshape raw weather dumps (one list per forecast and measure) into one row per forecast step."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdshort.columns import (
    HOUR_CODE,
    WEATHER_MEASURE_CODES,
    WEATHER_MEASURES,
    RANGE_TYPE_CODE,
)
from holdshort.functions.text import strict_long
from holdshort.functions.times import (
    SECONDS_PER_HOUR,
    parse_forecast_time,
    add_seconds,
    time_bucket,
)
from holdshort.operators.checks import require_empty
from holdshort.operators.sequence import cumulative_frame

# Earlier dumps contain placeholder dates.
FIRST_FORECAST = "2005-01-01 00:00:00Z"

_LISTS = {HOUR_CODE: "hour", RANGE_TYPE_CODE: "f_type", **WEATHER_MEASURE_CODES}
# A forecast's steps are exploded from a single row, so that row's size bounds the window partition.
_STEP_ORDER = ("forecast_id", "step")


def validate_forecasts(values: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return one row per forecast in ``metadata`` with its times, ``lists`` by code and rejection ``reason``, if any."""
    value_lists = (
        values.filter(F.isnotnull("data_text") & F.col("row_code").isin(*_LISTS))
        .groupBy("forecast_id", "row_code")
        .agg(
            F.min("data_text").alias("text"),
            F.expr("min(data_text) != max(data_text) AS differs"),
        )
        .groupBy("forecast_id")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(row_code, split(text, ' ')))) AS lists"
            ),
            F.bool_or("differs").alias("lists_differ"),
        )
    )
    row_struct = F.struct(*metadata.drop("forecast_id").columns)
    deduped_metadata = metadata.groupBy("forecast_id").agg(
        F.min(row_struct).alias("meta"),
        (F.min(row_struct) != F.max(row_struct)).alias("meta_differs"),
    )
    reason_sql = f"""
        CASE WHEN meta_differs OR lists_differ THEN 'conflict'
             WHEN lists IS NULL THEN 'no_data'
             WHEN hours IS NULL THEN 'no_hours'
             WHEN lists[{RANGE_TYPE_CODE}] IS NULL THEN 'no_types'
             WHEN exists(map_values(lists), list -> size(list) != size(hours)) THEN 'ragged'
             WHEN start IS NULL THEN 'bad_start'
             WHEN exists(hours, h -> h IS NULL OR h < 0 OR h > 23) THEN 'bad_hour'
             WHEN array_contains(transform(hours, (h, i) -> h = get(hours, i - 1)), true) THEN 'repeated_step'
        END AS reason
    """
    time_cols = {
        "start": "t_start_short",
        "published_short": "t_publ_short",
        "published_long": "t_publ_long",
    }
    return (
        deduped_metadata.join(value_lists, "forecast_id", "left")
        .withColumns(
            {
                name: parse_forecast_time(F.col("meta")[source])
                for name, source in time_cols.items()
            }
        )
        .withColumn("hours", F.transform(F.col("lists")[HOUR_CODE], strict_long))
        .selectExpr("forecast_id", *time_cols, "lists", reason_sql)
    )


def rejected_forecasts(validated: DataFrame) -> DataFrame:
    return validated.filter(F.isnotnull("reason")).select("forecast_id", "reason")


def unwrap_hours(
    steps: DataFrame, key: str, place: str, hour: str, start: str
) -> DataFrame:
    """Add the timestamp ``t`` by accumulating the differences in clock ``hour``, modulo 24, from ``start``."""
    window = Window.partitionBy(key).orderBy(place)
    hour_delta = F.pmod(
        F.col(hour)
        - F.coalesce(F.lag(hour).over(window), time_bucket(start, SECONDS_PER_HOUR)),
        24,
    )
    return (
        steps.withColumn("_advance", hour_delta)
        .withColumn(
            "t",
            add_seconds(
                start,
                F.sum("_advance").over(cumulative_frame(window)) * SECONDS_PER_HOUR,
            ),
        )
        .drop("_advance")
    )


def midpoint_ranges(
    steps: DataFrame, key: str, place: str, ts: str, pad: Column
) -> DataFrame:
    """Add ``[valid_from, valid_to)``, bounded by the midpoints between steps and padded by ``pad`` seconds at the ends."""
    window = Window.partitionBy(key).orderBy(place)
    epoch = F.unix_seconds(ts)
    start = F.coalesce(F.floor((F.lag(epoch).over(window) + epoch) / 2), epoch - pad)
    end = F.coalesce(F.floor((F.lead(epoch).over(window) + epoch) / 2), epoch + pad)
    return steps.withColumns(
        {"valid_from": F.timestamp_seconds(start), "valid_to": F.timestamp_seconds(end)}
    )


def fill_sentinel(
    df: DataFrame, column: str, sentinel: int, fallback: str
) -> DataFrame:
    """Replace ``sentinel`` in ``column`` with the ``fallback`` column, e.g. wind speed when there are no gusts."""
    return df.withColumn(
        column,
        F.when(F.col(column) == sentinel, F.col(fallback)).otherwise(F.col(column)),
    )


def transpose_forecasts(validated: DataFrame) -> DataFrame:
    """Explode valid forecasts to one typed row per ``step``, with the short-range (k) or long-range (l) publish time."""
    arrays_sql = ", ".join(f"coalesce(lists[{code}], array())" for code in _LISTS)
    raw_cols = {
        name: F.col("entry")[str(index)] for index, name in enumerate(_LISTS.values())
    }
    typed_cols = {
        name: text if name in ("f_type", "rvrcat") else strict_long(text)
        for name, text in raw_cols.items()
    }
    return (
        validated.filter(F.isnull("reason"))
        .selectExpr(
            "* EXCEPT (lists)", f"posexplode(arrays_zip({arrays_sql})) AS (step, entry)"
        )
        .withColumns(typed_cols)
        .withColumn(
            "t_publish",
            F.expr(
                "CASE f_type WHEN 'k' THEN published_short WHEN 'l' THEN published_long END"
            ),
        )
    )


def forecast_table(validated: DataFrame) -> DataFrame:
    """Return forecast steps with their publish time, validity range and listed ``hour``."""
    half_step = F.expr("CASE f_type WHEN 'k' THEN 30 * 60 WHEN 'l' THEN 90 * 60 END")
    return (
        transpose_forecasts(validated)
        .transform(unwrap_hours, *_STEP_ORDER, "hour", "start")
        .transform(midpoint_ranges, *_STEP_ORDER, "t", half_step)
        .transform(fill_sentinel, "wind_stoten", -99, "wind_spd")
        .filter(
            f"t >= TIMESTAMP '{FIRST_FORECAST}' AND t_publish >= TIMESTAMP '{FIRST_FORECAST}'"
        )
        .select(
            "forecast_id",
            "t",
            "f_type",
            "t_publish",
            "valid_from",
            "valid_to",
            *WEATHER_MEASURES,
            "hour",
        )
    )


def check_listed_hours(forecasts: DataFrame) -> None:
    """Raise if any reconstructed timestamp falls outside the clock hour listed in its forecast."""
    mismatches = forecasts.filter(
        F.pmod(time_bucket("t", SECONDS_PER_HOUR), 24) != F.col("hour")
    )
    require_empty(
        mismatches.select("forecast_id", "t", "hour"),
        "each step must fall in its listed hour",
    )
