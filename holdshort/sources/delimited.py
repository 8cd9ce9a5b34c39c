"""Read and write quoted CSV with a header: aircraft types, weather dumps, runway forms and exported datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from holdshort.sources.tables import SCHEMAS

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With a null marker that never occurs in the data, an empty field is read as null and a quoted empty field as ''.
_NULL_MARKER = "\uffff"
_FORM_HEADERS = {"start": "t_start", "period": "period_text"}
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 8


def write_csv(
    df: DataFrame, path: str, mode: str = "error", partition_by: str | None = None
) -> None:
    """Write CSV that round-trips through ``read_csv``. Map columns are serialized as JSON.

    Unless already configured, partitioned writes enable concurrent output writers to avoid sorting each task's rows.
    """
    if partition_by and df.sparkSession.conf.get(_OPEN_FILES_SETTING, None) is None:
        df.sparkSession.conf.set(_OPEN_FILES_SETTING, _MAX_OPEN_FILES)
    json_cols = {
        field.name: F.to_json(field.name)
        for field in df.schema
        if isinstance(field.dataType, MapType)
    }
    df.withColumns(json_cols).write.save(
        path, "csv", mode, partition_by, **_CSV_OPTIONS
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    line_breaks: bool,
    **options
) -> DataFrame:
    """Read CSV with an explicit schema, failing on malformed records.

    Set ``line_breaks`` if fields such as free text may span lines; such files cannot be split across tasks.
    ``options`` override the CSV defaults, for example ``timeZone`` for timestamps written without an offset.
    """
    read_options = {
        "multiLine": line_breaks,
        "mode": "FAILFAST",
        "nullValue": _NULL_MARKER,
    }
    return (
        spark.read.schema(schema)
        .options(**{**_CSV_OPTIONS, **read_options, **options})
        .csv(path)
    )


def read_aircraft_types(
    spark: SparkSession, path: str, numbered: bool = True, **options
) -> DataFrame:
    """Read the aircraft type catalogue.

    With ``numbered=False``, the input is a single file without ``row_id``, which is generated from the row order.
    """
    schema = StructType.fromDDL(SCHEMAS["aircraft_types"])
    df = read_csv(
        spark, path, schema if numbered else schema[1:], line_breaks=True, **options
    )
    return df if numbered else _with_row_id(df)


def read_runway_forms(
    spark: SparkSession, path: str, numbered: bool = True, **options
) -> DataFrame:
    """Read the runway forms.

    With ``numbered=False``, the input is a single, wider export whose required columns are selected by header name.
    """
    schema = StructType.fromDDL(SCHEMAS["runway_forms"])
    if numbered:
        return read_csv(spark, path, schema, line_breaks=True, **options)
    header = [
        _FORM_HEADERS.get(name, name)
        for name in spark.read.options(**{**_CSV_OPTIONS, **options}).csv(path).columns
    ]
    file_schema = StructType(
        [
            schema[name] if name in schema.names else StructField(name, StringType())
            for name in header
        ]
    )
    return _with_row_id(
        read_csv(spark, path, file_schema, line_breaks=True, **options)
    ).select(*schema.names)


def read_forecasts(
    spark: SparkSession,
    values_path: str,
    meta_path: str,
    min_id: int | None = None,
    **options
) -> tuple[DataFrame, DataFrame]:
    """Read the weather forecast value lists and publication times, optionally only for ``forecast_id >= min_id``."""
    id_filter = F.lit(True) if min_id is None else F.col("forecast_id") >= min_id
    values = read_csv(
        spark, values_path, SCHEMAS["forecast_values"], line_breaks=True, **options
    )
    meta = read_csv(
        spark, meta_path, SCHEMAS["forecast_meta"], line_breaks=True, **options
    )
    return values.filter(id_filter), meta.filter(id_filter)


def has_line_breaks(df: DataFrame) -> bool:
    """Return whether any string column contains a line break."""
    concatenated = F.concat_ws(
        "", *(name for name, dtype in df.dtypes if dtype == "string")
    )
    return not df.filter(concatenated.rlike("[\r\n]")).isEmpty()


def read_horizon_datasets(
    spark: SparkSession,
    directory: str,
    schema: StructType | str,
    line_breaks: bool = False,
) -> DataFrame:
    """Read all CSV datasets in ``directory``, each a file or a directory of part files, and add ``dataset_name``."""
    dataset_name = F.regexp_extract(
        "_metadata.file_path", r"([^/=]+?)(?:\.csv)?(?:/part-[^/]+)?$", 1
    )
    df = read_csv(spark, directory, schema, line_breaks, recursiveFileLookup=True)
    return df.select(dataset_name.alias("dataset_name"), "*")


def _with_row_id(df: DataFrame) -> DataFrame:
    return df.select(F.monotonically_increasing_id().alias("row_id"), "*")
