"""Parsers for the two live feed formats: position reports and flight-plan updates."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdshort.columns import (
    FLIGHT_FIELD_POSITIONS,
    FLIGHT_LINE_FIELD_COUNT,
    FLIGHT_NUMERIC_COLUMNS,
)
from holdshort.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN
from holdshort.functions.times import MAX_VALID_EPOCH
from holdshort.session import checkpointed
from holdshort.sources.deliveries import read_lines
from holdshort.sources.tables import POSITION_FIELDS

POSITION_SUFFIX = ".ast.gz"
FLIGHT_SUFFIX = ".flt.gz"


class ParseResult(NamedTuple):
    """Parsed rows, which retain the other input columns, and the malformed lines."""

    good: DataFrame
    bad: DataFrame


def read_positions(spark: SparkSession, path: str) -> DataFrame:
    """Read position reports from a file or folder, dropping malformed lines."""
    return parse_position_lines(read_lines(spark, path)).good


def read_flight_log(spark: SparkSession, path: str) -> DataFrame:
    """Read raw flight-plan updates from a file or folder, dropping malformed lines."""
    return parse_flight_lines(read_lines(spark, path)).good


def parse_position_lines(lines: DataFrame) -> ParseResult:
    """Parse lines of exactly ten fields. Numbers may be padded or empty, but timestamp and callsign are required."""
    schema = StructType.fromDDL(POSITION_FIELDS.replace("timestamp", "long"))
    field_specs = {
        field.name: (index, field.dataType.simpleString())
        for index, field in enumerate(schema, 1)
    }
    is_complete = F.expr(
        f"size(_fields) = {len(schema)} AND t BETWEEN 0 AND {MAX_VALID_EPOCH} AND f_id IS NOT NULL"
    )
    valid_df, malformed_df = _parse(lines, F.col("line_text"), field_specs, is_complete)
    return ParseResult(valid_df.withColumn("t", F.timestamp_seconds("t")), malformed_df)


def parse_flight_lines(lines: DataFrame) -> ParseResult:
    """Parse lines of at least 51 fields, keeping 33 of them. All spaces are treated as padding and removed."""
    field_specs = {
        name: (index, "bigint" if name in FLIGHT_NUMERIC_COLUMNS else "string")
        for name, index in FLIGHT_FIELD_POSITIONS.items()
    }
    return _parse(
        lines,
        F.replace("line_text", F.lit(" ")),
        field_specs,
        F.size("_fields") >= FLIGHT_LINE_FIELD_COUNT,
    )


def _parse(
    lines: DataFrame,
    text: Column,
    field_specs: dict[str, tuple[int, str]],
    is_complete: Column,
) -> ParseResult:
    """Cast the ``{name: (index, type)}`` fields in one pass, rejecting incomplete lines and invalid numbers."""
    field_exprs, numeric_checks = [], []
    for name, (index, dtype) in field_specs.items():
        field = f"try_element_at(_fields, {index})"
        if dtype == "string":
            field_exprs.append(f"nullif({field}, '') AS {name}")
            continue
        pattern = DECIMAL_PATTERN if dtype == "double" else INTEGER_PATTERN
        field_exprs.append(
            rf"if({field} RLIKE r'\A *{pattern} *\z', try_cast({field} AS {dtype}), NULL) AS {name}"
        )
        numeric_checks.append(
            f"(trim({field}) = '' OR abs(double({name})) < double('inf'))"
        )
    is_valid = F.coalesce(
        is_complete & F.expr(" AND ".join(numeric_checks)), F.lit(False)
    )
    parsed_df = checkpointed(
        lines.withColumn("_fields", F.split(text, ";"))
        .selectExpr("*", *field_exprs)
        .withColumn("line_text", F.when(~is_valid, F.col("line_text")))
        .drop("_fields")
    )
    valid_df = parsed_df.filter(F.isnull("line_text"))
    malformed_df = parsed_df.filter(F.isnotnull("line_text"))
    return ParseResult(valid_df.drop("line_text"), malformed_df.select(*lines.columns))
