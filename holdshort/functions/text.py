"""Strict parsing of numbers, JSON records and composite identifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def strict_long(text: Column) -> Column:
    """Parse ``text`` as a 64-bit integer, returning null if it is invalid."""
    return F.when(text.rlike(rf"\A{INTEGER_PATTERN}\z"), text.try_cast("long"))


def strict_double(text: Column) -> Column:
    """Parse decimal ``text`` as a finite double, returning null if it is invalid."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(rf"\A{DECIMAL_PATTERN}\z") & (F.abs(number) < float("inf")), number
    )


def parse_json_entries(text: Column, value_type: str = "string") -> Column:
    """Parse ``text`` into ``(key, value)`` entries in source order; null unless it is exactly one JSON object.

    ``from_json`` ignores anything after the first value. To reject trailing content, the text is wrapped in
    an array whose second and final element must be a checksum sentinel.
    """
    checksum = F.crc32(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(',{"'), checksum, F.lit('":0}]'))
    parsed = F.from_json(
        wrapped, f"array<map<string,{value_type}>>", _STRICT_JSON_OPTIONS
    )
    validated = F.filter(
        F.array(parsed),
        lambda maps: (F.size(maps) == 2)
        & F.array_contains(F.map_keys(F.get(maps, 1)), checksum),
    )
    return F.map_entries(F.get(F.get(validated, 0), 0))


def parse_record_entries(text: Column) -> Column:
    """Parse a flat record like ``parse_json_entries``, accepting single or double quotes."""
    return parse_json_entries(F.replace(text, F.lit("'"), F.lit('"')))


def get_entry_value(entries: Column | str, key: Column | str) -> Column:
    """Return the value of the last entry matching ``key``, or null if there is none."""
    return F.try_element_at(
        F.filter(entries, lambda entry: entry["key"] == key), F.lit(-1)
    )["value"]


def build_composite_id(*parts: Column | str) -> Column:
    """Concatenate the parts of a track or flight identifier with underscores."""
    return F.concat_ws("_", *parts)


def split_track_id(track_id: Column | str) -> tuple[Column, Column]:
    """Split a track identifier into callsign and start time. The callsign may itself contain underscores."""
    epoch = F.substring_index(track_id, "_", -1)
    callsign = F.left(track_id, F.length(track_id) - F.length(epoch) - 1)
    return callsign, F.timestamp_seconds(epoch.cast("long"))


def flatten(df: DataFrame) -> DataFrame:
    """Serialise arrays as ``a,b`` and maps as ``a=1,b=2`` to produce scalar columns."""
    serialized_columns = {}
    for field in df.schema:
        if isinstance(field.dataType, ArrayType):
            serialized_columns[field.name] = F.array_join(field.name, ",")
        elif isinstance(field.dataType, MapType):
            pairs_expr = f"transform(sort_array(map_entries({field.name})), e -> concat(e.key, '=', e.value))"
            serialized_columns[field.name] = F.array_join(F.expr(pairs_expr), ",")
    return df.withColumns(serialized_columns)
