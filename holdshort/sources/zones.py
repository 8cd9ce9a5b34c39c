"""Read and write zone files: JSON objects mapping each zone name to a ring ``[[x, y], ...]`` or a list of rings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdshort.functions.text import parse_json_entries
from holdshort.operators.dedup import top_per_key, union_all
from holdshort.session import checkpointed
from holdshort.sources.deliveries import read_documents
from holdshort.sources.feeds import ParseResult


def _variant_array_sql(variant: str) -> str:
    return f"try_variant_get({variant}, '$', 'array<variant>')"


_IS_RING_LIST = f"exists({_variant_array_sql('value')}, a -> exists({_variant_array_sql('a')}, b -> {_variant_array_sql('b')} IS NOT NULL))"
_RINGS = f"if({_IS_RING_LIST}, {_variant_array_sql('value')}, array(value))"
_IS_RING = f"""
    size(points) >= 3 AND forall(points, p -> size({_variant_array_sql('p')}) = 2
        AND forall({_variant_array_sql('p')}, c -> schema_of_variant(c) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'))
"""
_VERTICES = """
    transform(points, p -> named_struct('x', variant_get(p, '$[0]', 'double'), 'y', variant_get(p, '$[1]', 'double')))
"""


def read_polygons(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of zone files and return one row per valid ring."""
    return parse_zone_files(read_documents(spark, folder)).good


def parse_zone_files(documents: DataFrame) -> ParseResult:
    """Return one row per valid ring, along with the rejected files and rings and a ``reason`` for each.

    If several files define the same zone, the last ``file_name`` in sort order takes precedence, so a later file
    can override a zone's geometry.
    """
    files = documents.select(
        "file_name", parse_json_entries(F.col("body"), "variant").alias("entries")
    )
    entries = files.select(
        "file_name", F.posexplode("entries").alias("place", "entry")
    ).select("*", "entry.*")
    rings = (
        top_per_key(
            entries.drop("entry"), ["key"], [F.desc("file_name"), F.desc("place")]
        )
        .selectExpr(
            "key AS zone_name",
            f"posexplode({_RINGS}) AS (ring_no, points)",
            "file_name",
        )
        .withColumn("points", F.expr(_variant_array_sql("points")))
        .selectExpr(
            "zone_name",
            "ring_no",
            f"if({_IS_RING}, {_VERTICES}, NULL) AS ring",
            "file_name",
        )
    )
    rejected = union_all(
        rings.filter("ring IS NULL").selectExpr(
            "file_name", "zone_name", "ring_no", "'not a ring' AS reason"
        ),
        files.filter("entries IS NULL").selectExpr(
            "file_name", "'not a JSON object' AS reason"
        ),
    )
    return ParseResult(rings.filter("ring IS NOT NULL"), rejected)


def write_zone_file(zones: DataFrame, path: str, mode: str = "error") -> None:
    """Write rows of ``zone_name``, ``ring_no`` and ``ring`` as a single JSON object with one line per ring.

    Lines are globally sorted, so concatenating the part files in name order produces the full document.
    """
    zones = checkpointed(zones)
    ring_ranges = zones.groupBy("zone_name").agg(
        F.min("ring_no").alias("first"), F.max("ring_no").alias("last")
    )
    first_zone_name = ring_ranges.agg(F.min("zone_name")).first()[0]
    has_multiple_rings = F.col("first") < F.col("last")
    entry_prefix = F.concat(
        F.when(F.col("zone_name") == F.lit(first_zone_name), "").otherwise(","),
        F.regexp_extract(F.to_json(F.array("zone_name")), r"(?s)\[(.*)\]", 1),
        F.when(has_multiple_rings, ": [").otherwise(": "),
    )
    line = F.concat(
        F.when(F.col("ring_no") == F.col("first"), entry_prefix).otherwise(","),
        F.to_json(F.transform("ring", lambda point: F.array(point["x"], point["y"]))),
        F.when(has_multiple_rings & (F.col("ring_no") == F.col("last")), "]").otherwise(
            ""
        ),
    )
    body = zones.join(ring_ranges, "zone_name").select(
        F.lit(1).alias("section"), "zone_name", "ring_no", line.alias("line")
    )
    braces = zones.sparkSession.sql(
        "VALUES (0, '{'), (2, '}') AS braces(section, line)"
    )
    union_all(body, braces).orderBy("section", "zone_name", "ring_no").select(
        "line"
    ).write.mode(mode).text(path)
