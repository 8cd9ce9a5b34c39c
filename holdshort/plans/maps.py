"""Airfield drawing geometry: stand polygons, line segments and vertices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.operators.nearest import nearest_point_join
from holdshort.operators.ranking import with_rank
from holdshort.plans.tracks import dedup_reports
from holdshort.session import repartition_for_rows


def polylines_to_zones(
    shapes: DataFrame, layer: str = "red_lines", prefix: str = "red_zone"
) -> DataFrame:
    """Convert a layer's polylines to polygon rings named ``<prefix>_NN`` in drawing order, rounded to millimetres."""
    polylines = shapes.filter(
        (F.col("layer") == layer) & (F.col("shape_type") == "LWPOLYLINE")
    )
    return with_rank(polylines, ["layer"], ["shape_id"]).select(
        F.format_string("%s_%02d", F.lit(prefix), "rank").alias("zone_name"),
        "shape_id",
        F.expr(
            "transform(points, p -> named_struct('x', bround(p.x, 3), 'y', bround(p.y, 3))) AS ring"
        ),
    )


def vertices(df: DataFrame, points_col: str) -> DataFrame:
    """Explode an array of points into one row per point, with ``vertex_no``, ``x`` and ``y`` columns."""
    exploded = df.select("*", F.posexplode(points_col).alias("vertex_no", "_point"))
    col_index = df.columns.index(points_col)
    return exploded.select(
        *df.columns[:col_index],
        "vertex_no",
        "_point.x",
        "_point.y",
        *df.columns[col_index + 1 :],
    )


def polyline_segments(shapes: DataFrame) -> DataFrame:
    """Split every line and polyline into one row per segment."""
    pairs_sql = "zip_with(slice(points, 1, size(points) - 1), slice(points, 2, size(points)), (a, b) -> array(a, b))"
    return (
        shapes.filter(
            F.col("shape_type").isin("LINE", "LWPOLYLINE") & (F.size("points") >= 2)
        )
        .selectExpr(
            "shape_id",
            f"posexplode({pairs_sql}) AS (segment_no, ends)",
            "layer",
            "shape_type",
        )
        .selectExpr(
            "shape_id",
            "segment_no",
            *(
                f"ends[{endpoint}].{axis} AS {axis}{endpoint + 1}"
                for endpoint in (0, 1)
                for axis in "xy"
            ),
            "layer",
            "shape_type",
        )
    )


def snap_to_drawing(positions: DataFrame, shapes: DataFrame) -> DataFrame:
    """Find the nearest drawing vertex for each report with non-null coordinates."""
    reports = dedup_reports(
        repartition_for_rows(positions, "t", "f_id"), "x", "y"
    ).dropna(subset=["x", "y"])
    shape_vertices = vertices(shapes.select("shape_id", "points"), "points").dropna(
        subset=["x", "y"]
    )
    nearest = nearest_point_join(
        reports, shape_vertices, ["t", "f_id"], ["shape_id", "vertex_no"]
    )
    return nearest.withColumnRenamed("distance", "distance_m")
