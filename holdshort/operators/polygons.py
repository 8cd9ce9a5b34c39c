"""Point-in-polygon as an equi-join on grid cells.

For each cell, the index stores the zones that fully cover it and, for partially overlapping zones, only the edges
that can affect containment within the cell. Containment follows the even-odd rule and includes the boundary, so
rings may be concave or keyholed.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.session import checkpointed

# A finer grid is slower to build but faster to query, so the cell count scales with cluster size.
CELLS_PER_CORE = 8_000
MAX_CELLS = 250_000
BROADCAST_ENTRIES = 1_000_000

# Edges are oriented so that y1 <= y2; the last one closes the ring.
_EDGES = """
    zip_with(ring, concat(slice(ring, 2, size(ring)), slice(ring, 1, 1)), (a, b) -> if(
        a.y <= b.y,
        named_struct('x1', a.x, 'y1', a.y, 'x2', b.x, 'y2', b.y),
        named_struct('x1', b.x, 'y1', b.y, 'x2', a.x, 'y2', a.y)))
"""

# The edges that intersect a grid row, with the x coordinates at which each enters and leaves the row.
_CLIPPED_EDGES = """
    transform(filter(edges, e -> e.y1 < top AND e.y2 >= bottom), e -> named_struct(
        'edge', e,
        'spans_row', e.y1 <= bottom AND e.y2 >= top,
        'ends', sort_array(array(
            if(e.y1 >= bottom, e.x1, e.x1 + (e.x2 - e.x1) * (bottom - e.y1) / (e.y2 - e.y1)),
            if(e.y2 <= top, e.x2, e.x1 + (e.x2 - e.x1) * (top - e.y1) / (e.y2 - e.y1))))))
"""

# Casts a ray to the right through a ring's candidate edges. Null marks a boundary point and survives parity flips.
_RINGS_CONTAINING_POINT = """
    filter(_undecided, r -> coalesce(aggregate(r.edges, r.odd, (odd, e) ->
        CASE WHEN {y} < e.y1 OR {y} > e.y2 THEN odd
             WHEN (e.x2 - e.x1) * ({y} - e.y1) > (e.y2 - e.y1) * ({x} - e.x1) THEN odd != ({y} < e.y2)
             WHEN (e.x2 - e.x1) * ({y} - e.y1) = (e.y2 - e.y1) * ({x} - e.x1)
                  AND {x} >= least(e.x1, e.x2) AND {x} <= greatest(e.x1, e.x2) THEN NULL
             ELSE odd END), true)).zone_name
"""


@dataclass(frozen=True)
class _GridAxis:
    """A grid axis with cells of ``size``, numbered ``first`` to ``last``. The two outermost cells are unbounded."""

    size: float
    first: int
    last: int

    def cell(self, value: Column) -> Column:
        return F.when(
            value.isNotNull(),
            F.least(
                F.greatest(F.floor(value / self.size), F.lit(self.first)),
                F.lit(self.last),
            ),
        )

    def cells_spanning(self, values: Column) -> Column:
        return F.sequence(
            self.cell(F.array_min(values)), self.cell(F.array_max(values))
        )

    def limits(self, cell: Column) -> tuple[Column, Column]:
        low = F.when(cell > self.first, cell * self.size).otherwise(-math.inf)
        return low, F.when(cell < self.last, (cell + 1) * self.size).otherwise(math.inf)


@dataclass(frozen=True)
class ZoneIndex:
    """A reusable spatial index of named polygons for point-in-polygon lookups."""

    cells: DataFrame
    across: _GridAxis
    up: _GridAxis

    @classmethod
    def build(
        cls,
        zones: DataFrame,
        cell_budget: int | None = None,
        broadcast_entries: int = BROADCAST_ENTRIES,
    ) -> "ZoneIndex":
        """Index rows of ``zone_name`` and ``ring``, an array of ``(x, y)``, on a grid of at most ``cell_budget`` cells.

        The index is broadcast if it has at most ``broadcast_entries`` names and edges, and sort-merge joined otherwise.
        """
        rings = checkpointed(zones.select("zone_name", "ring"))
        axes = _fit_grid(
            rings,
            cell_budget
            or min(
                CELLS_PER_CORE * zones.sparkSession.sparkContext.defaultParallelism,
                MAX_CELLS,
            ),
        )
        cells = checkpointed(_index_cells(rings, *axes))
        (num_entries,) = cells.selectExpr(
            "zeroifnull(sum(size(_covering) + size(flatten(_undecided.edges))))"
        ).first()
        return cls(
            (
                F.broadcast(cells)
                if num_entries <= broadcast_entries
                else cells.hint("merge")
            ),
            *axes,
        )

    def zone_sets(
        self, points: DataFrame, output_col: str = "locs", x: str = "x", y: str = "y"
    ) -> DataFrame:
        """Add the sorted, distinct names of the zones containing each point. Null coordinates match no zone."""
        gridded = points.withColumns(
            {"_cx": self.across.cell(F.col(x)), "_cy": self.up.cell(F.col(y))}
        )
        ray_cast_sql = _RINGS_CONTAINING_POINT.format(x=f"`{x}`", y=f"`{y}`")
        names = f"""
            CASE WHEN _covering IS NULL THEN array()
                 WHEN size(_undecided) = 0 THEN _covering
                 ELSE sort_array(array_union(_covering, {ray_cast_sql})) END
        """
        return gridded.join(self.cells, ["_cx", "_cy"], "left").select(
            *points.columns, F.expr(names).alias(output_col)
        )


def point_in_polygon_join(
    points: DataFrame, zones: DataFrame, x: str = "x", y: str = "y"
) -> DataFrame:
    """Return one row per point and containing zone. Unmatched points are kept with a null ``zone_name``."""
    tagged = ZoneIndex.build(zones).zone_sets(points, "zone_name", x, y)
    return tagged.withColumn("zone_name", F.explode_outer("zone_name"))


def _fit_grid(rings: DataFrame, cell_budget: int) -> list[_GridAxis]:
    """Fit the grid to the 5th-95th percentile of the vertices, so that one very large ring does not coarsen it.

    The cell size is a power of two, which avoids rounding errors when assigning points to cells.
    """
    quantiles = (
        rings.select(F.inline("ring"))
        .agg(*(F.percentile_approx(axis, [0.05, 0.95]) for axis in "xy"))
        .first()
    )
    extents = [extent or [0.0, 0.0] for extent in quantiles]
    cell_size = 2.0 ** math.ceil(
        math.log2(
            max(high - low for low, high in extents) / math.sqrt(cell_budget) or 1
        )
    )
    return [
        _GridAxis(cell_size, math.floor(low / cell_size), math.floor(high / cell_size))
        for low, high in extents
    ]


def _index_cells(rings: DataFrame, x_axis: _GridAxis, y_axis: _GridAxis) -> DataFrame:
    (left, right), (bottom, top) = x_axis.limits(F.col("_cx")), y_axis.limits(
        F.col("_cy")
    )
    grid_rows = (
        rings.withColumns(
            {"edges": F.expr(_EDGES), "columns": x_axis.cells_spanning(F.col("ring.x"))}
        )
        .withColumn("_cy", F.explode(y_axis.cells_spanning(F.col("ring.y"))))
        .withColumns({"bottom": bottom, "top": top})
        .withColumn("clipped", F.expr(_CLIPPED_EDGES))
    )
    # A ray never crosses an edge entirely left of the cell, and always crosses one that spans the row entirely to its
    # right. The tolerance prevents rounding in the clipped endpoints from misclassifying an edge touching the cell.
    tolerance = x_axis.size / 1024
    always_crossed = "c.spans_row AND c.ends[0] > right"
    return (
        grid_rows.select(
            "zone_name", "clipped", "_cy", F.explode("columns").alias("_cx")
        )
        .withColumns({"left": left - tolerance, "right": right + tolerance})
        .selectExpr(
            "_cx",
            "_cy",
            "zone_name",
            f"size(filter(clipped, c -> {always_crossed})) % 2 = 1 AS odd",
            f"filter(clipped, c -> c.ends[1] >= left AND NOT ({always_crossed})).edge AS edges",
        )
        .filter("odd OR size(edges) > 0")
        .groupBy("_cx", "_cy")
        .agg(
            F.expr(
                "sort_array(collect_set(zone_name) FILTER (WHERE size(edges) = 0)) AS _covering"
            ),
            F.expr(
                "collect_list(struct(zone_name, odd, edges)) FILTER (WHERE size(edges) > 0) AS _undecided"
            ),
        )
    )
