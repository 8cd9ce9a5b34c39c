"""Column expressions for zone tags: runways, stands, holding areas, the ramp and airborne status.

A position's tags are a sorted array of distinct zone names.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ground speeds are in units of 0.25 m/s.
SLOW_SPEED = 15
AIRBORNE_SPEED = 205

HOLDING_AREA_MARKER = "_threshold"


def empty_tags() -> Column:
    return F.array().cast("array<string>")


def tag_airborne(
    tags: Column, ground_speed: Column, min_speed: int = AIRBORNE_SPEED
) -> Column:
    """Add the ``air`` tag when the ground speed is at least ``min_speed``, which is too fast for taxiing."""
    return F.when(
        ground_speed >= min_speed,
        F.sort_array(F.array_union(tags, F.array(F.lit("air")))),
    ).otherwise(tags)


def tag_outer_ramp(tags: Column, include_stands: bool = False) -> Column:
    """Add ``xramp`` to ramp positions outside stand areas, or to all ramp positions if ``include_stands`` is set."""
    is_outer_ramp = F.array_contains(tags, "ramp") & (
        F.lit(include_stands) | ~any_tag_contains(tags, "red_zone")
    )
    return F.when(
        is_outer_ramp, F.sort_array(F.array_union(tags, F.array(F.lit("xramp"))))
    ).otherwise(tags)


def extract_queue_runways(
    tags: Column, ground_speed: Column, max_speed: int = SLOW_SPEED
) -> Column:
    """The runways a slow target is holding for: ``35_threshold_a`` gives ``35``."""
    holding_areas = F.filter(tags, lambda tag: tag.contains(HOLDING_AREA_MARKER))
    runways = F.transform(
        holding_areas, lambda tag: F.substring_index(tag, HOLDING_AREA_MARKER, 1)
    )
    return F.when(
        ground_speed <= max_speed, F.sort_array(F.array_distinct(runways))
    ).otherwise(empty_tags())


def any_tag_contains(tags: Column, substring: str) -> Column:
    """Return whether any tag contains ``substring``, or null if ``tags`` is null."""
    return F.array_join(tags, ",").contains(substring)


def extract_tag_suffix(tags: Column, prefix: str) -> Column:
    """Return the suffix of the first tag that starts with ``prefix``, or null if none matches."""
    first_match = F.get(F.filter(tags, lambda tag: tag.startswith(prefix)), 0)
    return F.substr(first_match, F.lit(len(prefix) + 1))


def runway_matches(runway: Column, strip: Column) -> Column:
    """Return whether ``runway`` (``36L``) is one end of ``strip`` (``18R/36L``), or null if either is null."""
    return F.array_contains(F.split(strip, "/"), runway)
