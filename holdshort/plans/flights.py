"""Derive flights and their version history from the flight-plan change log."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.columns import (
    FLIGHT_EPOCH_COLUMNS,
    FLIGHT_FIELD_POSITIONS,
    FLIGHT_NUMERIC_COLUMNS,
    HOME_AIRPORT,
    PLAN_KEY,
)
from holdshort.functions.text import build_composite_id
from holdshort.functions.times import SECONDS_PER_HOUR, clean_epochs, time_bucket
from holdshort.operators.dedup import dedup_ordered
from holdshort.operators.intervals import interval_anti_join, interval_join
from holdshort.operators.lookups import membership_flag
from holdshort.operators.sequence import (
    collapse_bursts,
    session_blocks,
    validity_ranges,
)
from holdshort.session import checkpointed

FLIGHT_RANGE = ("flt_sep_first", "flt_sep_last")
_FIELD_TYPES = dict.fromkeys(FLIGHT_NUMERIC_COLUMNS, "long") | dict.fromkeys(
    FLIGHT_EPOCH_COLUMNS, "timestamp"
)
_TYPED_FIELDS = ", ".join(
    f"{name} {_FIELD_TYPES.get(name, 'string')}" for name in FLIGHT_FIELD_POSITIONS
)
UPDATE_SCHEMA = (
    f"{_TYPED_FIELDS}, landplane boolean, civ_reg_gnr boolean, is_local boolean, dep_arr int, "
    "obt_predict timestamp, at_predict timestamp"
)
VERSION_SCHEMA = (
    "flt_sep_id string, flown boolean, flt_sep_first timestamp, flt_sep_last timestamp, "
    f"valid_from timestamp, valid_to timestamp, {UPDATE_SCHEMA}"
)
_HAS_KEY_AND_TIME = "t IS NOT NULL AND sfplid IS NOT NULL AND acid IS NOT NULL"


@dataclass(frozen=True)
class FlightRules:
    """The home airport, the general aviation gate pattern, and the gaps in seconds that end bursts and flights."""

    home: str = HOME_AIRPORT
    private_gates: str = "A[12][0-9]|GD|GL|HG"
    burst_gap: int = 2
    flight_gap: int = 8 * SECONDS_PER_HOUR


RULES = FlightRules()


def latest_aircraft_types(catalogue: DataFrame) -> DataFrame:
    """Deduplicate the catalogue by designator, keeping the last row."""
    aircraft_types = catalogue.filter(F.isnotnull("designator")).select(
        "designator", "description", "wtc", "row_id"
    )
    return dedup_ordered(aircraft_types, ["designator"], "row_id", keep="last").drop(
        "row_id"
    )


def usable_updates(log: DataFrame) -> DataFrame:
    """Convert epochs to timestamps and keep the updates with a plan number, a callsign and a valid time."""
    return clean_epochs(log, FLIGHT_EPOCH_COLUMNS).filter(_HAS_KEY_AND_TIME)


def unusable_updates(log: DataFrame) -> DataFrame:
    """Return the updates missing a plan number, a callsign or a valid time, with their raw values."""
    invalid = clean_epochs(log.withColumn("_logged", F.col("t")), ["t"]).filter(
        f"NOT ({_HAS_KEY_AND_TIME})"
    )
    return invalid.withColumn("t", F.col("_logged")).drop("_logged")


def flight_flags(updates: DataFrame, rules: FlightRules = RULES) -> DataFrame:
    """Add the flags ``civ_reg_gnr`` (general aviation) and ``is_local`` (both or neither endpoint is the home airport).

    A private flight is identified by its gate or by a callsign that matches its registration.
    """
    is_private = (
        F.col("reg").isin(F.col("acid"), F.concat(F.lit("N"), "acid"))
        | F.col("depgnr").rlike(rules.private_gates)
        | F.col("arrgnr").rlike(rules.private_gates)
    )
    is_local = F.col("adep").eqNullSafe(rules.home) == F.col("dest").eqNullSafe(
        rules.home
    )
    return updates.withColumns(
        {"civ_reg_gnr": F.coalesce(is_private, F.lit(False)), "is_local": is_local}
    )


def flight_direction(updates: DataFrame, home: str = HOME_AIRPORT) -> DataFrame:
    """Add ``dep_arr``: 0 departure, 1 arrival, 2 neither, 3 both; null if the origin or destination is null."""
    departs = F.col("adep") == home
    arrives = F.col("dest") == home
    direction = (
        F.when(departs & ~arrives, 0)
        .when(arrives & ~departs, 1)
        .when(~departs & ~arrives, 2)
        .when(departs & arrives, 3)
    )
    return updates.withColumn("dep_arr", direction)


def best_times(updates: DataFrame) -> DataFrame:
    """Add the best available estimates of off-block time, ``obt_predict``, and arrival time, ``at_predict``."""
    return updates.withColumns(
        {
            "obt_predict": F.coalesce("tobt", "eobt", "sobt"),
            "at_predict": F.coalesce("slot", "eta"),
        }
    )


def clean_flight_log(
    log: DataFrame,
    catalogue: DataFrame,
    tiebreakers: Sequence[str] = ("log_id",),
    rules: FlightRules = RULES,
) -> DataFrame:
    """Keep each burst's last update and add traffic flags and time estimates. ``tiebreakers`` order equal timestamps."""
    debounced = collapse_bursts(
        usable_updates(log), PLAN_KEY, "t", tiebreakers, rules.burst_gap
    ).select(*FLIGHT_FIELD_POSITIONS)
    landplanes = catalogue.filter(F.col("description") == "LandPlane")
    return (
        membership_flag(debounced, landplanes, "actype", "designator", "landplane")
        .transform(flight_flags, rules)
        .transform(flight_direction, rules.home)
        .transform(best_times)
    )


def flown_flights(updates: DataFrame, rules: FlightRules = RULES) -> DataFrame:
    """Return one flight per plan and actual departure or arrival time at the home airport.

    A flight ends at the last update containing that time and begins at the start of that update's session.
    A corrected time therefore produces a second flight that overlaps the first.
    """
    actual_times = F.array(
        F.when(F.col("adep") == rules.home, F.col("atd")),
        F.when(F.col("dest") == rules.home, F.col("ata")),
    )
    sessions = session_blocks(updates, PLAN_KEY, "t", rules.flight_gap)
    return (
        updates.select(*PLAN_KEY, "t", F.explode(actual_times).alias("actual"))
        .filter(F.isnotnull("actual"))
        .groupBy(*PLAN_KEY, "actual")
        .agg(F.max("t").alias("flt_sep_last"))
        .withColumn("block", time_bucket("flt_sep_last", rules.flight_gap))
        .join(sessions, [*PLAN_KEY, "block"])
        .select(
            build_composite_id(*PLAN_KEY, F.unix_seconds("actual")).alias("flt_sep_id"),
            *PLAN_KEY,
            F.lit(True).alias("flown"),
            F.col("session_start").alias("flt_sep_first"),
            "flt_sep_last",
        )
    )


def cancelled_flights(
    updates: DataFrame, flown: DataFrame, rules: FlightRules = RULES
) -> DataFrame:
    """Sessionize the updates outside any flown flight into cancelled flights. Their ids end in DNF (did not fly)."""
    flown_ranges = flown.select(*PLAN_KEY, *FLIGHT_RANGE)
    unmatched = interval_anti_join(
        updates.select(*PLAN_KEY, "t"),
        flown_ranges,
        PLAN_KEY,
        "t",
        *FLIGHT_RANGE,
        closed=True,
    )
    return (
        session_blocks(unmatched, PLAN_KEY, "t", rules.flight_gap)
        .groupBy(*PLAN_KEY, F.col("session_start").alias("flt_sep_first"))
        .agg(F.max("last").alias("flt_sep_last"))
        .select(
            build_composite_id(
                *PLAN_KEY, F.unix_seconds("flt_sep_last"), F.lit("DNF")
            ).alias("flt_sep_id"),
            *PLAN_KEY,
            F.lit(False).alias("flown"),
            *FLIGHT_RANGE,
        )
    )


def identify_flights(updates: DataFrame, rules: FlightRules = RULES) -> DataFrame:
    """Distinguish flights that reuse a plan number and callsign. ``updates`` is a cleaned, materialized log."""
    flown = checkpointed(flown_flights(updates, rules))
    return flown.unionByName(cancelled_flights(updates, flown, rules))


def flight_versions(updates: DataFrame, rules: FlightRules = RULES) -> DataFrame:
    """Return each flight's updates, each valid until the next. The last version has an empty validity range."""
    updates = checkpointed(updates)
    flights = checkpointed(identify_flights(updates, rules))
    flight_updates = interval_join(
        updates, flights, PLAN_KEY, "t", *FLIGHT_RANGE, closed=True
    )
    return validity_ranges(flight_updates, ["flt_sep_id"], "t").select(
        "flt_sep_id", "flown", *FLIGHT_RANGE, "valid_from", "valid_to", *updates.columns
    )
