"""Shared column definitions: field layouts, forecast codes and model feature roles."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

HOME_AIRPORT = "EHAM"
LOCAL_TIMEZONE = "Europe/Amsterdam"

# Taxi-time prediction horizons, in minutes before the start-up request.
HORIZONS = (0, 30, 120, 180)
MAIN_HORIZON = 30

# 1-based positions of the fields extracted from a 51-field flight-plan line.
FLIGHT_LINE_FIELD_COUNT = 51
FLIGHT_FIELD_POSITIONS = {
    "t": 1,
    "sfplid": 2,
    "acid": 3,
    "adep": 4,
    "dest": 5,
    "eobt": 6,
    "actype": 7,
    "etd": 10,
    "retd": 11,
    "atd": 12,
    "eta": 13,
    "ata": 14,
    "aibt": 15,
    "aobt": 16,
    "eibt": 17,
    "etot": 18,
    "tsat": 19,
    "ttot": 20,
    "asrt": 21,
    "sobt": 22,
    "tobt": 23,
    "slot": 24,
    "firdelay": 25,
    "trwy": 26,
    "lrwy": 27,
    "depgnr": 28,
    "arrgnr": 29,
    "sid": 30,
    "ctot": 37,
    "stack": 42,
    "reg": 43,
    "deicing_state": 49,
    "center_crossing": 50,
}

# Flight-plan fields that hold epoch seconds.
FLIGHT_EPOCH_COLUMNS = (
    "t",
    "eobt",
    "etd",
    "retd",
    "atd",
    "eta",
    "ata",
    "aibt",
    "aobt",
    "eibt",
    "etot",
    "tsat",
    "ttot",
    "asrt",
    "sobt",
    "tobt",
    "slot",
    "ctot",
)
FLIGHT_NUMERIC_COLUMNS = (*FLIGHT_EPOCH_COLUMNS, "sfplid", "firdelay")
PLAN_KEY = ("sfplid", "acid")

# Row codes in a weather dump: the hour of day, the range type and the 18 measures.
HOUR_CODE = 1005
RANGE_TYPE_CODE = 1006
WEATHER_MEASURE_CODES = {
    2001: "rvr5000_1000",
    2003: "rvr1500_300",
    2004: "rvr550_200",
    2005: "rvr350",
    2011: "rvrcat",
    3001: "wind_dir",
    3002: "wind_dir_std",
    3011: "wind_spd",
    3012: "wind_spd_std",
    3021: "wind_stoten",
    4001: "temp",
    4011: "dew",
    5001: "snow",
    5002: "snow_heavy",
    5011: "rain_cool",
    5021: "cb",
    5031: "lightning",
    6001: "rvr5000_2000",
}
WEATHER_MEASURES = tuple(WEATHER_MEASURE_CODES.values())

# Preferred (p) or alternative (a), landing (lr) or take-off (tr) runway, first or second choice.
RUNWAY_SLOTS = ("plr1", "plr2", "ptr1", "ptr2", "alr1", "alr2", "atr1", "atr2")

LABEL = "t_taxi"
CALENDAR_COLUMNS = ("local_doy", "local_dow", "local_mod", "local_week")
TRAFFIC_COUNT_COLUMNS = ("n_civil", "n_dep", "n_arr")


@dataclass(frozen=True)
class Roles:
    """Feature names grouped by encoding. ``circular`` maps a feature to its number of quantile knots."""

    numeric: Sequence[str] = ()
    categorical: Sequence[str] = ()
    circular: Mapping[str, int] = field(default_factory=dict)

    @property
    def features(self) -> list[str]:
        return list(dict.fromkeys([*self.numeric, *self.categorical, *self.circular]))

    def only(self, features: Iterable[str]) -> "Roles":
        """Return a copy restricted to the given features."""
        selected = set(features)
        if unknown := selected.difference(self.features):
            raise ValueError(f"unknown features: {sorted(unknown)}")
        return Roles(
            [name for name in self.numeric if name in selected],
            [name for name in self.categorical if name in selected],
            {
                name: n_knots
                for name, n_knots in self.circular.items()
                if name in selected
            },
        )


ALL_FEATURES = Roles(
    numeric=(
        *TRAFFIC_COUNT_COLUMNS,
        *(name for name in WEATHER_MEASURES if name not in ("rvrcat", "wind_dir")),
    ),
    categorical=(
        "trwy",
        "actype",
        "depgnr",
        "sid",
        "wtc",
        "rvrcat",
        "wind_dir",
        *RUNWAY_SLOTS,
        *CALENDAR_COLUMNS,
        "trwy_ext",
        "center_crossing",
    ),
    circular={"local_doy": 24, "local_mod": 48},
)

# The ten features of the production linear model, and the top ten by feature importance.
SELECTED_FEATURES = ALL_FEATURES.only(
    [
        "n_dep",
        "dew",
        "lightning",
        "rvr5000_2000",
        "actype",
        "depgnr",
        "plr1",
        "plr2",
        "local_mod",
        "trwy_ext",
    ]
)
RANKED_FEATURES = ALL_FEATURES.only(
    [
        "depgnr",
        "actype",
        "trwy",
        "trwy_ext",
        "sid",
        "n_dep",
        "wtc",
        "ptr2",
        "local_week",
        "plr1",
    ]
)
FEATURE_SETS = {
    "all": ALL_FEATURES,
    "chosen": SELECTED_FEATURES,
    "ranked": RANKED_FEATURES,
}
