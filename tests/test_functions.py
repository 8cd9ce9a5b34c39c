from datetime import UTC, datetime

from pyspark.sql import functions as F

from holdshort.functions import tags, text, times
from holdshort.operators.lookups import local_table
from tests.support import at, collect_sorted_rows


def evaluate(spark, column_fn, cases: dict, data_type: str = "string") -> dict:
    """Apply ``column_fn`` to the keys of ``cases`` and return an input-to-result dict to compare with ``cases``."""
    input_df = local_table(
        spark,
        [(list(c) if isinstance(c, tuple) else c,) for c in cases],
        f"value {data_type}",
    )
    return dict(
        zip(cases, input_df.select(column_fn(F.col("value"))).toArrow()[0].to_pylist())
    )


def test_malformed_periods_are_normalized_or_rejected(spark):
    cases = dict.fromkeys(
        ["0600-1400", "0600=1400", "06001400", "2200--0600", " -0600-1400- "], 480
    )
    cases |= {"0000-UFN": 1439, "0730=UFN": 1439, "0600-0600": 0}
    cases |= dict.fromkeys(
        [
            "UFN",
            "0700-ufn",
            "0700UFN",
            "0600 - 1400",
            "0600---1400",
            "0660-1400",
            "0600-1400\n",
            "",
            None,
        ]
    )
    assert evaluate(spark, times.period_minutes, cases) == cases


def test_forecast_time_parsing_is_day_first_and_strict(spark):
    cases = {
        "1/2/2023": datetime(2023, 2, 1, tzinfo=UTC),
        "12/03/2023 02:30:00": datetime(2023, 3, 12, 2, 30, tzinfo=UTC),
    }
    cases |= dict.fromkeys(
        [
            "29/2/2023",
            "1/2/23",
            "1/2/2023 24:00:00",
            "1/2/2023 ",
            "1/2/2023 1:00:00",
            None,
        ]
    )
    assert evaluate(spark, times.parse_forecast_time, cases) == cases


def test_placeholder_epochs_become_null(table):
    epochs = [
        0,
        31_535_999,
        31_536_000,
        253_402_300_799,
        253_402_300_800,
        2**63 - 1,
        None,
    ]
    cleaned_df = times.clean_epochs(table(zip(epochs), "t long"), ["t"]).dropna()
    assert collect_sorted_rows(cleaned_df.select(F.unix_seconds("t"))) == [
        (31_536_000,),
        (253_402_300_799,),
    ]


def test_local_calendar_uses_airport_timezone(table):
    timestamps = [
        datetime(2018, 12, 30, 23, 30, tzinfo=UTC),
        datetime(2023, 3, 26, 1, 0, tzinfo=UTC),
    ]
    calendar_df = times.add_local_calendar_columns(
        table(zip(timestamps), "t timestamp"), "t"
    ).drop("t")
    assert collect_sorted_rows(calendar_df) == [(85, 0, 180, 12), (365, 1, 30, 1)]


def test_time_range_includes_lookback_and_excludes_end(table):
    df = table([(at(second),) for second in (-11, -10, 0, 9, 10)], "t timestamp")
    assert collect_sorted_rows(
        times.filter_time_range(df, "t", at(0), at(10), lookback=10)
    ) == [(-10,), (0,), (9,)]
    assert times.filter_time_range(df, "t").count() == 5


def test_numbers_are_parsed_strictly(spark):
    long_cases = {
        "7": 7,
        "-07": -7,
        "+7": 7,
        "7.0": None,
        " 7": None,
        "7\n": None,
        "": None,
        str(2**63): None,
    }
    double_cases = {
        "1.5": 1.5,
        ".5": 0.5,
        "1e3": 1000.0,
        "1e999": None,
        "NaN": None,
        "1d": None,
        "0x1p3": None,
    }
    assert evaluate(spark, text.strict_long, long_cases) == long_cases
    assert evaluate(spark, text.strict_double, double_cases) == double_cases


def test_record_must_be_single_complete_json_object(spark):
    cases = {"{'a': 1}": "1", ' {"a": "x", "a": "y"} ': "y", '{"A": 1}': None}
    cases |= dict.fromkeys(
        [
            '{"a": 1',
            '{"a": 1}}',
            '{"a": 1},{"b": 0}',
            '{"a": 1}] x',
            '[{"a": 1}]',
            "null",
            "",
            None,
        ]
    )
    assert (
        evaluate(
            spark,
            lambda line: text.get_entry_value(text.parse_record_entries(line), "a"),
            cases,
        )
        == cases
    )


def test_track_ids_split_at_the_last_underscore(table):
    ids_df = table([("TUG_4_A", at(0))], "f_id string, t timestamp").select(
        text.build_composite_id("f_id", F.unix_seconds("t")).alias("id")
    )
    assert collect_sorted_rows(ids_df.select(*text.split_track_id("id"))) == [
        ("TUG_4_A", 0)
    ]


def test_outer_ramp_excludes_stands_by_default(spark):
    cases = {
        ("ramp",): ["ramp", "xramp"],
        ("ramp", "red_zone_01"): ["ramp", "red_zone_01"],
        ("ramp2",): ["ramp2"],
    }
    assert evaluate(spark, tags.tag_outer_ramp, cases, "array<string>") == cases
    with_stands = evaluate(
        spark,
        lambda value: tags.tag_outer_ramp(value, include_stands=True),
        cases,
        "array<string>",
    )
    assert with_stands["ramp", "red_zone_01"] == ["ramp", "red_zone_01", "xramp"]


def test_speed_thresholds_are_inclusive(spark):
    zones = F.lit(["35_threshold_a", "35_threshold_b", "ramp"])
    queue_cases = {15: ["35"], 16: [], None: []}
    airborne_cases = {204: False, 205: True, None: False}
    assert (
        evaluate(
            spark, lambda gs: tags.extract_queue_runways(zones, gs), queue_cases, "long"
        )
        == queue_cases
    )
    assert (
        evaluate(
            spark,
            lambda gs: tags.any_tag_contains(tags.tag_airborne(zones, gs), "air"),
            airborne_cases,
            "long",
        )
        == airborne_cases
    )


def test_runway_match_requires_exact_designator_of_either_end(spark):
    cases = {"36L": True, "18R": True, "36": False, "18R/36L": False, None: None}
    assert (
        evaluate(
            spark, lambda runway: tags.runway_matches(runway, F.lit("18R/36L")), cases
        )
        == cases
    )
