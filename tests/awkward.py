"""A small synthetic airport dataset covering edge cases: boundary gaps and distances, ties, nulls and duplicates.

All callsigns, lines and files here are synthetic test data, and many are intentionally malformed.
"""

import json
import random
from datetime import timedelta

from holdshort.columns import (
    FLIGHT_FIELD_POSITIONS,
    HORIZONS,
    WEATHER_MEASURE_CODES,
    WEATHER_MEASURES,
    RUNWAY_SLOTS,
)
from holdshort.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR
from tests.support import BASE_EPOCH, at

CALLSIGNS = ("AB1", "ab1", "A_B_2", "É3", "NPHX", "Z9 ")
WAVE_START_TIMES = [
    day * SECONDS_PER_DAY + hour * SECONDS_PER_HOUR - 40
    for day in (0, 1, 2, 3, 4, 9)
    for hour in (0, 1, 9)
]


def _box(x1, y1, x2, y2):
    return [[x1, y1], [x2, y1], [x2, y2], [x1, y2]]


ZONES = {
    "ramp": [
        [-150, -150],
        [450, -150],
        [450, 150],
        [300, 150],
        [300, 0],
        [150, 150],
        [-150, 150],
    ],
    "red_zone_01": _box(-50, -50, 50, 50),
    "red_zone_02": [_box(0, 0, 100, 100), [[0, 0], [1, 1]], _box(-150, 100, -100, 150)],
    "36L_threshold_a": _box(850, -50, 950, 50),
    "36L_threshold_b": [[900, 0], [1000, 100], [800, 100], [900, 0]],
    "24_threshold": _box(900, -150, 1000, 0),
    "rwy_18R/36L": _box(1100, -200, 1600, 200),
    "air": [
        *_box(-3000, -3000, 3000, 3000),
        [-3000, -3000],
        *_box(-500, -500, 1500, 500),
        [-500, -500],
    ],
}


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    positions = _positions(rng)
    flight_log = _make_flight_log(rng)
    history = _make_history(rng)
    forecast_meta, forecast_values = _make_forecasts(rng)
    return {
        "positions": _shuffle_and_assign_ids(rng, positions, "report_id"),
        "flight_log": _shuffle_and_assign_ids(rng, flight_log, "log_id"),
        "feed_lines": _shuffle_and_assign_ids(
            rng, _make_feed_lines(rng, positions, flight_log), "line_id"
        ),
        "zone_files": [
            {
                "file_name": "a.json",
                "body": json.dumps(
                    {**ZONES, "24_threshold": _box(0, 0, 9, 9)}, indent=1
                ),
            },
            {
                "file_name": "b.json",
                "body": json.dumps(
                    {"24_threshold": ZONES["24_threshold"], "text": "no ring"}
                ),
            },
            {
                "file_name": "c.json",
                "body": '{"ramp": [[0, 0], [1, 0], [1, 1]]} trailing',
            },
            {"file_name": "d.json", "body": "[]"},
        ],
        "map_shapes": _shuffle_and_assign_ids(rng, _make_shapes(rng), "shape_id"),
        "aircraft_types": [
            {
                "row_id": 1,
                "designator": "JET",
                "description": "LandPlane",
                "wtc": "M",
                "model": 'say "hi", \\',
            },
            {"row_id": 2, "designator": "JET", "description": "Amphibian", "wtc": None},
            {"row_id": 3, "designator": "BIG", "description": "LandPlane", "wtc": "H"},
            {"row_id": 4, "designator": " BIG", "description": "", "wtc": "L"},
            {"row_id": 5, "designator": None, "description": "LandPlane", "wtc": "J"},
        ],
        "forecast_meta": forecast_meta,
        "forecast_values": forecast_values,
        "runway_forms": _shuffle_and_assign_ids(rng, _make_forms(rng), "row_id"),
        "departure_history": (
            history := _shuffle_and_assign_ids(rng, history, "sample_id")
        ),
        "external_scores": _make_scores(rng, history),
        "result_lines": _shuffle_and_assign_ids(
            rng, _make_result_lines(rng), "line_id"
        ),
    }


def _shuffle_and_assign_ids(rng, rows, id_column):
    return [
        {id_column: 7 * index - 20, **row}
        for index, row in enumerate(rng.sample(rows, len(rows)))
    ]


def _maybe_edge_case(rng, default, *edge_cases, share=0.1):
    return rng.choice(edge_cases or [None]) if rng.random() < share else default


def _positions(rng):
    taxi_out = [
        (0, 0),
        (150, 30),
        (450, 15),
        (600, 5),
        (750, 15),
        (900, 0),
        (1100, 16),
        (1400, 205),
        (2000, 300),
    ]
    rows = []
    for wave_start in WAVE_START_TIMES:
        for callsign in rng.sample(CALLSIGNS, 5):
            route = _maybe_edge_case(
                rng, taxi_out, taxi_out[::-1], taxi_out[::-1] + taxi_out, share=0.3
            )
            second = wave_start
            for x, speed in route:
                for _ in range(rng.randint(1, 9)):
                    second += _maybe_edge_case(
                        rng, _maybe_edge_case(rng, 1, 0, 2, 5), 1_799, 1_800, share=0.01
                    )
                    y = _maybe_edge_case(
                        rng, 0.0, None, 50.0, -50.0, 100.0, 150.0, share=0.2
                    )
                    rows.append(
                        {
                            "t": at(second),
                            "f_id": callsign,
                            "x": float(x),
                            "y": y,
                            "gs": _maybe_edge_case(rng, speed),
                        }
                    )
    parked_times = range(-3 * SECONDS_PER_DAY, 5 * SECONDS_PER_DAY, 1_799)
    return rows + [
        {
            "t": at(s),
            "f_id": "VAN",
            "x": _maybe_edge_case(rng, 0.0, 200.0, share=0.01),
            "y": 0.0,
        }
        for s in parked_times
    ]


def _make_flight_log(rng):
    rows = []
    for wave_start in WAVE_START_TIMES:
        for callsign in CALLSIGNS:
            start = BASE_EPOCH + wave_start
            airports = _maybe_edge_case(
                rng,
                ("EHAM", "XAAA"),
                ("XAAA", "EHAM"),
                ("EHAM", "EHAM"),
                (None, "XAAA"),
                share=0.3,
            )
            plan = {
                "sfplid": rng.randrange(3),
                "acid": callsign,
                "adep": airports[0],
                "dest": airports[1],
            }
            offsets = [
                -11 * SECONDS_PER_HOUR,
                -11 * SECONDS_PER_HOUR + 1,
                -3 * SECONDS_PER_HOUR,
                -2 * SECONDS_PER_HOUR,
                -1_802,
                -1_800,
                -1_797,
                0,
                0,
                300,
                900,
            ]
            for offset in rng.sample(offsets, 8):
                estimated_time = start + rng.choice(
                    [-601, -600, 0, 0, 40, 600, 1_840, 1_839]
                )
                actual_time = (
                    _maybe_edge_case(rng, start + 200, start + 260, 0)
                    if offset > 0
                    else rng.choice([None, 0, 31_535_999])
                )
                rows.append(
                    {
                        **{
                            name: _maybe_edge_case(rng, value, share=0.01)
                            for name, value in plan.items()
                        },
                        "t": _maybe_edge_case(
                            rng, start + offset, None, 5, 2**62, share=0.03
                        ),
                        "asrt": (
                            _maybe_edge_case(rng, start, start - 3, None)
                            if offset >= 0
                            else 0
                        ),
                        "atd": actual_time,
                        "ata": actual_time,
                        rng.choice(["tobt", "eobt", "sobt"]): _maybe_edge_case(
                            rng, estimated_time
                        ),
                        rng.choice(["slot", "eta"]): estimated_time,
                        "actype": _maybe_edge_case(
                            rng, "JET", "BIG", "jet", None, share=0.2
                        ),
                        "trwy": _maybe_edge_case(rng, "36L", "36", "18R", None),
                        "depgnr": _maybe_edge_case(
                            rng, "D7", "XA12", "A31", "HG", None
                        ),
                        "reg": _maybe_edge_case(rng, "XXAAA", "PHX", "AB1", None),
                    }
                )
    return rows


def _make_feed_lines(rng, positions, flight_log):
    lines = []
    for report in rng.choices(positions[:60], k=200):
        timestamp = int(report["t"].timestamp()) + rng.choice([0, 30 * SECONDS_PER_DAY])
        fields = [
            timestamp,
            rng.randrange(9),
            "",
            " -1.5 ",
            ".5",
            "+3",
            7,
            " ",
            report["f_id"],
            2**63 - 1,
        ]
        fields[rng.randrange(10)] = _maybe_edge_case(
            rng, "4", "7.5", "", "NaN", "1,5", 2**63, "-4", "1;1", share=0.5
        )
        lines.append((".ast.gz", ";".join(map(str, fields))))
    for update in rng.choices(flight_log, k=150):
        shifted_update = {
            **update,
            "t": (update["t"] or 0)
            + rng.choice([-2, 0, 0, 1, 3, 8 * SECONDS_PER_HOUR]),
            "sid": f"S {rng.random()}",
        }
        fields = [""] * _maybe_edge_case(rng, 51, 50, 53)
        for name, position in FLIGHT_FIELD_POSITIONS.items():
            fields[position - 1] = (
                "  " if shifted_update.get(name) is None else f" {shifted_update[name]}"
            )
        fields[24] = _maybe_edge_case(rng, "1 2", "1.0", "x")
        lines.append((".flt.gz", ";".join(fields)))
    lines += [(".ast.gz", ""), (".flt.gz", ""), (".txt", "1;2;3")]
    return [
        {"file_name": f"2023060{rng.randint(1, 3)}{suffix}", "line_text": text}
        for suffix, text in lines
    ]


def _make_shapes(rng):
    def make_point():
        return {
            "x": _maybe_edge_case(rng, 100.0 * rng.randrange(20), None, 0.0625, 0.1875),
            "y": 50.0 * rng.randrange(-2, 3),
        }

    return [
        {
            "layer": _maybe_edge_case(rng, "red_lines", "RED_LINES", None),
            "shape_type": _maybe_edge_case(rng, "LWPOLYLINE", "LINE", "ARC"),
            "points": _maybe_edge_case(
                rng, [make_point() for _ in range(rng.randrange(5))]
            ),
        }
        for _ in range(140)
    ]


def _make_forecasts(rng):
    def make_timestamp_text(timestamp):
        date = f"{timestamp.day}/{timestamp.month}/{timestamp.year}"
        return _maybe_edge_case(
            rng,
            f"{date} {timestamp:%H:%M:%S}".removesuffix(" 00:00:00"),
            None,
            "31/2/2023",
            "1/1/1900",
        )

    meta_rows, value_rows = [], []
    for forecast_id, wave_start in zip(
        rng.sample(range(1_000), 90), WAVE_START_TIMES * 5
    ):
        start = at(
            wave_start
            + 40
            - rng.choice(
                [0, SECONDS_PER_HOUR, 2 * SECONDS_PER_HOUR + 30, 3 * SECONDS_PER_HOUR]
            )
        )
        publish_times = {
            name: make_timestamp_text(start - timedelta(seconds=40))
            for name in ("t_publ_short", "t_publ_long")
        }
        forecast = {
            "forecast_id": forecast_id,
            "t_start_short": make_timestamp_text(start),
            **publish_times,
        }
        meta_rows += _maybe_edge_case(
            rng,
            [forecast],
            [forecast, forecast],
            [forecast, {**forecast, "valid_for_period": "?"}],
            [],
            share=0.15,
        )
        values_by_code = {
            code: [
                _maybe_edge_case(rng, rng.randint(2, 9), -99, "1.5", "")
                for _ in range(5)
            ]
            for code in WEATHER_MEASURE_CODES
        }
        values_by_code[1005] = [
            _maybe_edge_case(
                rng, (start.hour + h) % 24, 24, "x", start.hour, share=0.03
            )
            for h in (0, 1, 2, 5, 8)
        ]
        values_by_code[1006] = [_maybe_edge_case(rng, kind, "K") for kind in "kkkll"]
        for code, entries in _maybe_edge_case(
            rng, values_by_code, {}, {7: [1]}, share=0.05
        ).items():
            text = " ".join(map(str, entries))
            texts = _maybe_edge_case(
                rng,
                [text],
                [],
                [None],
                [text, text],
                [text, f"1{text}"],
                [f"{text} "],
                share=0.02,
            )
            value_rows += [
                {"forecast_id": forecast_id, "row_code": code, "data_text": text}
                for text in texts
            ]
    return meta_rows, value_rows


def _make_forms(rng):
    periods = [
        "0000-0100",
        "2300--0100",
        "0600=0630",
        "01000400",
        "-0700-UFN ",
        "0600-0600",
        "2959-0000",
        "UFN",
        None,
    ]
    return [
        {
            "form_id": wave_start,
            "form_timestamp": _maybe_edge_case(
                rng,
                at(
                    wave_start
                    - rng.choice(
                        [0, 1_800, 3 * SECONDS_PER_HOUR, 3 * SECONDS_PER_HOUR - 1]
                    )
                ),
            ),
            "t_start": _maybe_edge_case(
                rng, at(wave_start + rng.choice([-SECONDS_PER_HOUR, -1_760, 0, 40]))
            ),
            "period_text": rng.choice(periods),
            "wfs_id": rng.choice([None, 1, 2]),
            "mas_datetime": at(rng.choice([None, 0, 60])),
            "remarks": 'two\r\nlines, "quoted"',
            **{slot: rng.choice(["24", "06", "-", None]) for slot in RUNWAY_SLOTS},
        }
        for wave_start in WAVE_START_TIMES * 12
    ]


def _make_history(rng):
    zone_durations = [
        "{'36L_queue': 30, 'ramp': 5}",
        '{"04/22_queue": 7, "36l_queue": 2}',
        "{'36L_queue': 4",
        "{}",
        None,
    ]
    gates = ["D7", "d7", "SA1", "1s", "É1B"]
    rows = []
    for flight in range(130):
        request_time = rng.randrange(50) * 15 * SECONDS_PER_DAY + rng.choice(
            [0, 0, 600, 3_916, 3_917]
        )
        taxi_seconds = rng.choice([480, 600, 600, 720, 900, 3_000])
        flight_fields = {
            "flt_sep_id": f"F{flight % 125}",
            "t_taxi": taxi_seconds,
            "t_taxi_end": at(request_time + taxi_seconds),
            "rwy": "18R/36L",
        }
        flight_fields |= {
            "final_trwy": rng.choice(["36L", "36L", "04", "22", "06"]),
            "t_spent": rng.choice(zone_durations),
        }
        for horizon in (
            _maybe_edge_case(rng, HORIZONS[:3], HORIZONS[:2]) if flight else HORIZONS
        ):
            rows.append(
                {
                    **flight_fields,
                    **{
                        name: _maybe_edge_case(rng, rng.choice([3, 4, 10]))
                        for name in (*WEATHER_MEASURES, "n_dep", "n_arr")
                    },
                    **{
                        slot: rng.choice(["24", "-", "", None]) for slot in RUNWAY_SLOTS
                    },
                    "horizon": horizon,
                    "t_predict": at(request_time),
                    "temp": _maybe_edge_case(rng, 3, 2, None) if flight else 3,
                    "s_missed_rwy": (
                        _maybe_edge_case(rng, 0, 1, share=0.05) if flight else 0
                    ),
                    "s_missed_red_zone": 0,
                    "rvrcat": rng.choice(["OK", "(null)", None]),
                    "trwy": rng.choice(["36L", "36L", "24", None]),
                    "center_crossing": rng.choice(["V", "-", "", None]),
                    "depgnr": (
                        _maybe_edge_case(rng, rng.choice(gates), "S12", "12", None)
                        if flight
                        else "D7"
                    ),
                    "wtc": rng.choice(["M", "H", None]),
                    "actype": rng.choice(["10", "9", " JET", "𝔸", "ﬁ"]),
                }
            )
    return rows


def _make_scores(rng, history):
    def make_score_rows(file_name, horizon):
        sample_ids = [row["sample_id"] for row in history if row["horizon"] == horizon]
        return [
            {
                "sample_id": sample_id,
                "file_name": file_name,
                "predicted_t_taxi": _maybe_edge_case(rng, rng.uniform(500, 800)),
            }
            for sample_id in sample_ids
        ]

    base_rows = make_score_rows("b.csv", 30)
    return [
        *base_rows,
        *({**row, "file_name": "c.csv"} for row in base_rows),
        *make_score_rows("a.csv", 30),
        *make_score_rows("Z.csv", 0)[:40] * 2,
    ]


def _make_result_lines(rng):
    lines = []
    for _ in range(150):
        record = {
            "name": rng.choice(["a", "b"]),
            "MAE": rng.choice([100, 100.0, 120.5, None, "n/a"]),
            "% <2 min": rng.choice([60, 61.5, None]),
            "time": rng.choice(
                [BASE_EPOCH, "2023-06-01 00:00:00", BASE_EPOCH + 0.5, "yesterday", None]
            ),
            "dataset_train": rng.choice(["ready_h30", "ready_h0", "ready_h300"]),
            "dataset_test": rng.choice(["ready_h30", "ready_h0", None]),
            rng.choice(["model_type", "model_type", "Model_Type"]): rng.choice(
                ["tree", "Tree"]
            ),
        }
        text = json.dumps(record)
        lines.append(
            _maybe_edge_case(
                rng,
                rng.choice([text, text.replace('"', "'")]),
                text[:-1],
                text + "}",
                f"[{text}]",
                "",
                "null",
            )
        )
    return [
        {"file_name": f"{rng.choice('xy')}.results", "line_text": text}
        for text in lines + lines[:20]
    ]
