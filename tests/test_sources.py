"""Tests for readers, writers and file ingestion jobs. All file contents are synthetic; some are deliberately malformed."""

import gzip
import json
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from holdshort import cli, session
from holdshort.jobs import loading, surface
from holdshort.jobs.statements import build_statement
from holdshort.operators.checks import DataCheckError
from holdshort.sources import delimited, feeds
from holdshort.sources.results import append_results, read_results
from holdshort.sources.store import OutputStore
from holdshort.sources.tables import check_schemas, read_table
from holdshort.sources.zones import parse_zone_files, read_polygons, write_zone_file
from tests.support import (
    BASE_EPOCH,
    assert_same_rows,
    at,
    data_folder,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


def write_feed_files(folder, files: dict[str, list[str]]) -> str:
    folder.mkdir(exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_bytes(
            gzip.compress("".join(f"{line}\n" for line in lines).encode())
        )
    return str(folder)


def report(second: int, callsign: str, track: object = 1) -> str:
    return f"{BASE_EPOCH + second};{track};;1.5; 2 ;0;3;90;{callsign};7"


def make_update_line(second: int, gate: str) -> str:
    return ";".join(
        [f"{BASE_EPOCH + second}", "1", "AB 1", *[""] * 24, gate, *[""] * 23]
    )


def test_feed_readers_parse_typed_columns(spark, tmp_path):
    positions_dir = write_feed_files(
        tmp_path / "a",
        {
            "1.ast.gz": [
                report(0, " A"),
                report(1, ""),
                report(2, "A", 7.5),
                f"{report(3, 'A')}\r",
            ]
        },
    )
    assert collect_sorted_rows(
        feeds.read_positions(spark, positions_dir), "t", "f_id", "ssr", "y"
    ) == [
        (0, " A", None, 2.0),
        (3, "A", None, 2.0),
    ]
    flights_dir = write_feed_files(
        tmp_path / "f",
        {
            "1.flt.gz": [
                make_update_line(0, " D 7") + ";extra",
                make_update_line(1, "D7")[:-1],
            ]
        },
    )
    assert collect_sorted_rows(
        feeds.read_flight_log(spark, flights_dir), "t", "acid", "depgnr", "reg"
    ) == [(BASE_EPOCH, "AB1", "D7", None)]


def test_position_ingestion_is_idempotent_and_insert_only(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        positions=[{"report_id": 1, "t": at(0), "f_id": "A", "trk": 0}],
    )
    initial_files = {
        "2.ast.gz": [report(0, "A"), report(1, "A", 2), report(1, "A", 3), "broken"],
        "notes.txt.gz": [report(9, "A")],
    }
    input_dir = write_feed_files(tmp_path / "inbox", initial_files)
    output_dir = str(tmp_path / "out")
    assert collect_sorted_rows(
        loading.ingest_position_files(spark, data_dir, input_dir, output_dir),
        "t",
        "trk",
    ) == [(1, 2)]

    write_feed_files(
        tmp_path / "inbox",
        {
            "1.ast.gz": [report(1, "A", 4), report(2, "A", 5)],
            "2.ast.gz": [report(3, "A")],
        },
    )
    for _ in range(2):
        assert collect_sorted_rows(
            loading.ingest_position_files(spark, data_dir, input_dir, output_dir),
            "t",
            "trk",
        ) == [(1, 2), (2, 5)]
    quarantine_df = spark.read.parquet(f"{output_dir}/bad_position_lines")
    assert collect_sorted_rows(quarantine_df, "file_name", "line_text") == [
        ("2.ast.gz", "broken")
    ]


def test_flight_ingestion_collapses_bursts_across_files(spark, tmp_path, empty_dir):
    input_dir = write_feed_files(
        tmp_path / "inbox",
        {"1.flt.gz": [make_update_line(0, "D1"), make_update_line(10, "D2")]},
    )
    output_dir = str(tmp_path / "out")
    assert collect_sorted_rows(
        loading.ingest_flight_files(spark, empty_dir, input_dir, output_dir),
        "t",
        "depgnr",
    ) == [(0, "D1"), (10, "D2")]
    write_feed_files(
        tmp_path / "inbox",
        {"2.flt.gz": [make_update_line(0, "D3"), make_update_line(12, "D4")]},
    )
    assert collect_sorted_rows(
        loading.ingest_flight_files(spark, empty_dir, input_dir, output_dir),
        "t",
        "depgnr",
    ) == [(0, "D3"), (12, "D4")]


def test_parse_zone_files_skips_invalid_rings(table):
    ring = "[[0, 0], [1e1, 0], [0, -1.5]]"
    file_contents = {
        "a": f'{{"moved": {ring}, "spoilt": {ring}, "twice": [], "twice": [[], {ring}]}}',
        "b": f'{{"moved": [{ring}], "spoilt": [[0, 0], [1, 1]], "quoted": "{ring}", "text": [[0, 0], [1, "1"], [2, 0]],'
        '"3d": [[0, 0, 0], [1, 1, 1], [2, 0, 0]], "gap": [[0, 0], [1, null], [2, 0]], "none": null}',
        "c": f'{{"moved": {ring}}} x',
        "d": f"{{'moved': {ring}}}",
    }
    valid_df, rejected_df = parse_zone_files(
        table(file_contents.items(), "file_name string, body string")
    )
    assert collect_sorted_rows(
        valid_df, "zone_name", "ring_no", "file_name", "ring.x"
    ) == [
        ("moved", 0, "b", [0, 10, 0]),
        ("twice", 1, "a", [0, 10, 0]),
    ]
    expected_rejected = [
        ("a", "twice"),
        *(("b", name) for name in ("3d", "gap", "none", "quoted", "spoilt", "text")),
        ("c", None),
        ("d", None),
    ]
    assert (
        collect_sorted_rows(rejected_df, "file_name", "zone_name") == expected_rejected
    )


def test_zone_file_round_trip(spark, table, tmp_path, many_partitions):
    rings = [
        (name, n, [(n, 0.125), (1, 1), (2, 1e-7)])
        for name, count in (('a "b"', 1), ("many", 20), ("z", 1))
        for n in range(count)
    ]
    zones_df = table(
        rings, "zone_name string, ring_no int, ring array<struct<x: double, y: double>>"
    )
    write_zone_file(zones_df, f"{tmp_path}/file_name=all.json")
    assert collect_sorted_rows(
        read_polygons(spark, str(tmp_path)).drop("file_name")
    ) == collect_sorted_rows(zones_df)


def test_red_zones_are_written_to_numbered_and_merged_files(spark, tmp_path):
    vertices_df = surface.red_zones_from_map(
        spark, data_folder("sf0.001"), str(tmp_path)
    )
    numbered, merged = (
        json.loads(
            "".join(
                part.read_text()
                for part in sorted(
                    (tmp_path / "red_zones" / f"file_name={name}.json").glob("part-*")
                )
            )
        )
        for name in ("numbered", "merged")
    )
    assert sum(map(len, numbered.values())) == vertices_df.count()
    assert sorted(merged["red_zone"]) == sorted(numbered.values())


def test_loaders_match_reference_sql(spark, tmp_path, awkward_dir):
    def export_csv(name: str) -> str:
        delimited.write_csv(read_table(spark, awkward_dir, name), str(tmp_path / name))
        return str(tmp_path / name)

    (tmp_path / "zones").mkdir()
    for name, body in read_table(spark, awkward_dir, "zone_files").collect():
        (tmp_path / "zones" / name).write_text(body)
    output_dir = str(tmp_path / "out")
    results = {
        "zone_files_load": loading.load_zone_files(
            spark, str(tmp_path / "zones"), output_dir
        ),
        "aircraft_types_load": loading.load_aircraft_types(
            spark, export_csv("aircraft_types"), output_dir
        ),
        "forecast_table_build": loading.load_forecasts(
            spark,
            export_csv("forecast_values"),
            export_csv("forecast_meta"),
            output_dir,
        ),
        "runway_plans_build": loading.load_runway_forms(
            spark, export_csv("runway_forms"), output_dir
        ),
    }
    for name, df in results.items():
        assert_same_rows(df, run_sql(build_statement(name), awkward_dir))
    for name in ("skipped_zones", "rejected_forecasts", "rejected_forms"):
        assert spark.read.csv(f"{output_dir}/{name}", header=True).count() > 0


def test_csv_round_trip_preserves_edge_case_strings(spark, table, tmp_path):
    texts = [
        None,
        "",
        " ",
        "06",
        "-",
        '"',
        '""',
        "a,b",
        "\\N",
        "null",
        "#x",
        " two\r\nlines\\",
        "é\r",
    ]
    df = table(
        [(n, text, at(n)) for n, text in enumerate(texts)],
        "n long, text string, t timestamp",
    )
    delimited.write_csv(df, str(tmp_path / "rows"))
    assert_same_rows(
        delimited.read_csv(spark, str(tmp_path / "rows"), df.schema, line_breaks=True),
        df,
    )


def test_csv_readers_derive_ids_from_row_order_and_names_from_file_stem(
    spark, tmp_path
):
    (tmp_path / "types_h0.csv").write_bytes(
        b"maker,model,designator,description,engine,count,wtc\r\n,,B,,,,M\r\n,,A,,,,H\r\n"
    )
    aircraft_types_df = delimited.read_aircraft_types(
        spark, str(tmp_path), numbered=False
    )
    assert collect_sorted_rows(aircraft_types_df, "row_id", "wtc") == [
        (0, "M"),
        (1, "H"),
    ]
    datasets_df = delimited.read_horizon_datasets(
        spark, str(tmp_path), ", ".join(f"c{n} string" for n in range(7))
    )
    assert collect_sorted_rows(datasets_df, "dataset_name", "c2") == [
        ("types_h0", "A"),
        ("types_h0", "B"),
    ]


def test_read_runway_forms_selects_columns_by_header(spark, tmp_path):
    header = "form_id,form_timestamp,planning_id,start,period,remarks,plr1,plr2,ptr1,ptr2,alr1,alr2,atr1,atr2"
    row = "7,2023-06-01 02:00:00,x,2023-06-01 03:00:00,0100-UFN,,06,,,,,,,"
    (tmp_path / "forms.csv").write_text(f"{header},mas_datetime,wfs_id\n{row},,9\n")
    forms_df = delimited.read_runway_forms(
        spark, str(tmp_path), numbered=False, timeZone="Europe/Amsterdam"
    )
    assert collect_sorted_rows(
        forms_df, "form_timestamp", "t_start", "plr1", "wfs_id"
    ) == [(0, 3_600, "06", 9)]


def test_logged_metrics_round_trip(spark, table, tmp_path):
    metrics_df = table(
        [(2.0, 1.0, 60.0, 90.0, None)],
        "rmse double, mae double, pct_2min double, pct_5min double, pct_7min double",
    )
    append_results(metrics_df, str(tmp_path), "first", model_type="mean", t=1.5)
    append_results(metrics_df, str(tmp_path), "second")
    results_df = read_results(spark, str(tmp_path)).filter(F.isnotnull("run_time"))
    expected = [("first", 60.0, None, "mean", 1.5), ("second", 60.0, None, None, None)]
    assert (
        collect_sorted_rows(
            results_df, "run_name", "pct_2min", "pct_7min", "model_type", "fit_seconds"
        )
        == expected
    )
    assert loading.load_run_results(spark, str(tmp_path)).count() == 2


def test_table_failing_validation_is_not_marked_complete(spark, table):
    store = OutputStore(spark)
    with pytest.raises(DataCheckError):
        store.materialize("ids", table([(1,), (1,)], "id int"), unique=["id"])
    assert collect_sorted_rows(store.stage("ids", lambda: table([(2,)], "id int"))) == [
        (2,)
    ]
    assert collect_sorted_rows(store.stage("ids", pytest.fail)) == [(2,)]


def test_store_only_overwrites_its_own_outputs(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    (tmp_path / "theirs" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        OutputStore(spark, tmp_path).materialize("theirs", spark.range(1))
    assert (tmp_path / "theirs" / "notes.txt").exists()
    assert [
        OutputStore(spark, tmp_path).materialize("ours", spark.range(n)).count()
        for n in (3, 2)
    ] == [3, 2]


def test_schema_check_reports_all_errors(spark, table, tmp_path):
    table([(1,)], "file_name int").write.parquet(f"{tmp_path}/zone_files.parquet")
    with pytest.raises(
        DataCheckError,
        match="file_name is int, not string; .*body is missing.*positions is missing",
    ):
        check_schemas(spark, str(tmp_path), ["zone_files", "positions"])


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_cli_runs_job(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "run_leaderboard",
            data_folder("sf0.001"),
            "--places",
            "1",
            "--save",
            str(tmp_path / "best"),
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "best")).select("place").distinct()
    ) == [(1,)]
    args = cli.build_parser().parse_args(
        ["track_states_backfill", "data", "--start", "2023-06-01"]
    )
    assert args.start == at(0)
