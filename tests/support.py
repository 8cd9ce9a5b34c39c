"""Helpers for building small tables and comparing results."""

import os
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdshort.session import run_concurrently
from holdshort.sources.tables import SCHEMAS

# Use midnight so that small offsets on either side fall into different day and hour buckets.
BASE = datetime(2023, 6, 1, tzinfo=UTC)
BASE_EPOCH = int(BASE.timestamp())


def data_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(seconds: int | None) -> datetime | None:
    return None if seconds is None else BASE + timedelta(seconds=seconds)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, converting timestamps to seconds since ``BASE``."""

    def normalize_value(value):
        return (
            int((value - BASE).total_seconds())
            if isinstance(value, datetime)
            else value
        )

    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(
        tuple(map(normalize_value, row.values())) for row in table.to_pylist()
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: [
            (value is None, 0 if value is None else value) for value in row
        ],
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write Parquet tables and return their directory. Omitted columns are null and omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(schema))
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@contextmanager
def stop_at(owner: type, method: str, condition):
    """Fail the enclosed job just before the first call to ``method`` whose positional args satisfy ``condition``."""
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if condition(*args):
            raise RuntimeError("stopped for the test")
        return original(*args, **kwargs)

    with patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET enable_progress_bar = false")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_job_matches_sql(
    spark: SparkSession, job, sql: str, data_dirs: list[str]
) -> None:
    """Assert that ``job`` and ``sql`` return the same rows for each data directory, running the checks concurrently."""

    def check(data_dir: str) -> None:
        try:
            assert_same_rows(job(spark, data_dir), run_sql(sql, data_dir))
        except Exception as error:
            error.add_note(f"on {data_dir}")
            raise

    run_concurrently(spark, [partial(check, data_dir) for data_dir in data_dirs])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and small floating-point differences."""
    actual = _normalize_for_comparison(actual)
    expected = _normalize_for_comparison(expected)
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].null_count == expected[name].null_count, name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-9,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            raise AssertionError(
                f"{name} differs: {next(pair for pair in pairs if pair[0][name] != pair[1][name])}"
            )


def _normalize_for_comparison(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    table = table.cast(pa.schema(zip(table.column_names, dtypes)))
    sort_columns = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return table.sort_by([(name, "ascending") for name in sort_columns])
