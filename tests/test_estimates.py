"""Test that approximate reports stay within their error bounds."""

import numpy as np
import pytest

from holdshort.jobs.reports import approx_taxi_time_quantiles
from holdshort.jobs.statements import build_statement
from holdshort.jobs.surface import approx_zone_visitors
from tests.support import data_folder, sort_rows, collect_sorted_rows, run_sql


@pytest.fixture(params=["sf0.01", "awkward"])
def data_dir(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else data_folder(request.param)


def test_taxi_time_quantiles_are_within_rank_error_bound(spark, data_dir):
    exact = run_sql(
        """SELECT ['gate', 'runway', NULL, 'all'][grouping(final_trwy, depgnr) + 1], final_trwy, depgnr, list(t_taxi)
        FROM departure_history WHERE horizon = 0 GROUP BY ROLLUP (final_trwy, depgnr)""",
        data_dir,
    )
    expected_rows = sort_rows(tuple(row.values()) for row in exact.to_pylist())
    for row, (*group_key, taxi_times) in zip(
        collect_sorted_rows(approx_taxi_time_quantiles(spark, data_dir)),
        expected_rows,
        strict=True,
    ):
        assert row[:4] == (*group_key, len(taxi_times))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            ranks = 1 + np.flatnonzero(np.sort(taxi_times) == estimate)
            assert (
                np.abs(ranks - quantile * len(taxi_times)).min()
                <= 0.001 * len(taxi_times) + 1
            )


def test_zone_visitor_counts_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        f"""SELECT zone, coalesce(month, 'all'), count(*), count(DISTINCT f_id)
        FROM (SELECT unnest(tags) AS zone, strftime(t, '%Y-%m') AS month, f_id FROM ({build_statement("tagged_reports")}))
        GROUP BY zone, ROLLUP (month)""",
        data_dir,
    )
    expected_rows = sort_rows(tuple(row.values()) for row in exact.to_pylist())
    for row, expected in zip(
        collect_sorted_rows(approx_zone_visitors(spark, data_dir)),
        expected_rows,
        strict=True,
    ):
        assert row[:3] == expected[:3] and abs(row[3] - expected[3]) <= max(
            0.05 * expected[3], 2
        )
