"""Check streaming jobs against their batch equivalents with late data, restarts and a mid-batch failure."""

import re

import pyarrow.parquet as pq
import pytest

from holdshort.functions.times import SECONDS_PER_DAY
from holdshort.jobs.statements import build_statement
from holdshort.operators.lookups import local_table
from holdshort.plans.datasets import with_extended_runway
from holdshort.plans.tracks import track_summaries
from holdshort.sources.store import OutputStore
from holdshort.streaming.surface import LiveTracks
from tests.support import assert_same_rows, at, run_sql


@pytest.fixture
def stated(awkward_dir):
    return lambda projection, name, clauses="": run_sql(
        f"SELECT {projection} FROM ({build_statement(name)}) {clauses}", awkward_dir
    )


def test_long_stream_with_late_data_scans_bounded_number_of_directories(spark):
    job = LiveTracks(OutputStore(spark))
    schema = "report_id long, t timestamp, f_id string"
    reports = []
    dir_counts = []
    for batch_id in range(18):
        rows = [
            (2 * batch_id, at(batch_id * 20 * SECONDS_PER_DAY), "A"),
            (2 * batch_id + 1, at(1_000 * batch_id), "A"),
        ]
        job.apply(local_table(spark, rows, schema), batch_id)
        reports += rows
        for table in (job.positions.table, job.tracks.changes):
            dir_counts.append(
                len(
                    {
                        re.sub("/(month=|part-).*", "", path)
                        for path in table.history().inputFiles()
                    }
                )
            )
    assert max(dir_counts) == 8 and dir_counts[-1] == 4
    assert_same_rows(
        job.result(),
        track_summaries(local_table(spark, reports, schema)).select(
            job.result().columns
        ),
    )
