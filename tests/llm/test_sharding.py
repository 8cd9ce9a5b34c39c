"""Test that hierarchical hash sharding respects shard weights and minimises data movement."""

from collections import Counter

import pytest

from holdshort.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    count_shard_moves,
    shard_for_key,
)
from tests.llm.corpus import DOCS, with_colliding_columns
from tests.support import sort_rows, collect_sorted_rows

ROWS = 60_000
LAYOUT = [
    Shard("east", "a", 0, 1),
    Shard("east", "a", 1, 3),
    Shard("east", "b", 2, 2),
    Shard("west", "a", 7, 4),
    Shard("west", "a", 9, 0),
    Shard("idle", "a", 5, 0),
]


@pytest.fixture
def keys(spark):
    return spark.range(ROWS).toDF("doc_id")


def test_shard_sizes_are_proportional_to_weights(keys):
    counts = dict(keys.groupBy(shard_for_key("doc_id", LAYOUT)).count().collect())
    assert counts == pytest.approx(
        {0: ROWS * 0.1, 1: ROWS * 0.3, 2: ROWS * 0.2, 7: ROWS * 0.4}, rel=0.04
    )


def test_reweighting_within_rack_moves_rows_only_within_rack(keys):
    swapped_layout = [
        *reversed(LAYOUT[2:]),
        Shard("east", "a", 0, 3),
        Shard("east", "a", 1, 1),
    ]
    assert collect_sorted_rows(count_shard_moves(keys, LAYOUT, swapped_layout)) == [
        (1, 0, pytest.approx(ROWS * 0.2, rel=0.04))
    ]


def test_increasing_shard_weight_moves_rows_only_into_its_region(keys):
    reweighted_layout = [LAYOUT[0]._replace(weight=5), *LAYOUT[1:]]
    assert collect_sorted_rows(
        count_shard_moves(keys, LAYOUT, reweighted_layout), "from_shard", "to_shard"
    ) == [(1, 0), (2, 0), (2, 1), (7, 0), (7, 1), (7, 2)]


def test_adding_shard_moves_proportional_share_only_to_new_shard(keys):
    moves = collect_sorted_rows(
        count_shard_moves(keys, build_uniform_layout(8), build_uniform_layout(9))
    )
    assert moves == [
        (shard, 8, pytest.approx(ROWS / 72, rel=0.15)) for shard in range(8)
    ]


def test_slots_are_contiguous_with_skewed_and_null_keys(table, many_partitions):
    docs = [
        *((n, "text") for n in range(-100, 300)),
        *[(5, None)] * 200,
        (None, ""),
        (None, ""),
    ]
    sharded_df = assign_shards(
        with_colliding_columns(
            table(docs, DOCS), "shard", "rank", "row", "key", "_part"
        ),
        LAYOUT,
    )
    rows = collect_sorted_rows(sharded_df, "shard", "slot", "doc_id", "text", "rank")
    shard_sizes = Counter(shard for shard, *_ in rows)
    assert [row[:2] for row in rows] == [
        (shard, slot) for shard in (0, 1, 2, 7) for slot in range(shard_sizes[shard])
    ]
    assert sort_rows(row[2:] for row in rows) == sort_rows(
        (*row, "clash") for row in docs
    )
    assert [(row[0], row[2]) for row in rows] == sort_rows(
        (row[0], row[2]) for row in rows
    )


@pytest.mark.parametrize(
    "layout", [[], LAYOUT[-2:], [LAYOUT[0], LAYOUT[0]], [Shard("east", "a", 0, -1)]]
)
def test_rejects_invalid_layouts(layout):
    with pytest.raises(ValueError):
        shard_for_key("doc_id", layout)
