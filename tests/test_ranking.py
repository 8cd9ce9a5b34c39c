import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdshort.operators import checks, dedup, lookups
from holdshort.operators.ranking import chronological_split, even_quantiles, with_rank
from tests.support import sort_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_ranks_are_contiguous_across_partitions(table):
    groups = {
        "large": random.Random(0).sample(range(10**6), 500),
        None: [5, 3],
        "lone": [1],
    }
    df = table(
        [(group, value) for group, values in groups.items() for value in values],
        "group string, value int",
    )
    expected = [
        (group, value, rank, len(values))
        for group, values in groups.items()
        for rank, value in enumerate(sorted(values))
    ]
    assert collect_sorted_rows(with_rank(df, ["group"], ["value"])) == sort_rows(
        expected
    )


@pytest.mark.parametrize("steps", [2, 4, 47])
def test_quantiles_are_exact(table, steps):
    rng = np.random.default_rng(0)
    groups = {
        "smooth": rng.normal(size=400),
        "tied": rng.choice([1.0, 1.0, 1.0, 7.0], 301),
        "pair": [1.0, 4.0],
        "lone": [2.0],
    }
    rows = [
        (group, float(value)) for group, values in groups.items() for value in values
    ] + [
        ("pair", None),
        ("none", None),
    ]
    result = collect_sorted_rows(
        even_quantiles(
            table(rows, "group string, value double"), ["group"], "value", steps
        )
    )
    assert [(group, n) for group, n, _ in result] == sorted(
        (group, len(values)) for group, values in groups.items()
    )
    for group, _, quantiles in result:
        assert quantiles == pytest.approx(
            np.quantile(groups[group], np.linspace(0, 1, steps + 1))
        )


def test_chronological_split_uses_rank_even_with_tied_timestamps(table):
    split_counts_by_size = {90: (62, 14, 14), 10: (7, 1, 2), 3: (2, 0, 1), 1: (0, 0, 1)}
    df = table(
        [
            (size, min(i, 5), f"{i:03}")
            for size in split_counts_by_size
            for i in range(size)
        ],
        "size int, t int, id string",
    )
    result = collect_sorted_rows(chronological_split(df, ["size"], ["t", "id"]))
    for size, counts in split_counts_by_size.items():
        expected = Counter(dict(zip(["TRAIN", "VALIDATE", "TEST"], counts))).elements()
        assert [row[-1] for row in result if row[0] == size] == list(expected)


def test_deduplication_preserves_whole_rows_including_nulls(table):
    df = table(
        [("a", 1, None), ("a", 2, 5), ("a", 3, None), (None, 4, 6)],
        "key string, place int, value int",
    )
    assert collect_sorted_rows(dedup.dedup_ordered(df, ["key"], "place")) == [
        ("a", 1, None),
        (None, 4, 6),
    ]
    assert collect_sorted_rows(dedup.dedup_ordered(df, ["key"], "place", "last")) == [
        ("a", 3, None),
        (None, 4, 6),
    ]
    assert collect_sorted_rows(dedup.top_per_key(df, ["key"], [F.desc("value")])) == [
        ("a", 2, 5),
        (None, 4, 6),
    ]


def test_unions_match_columns_by_name(table):
    left_df = table([(1, "x")], "a int, b string")
    right_df = table([(1,), (1,)], "a int")
    assert collect_sorted_rows(dedup.union_all(left_df, right_df)) == [
        (1, "x"),
        (1, None),
        (1, None),
    ]
    assert collect_sorted_rows(dedup.union_distinct(left_df, right_df)) == [
        (1, "x"),
        (1, None),
    ]


def test_membership_flag_does_not_duplicate_rows(table):
    df = table([("a",), ("b",), (None,)], "kind string")
    lookup_df = table([("a",), ("a",), (None,)], "name string")
    assert collect_sorted_rows(
        lookups.membership_flag(df, lookup_df, "kind", "name", "listed")
    ) == [
        ("a", True),
        ("b", False),
        (None, False),
    ]


def test_size_checks_never_truncate(spark):
    assert len(lookups.collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 2 rows"):
        lookups.collect_at_most(spark.range(3), 2, "rows")
    assert lookups.broadcast_if_small(spark.range(3), max_rows=2).count() == 3


def test_duplicate_key_error_includes_example(table):
    with pytest.raises(checks.DataCheckError, match="'copies': 2"):
        checks.require_unique(table([(1,), (1,), (2,)], "id int"), ["id"])


def test_table_diff_ignores_null_values(table):
    left_df = table([(1, 1), (2, 2), (3, None), (4, 4)], "id int, a int")
    right_df = table([(1, 1), (2, 9), (3, 3), (5, 5)], "id int, b int")
    diff_df = checks.diff_tables(left_df, right_df, ["id"], {"a": "b"})
    assert collect_sorted_rows(diff_df, "id", "difference") == [
        (2, "unequal"),
        (4, "missing"),
        (5, "missing"),
    ]
