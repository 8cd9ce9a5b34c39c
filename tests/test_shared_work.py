"""Tests for reusing shared computation across model search candidates."""

from unittest.mock import patch

from holdshort.columns import Roles
from holdshort.models import encoding
from tests.support import at, collect_sorted_rows


def spy_on(target: object, name: str):
    return patch.object(target, name, autospec=True, side_effect=getattr(target, name))


def test_preprocessor_subset_matches_refit_on_same_features(spark):
    df = spark.range(60).selectExpr(
        "id", "id % 5 AS a", "id % 6 AS b", "string(id % 7) AS c", "id % 8 AS d"
    )
    roles = Roles(numeric=["a", "b"], categorical=["c", "d"], circular={"d": 4})
    subset_roles = roles.only(["b", "d"])
    subset = encoding.build_preprocessor(df, roles).only(subset_roles)
    refitted = encoding.build_preprocessor(df, subset_roles)
    assert collect_sorted_rows(subset.encode(df)) == collect_sorted_rows(
        refitted.encode(df)
    )
    assert collect_sorted_rows(subset.categories.vocabulary) == collect_sorted_rows(
        refitted.categories.vocabulary
    )
