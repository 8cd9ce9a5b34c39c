"""Assign rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child of the current node is scored by hashing the row key with the child's name and scaling by
its weight, and the highest score is selected (straw buckets in Weil et al., "CRUSH: controlled, scalable, decentralized
placement of replicated data", 2006). Selection probability is proportional to weight, and a child's score is
independent of its siblings. If a row's old and new paths diverge, one of the two subtrees must have changed weight.
"""

import json
import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.operators.ranking import with_rank

_CHILDREN_TYPE = "array<array<struct<number: int, seed: long, weight: double>>>"


class Shard(NamedTuple):
    """A leaf of the placement tree. A weight of zero drains the shard."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def build_uniform_layout(
    n_shards: int, racks_per_region: int = 2, shards_per_rack: int = 2
) -> list[Shard]:
    """Build a layout of equally weighted shards numbered from 0, filling racks and regions in order.

    Adding a shard in a new region moves rows only to that shard. Adding one to an existing region also moves rows
    to the region's other shards, because the region's total weight increases.
    """
    racks = [number // shards_per_rack for number in range(n_shards)]
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", number)
        for number, rack in enumerate(racks)
    ]


def _build_tree_levels(layout: Sequence[Shard]) -> list[list[list[dict]]]:
    """Return the nodes at each tree level, grouped by parent and ordered by parent number."""
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("shard numbers must differ")
    if not all(0 <= shard.weight < math.inf for shard in layout) or not any(
        shard.weight for shard in layout
    ):
        raise ValueError("weights must be finite, none negative and one positive")

    levels, parents = [], [()]
    for depth in (1, 2, 3):
        weights, children = Counter(), defaultdict(list)
        for shard in sorted(layout):
            weights[shard[:depth]] += shard.weight
        for index, (path, weight) in enumerate((+weights).items()):
            seed = xxhash.xxh64_intdigest(json.dumps(path).encode()) >> 1
            children[path[:-1]].append(
                {
                    "number": path[2] if depth == 3 else index,
                    "seed": seed,
                    "weight": weight,
                }
            )
        levels.append([children[parent] for parent in parents])
        parents = list(+weights)
    return levels


def shard_for_key(key: Column | str, layout: Sequence[Shard]) -> Column:
    """Return the shard number for a key, determined only by the key and layout. Null is a valid key."""

    def score_child(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child.seed), 11) + 1) / 2.0**53
        return F.struct(
            (F.log(uniform) / child.weight).alias("length"),
            child.number.alias("number"),
        )

    node = F.lit(0)
    for level in _build_tree_levels(layout):
        children = F.get(F.from_json(F.lit(json.dumps(level)), _CHILDREN_TYPE), node)
        node = F.array_max(F.transform(children, score_child)).number
    return node


def assign_shards(
    df: DataFrame, layout: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add or overwrite each row's ``shard`` and its ``slot`` within the shard, contiguous from 0 in key order.

    Rows with the same key get consecutive slots in the same shard; null keys sort last. Slots are computed over
    key ranges to avoid processing an entire shard in a single task.
    """
    row = F.struct("*").alias("row")
    sharded = df.drop("shard", "slot").select(
        shard_for_key(key, layout).alias("shard"), F.col(key).alias("key"), row
    )
    return with_rank(sharded, ["shard"], [F.asc_nulls_last("key")]).select(
        "row.*", "shard", F.col("rank").alias("slot")
    )


def count_shard_moves(
    df: DataFrame, old: Sequence[Shard], new: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Count the rows moved by a layout change, as ``n_rows`` per ``from_shard`` and ``to_shard``."""
    shards = df.select(
        shard_for_key(key, old).alias("from_shard"),
        shard_for_key(key, new).alias("to_shard"),
    )
    return (
        shards.groupBy(*shards.columns)
        .agg(F.count("*").alias("n_rows"))
        .filter("from_shard != to_shard")
    )
