"""Detect near-duplicates using SimHash fingerprints and pivot distance tables.

A pivot distance table holds each fingerprint's Hamming distance to a set of reference fingerprints. By the triangle
inequality, the difference between two rows in any column is a lower bound on the distance between their fingerprints.
Pairs are pruned using that bound, and only the rest are compared bit by bit (Micó, Oncina and Vidal, 1994).

A single table for the whole corpus would require a cross join, so one is built per *cell* (hash bucket). If the bits
are split into ``max_distance + 1`` bands, close fingerprints must match on at least one; a cell is a (band, value)
pair. Oversized cells are split recursively on their remaining bits. No close pair is missed, and every cell that a
task processes is bounded in size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.llm.slabs import to_bytes_list, map_slabs, iter_slab_slices, encode_utf8
from holdshort.operators.dedup import top_per_key, union_all
from holdshort.operators.graph import connected_components
from holdshort.operators.lookups import broadcast_if_small
from holdshort.session import checkpointed, coalesce_for_rows

FINGERPRINT_BITS = 64
HASH_SEED = 42
TABLE_ROWS = 1 << 14
NUM_SALTS = 1 << 10

_EDGE_SCHEMA = "src struct<doc_id: long, fingerprint: long>, dst struct<doc_id: long, fingerprint: long>"


def _to_signed(bits: int) -> int:
    return int.from_bytes(bits.to_bytes(FINGERPRINT_BITS // 8), signed=True)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    def fingerprint_text(text: bytes) -> bytes:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    return pa.array(
        np.frombuffer(b"".join(map(fingerprint_text, to_bytes_list(texts))), np.int64)
    )


def find_close_pairs(
    cells: np.ndarray, fingerprints: np.ndarray, pivots: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row indices for all pairs of unsigned fingerprints in the same cell within ``max_distance``.

    Each cell is sorted by distance to the first pivot, so a row's scan stops once that gap exceeds ``max_distance``.
    """
    table = np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)
    order = np.lexsort((table[:, 0], cells))
    cells = cells[order]
    fingerprints = fingerprints[order]
    table = table[order]
    rows = np.arange(len(fingerprints))
    for step in count(1):
        rows = rows[rows + step < len(fingerprints)]
        rows = rows[
            (cells[rows + step] == cells[rows])
            & (table[rows + step, 0] - table[rows, 0] <= max_distance)
        ]
        if not len(rows):
            return
        candidates = rows[
            np.abs(table[rows + step] - table[rows]).max(axis=1) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(fingerprints[candidates + step] ^ fingerprints[candidates])
            <= max_distance
        ]
        yield order[matches], order[matches + step]


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge new edges into the existing ``roots`` and return the smallest row index in each row's component."""
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    return roots


def _build_spanning_edges(
    pivots: np.ndarray, max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield at most one edge per cell member, preserving the connected components of the cell's close pairs."""
    for cells in (batch["nodes"] for batch in batches):
        for slab_slice in iter_slab_slices(cells.offsets.to_numpy(), TABLE_ROWS):
            nodes = cells[slab_slice].flatten()
            sizes = cells[slab_slice].value_lengths().to_numpy()
            fingerprints = nodes.field("fingerprint").to_numpy().view(np.uint64)
            roots = np.arange(len(nodes))
            for left, right in find_close_pairs(
                np.repeat(np.arange(len(sizes)), sizes),
                fingerprints,
                pivots,
                max_distance,
            ):
                roots = _merge_components(roots, left, right)
            non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch(
                {"src": nodes.take(non_roots), "dst": nodes.take(roots[non_roots])}
            )


@dataclass(frozen=True)
class SimHash:
    """Matches texts whose fingerprints over ``shingle_words``-word shingles differ in at most ``max_distance`` bits.

    The number of ``pivots`` and the ``cell_size`` affect performance only, never the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    pivots: int = 32
    cell_size: int = 2_048

    def __post_init__(self):
        if self.cell_size < 2**self.max_distance:
            raise ValueError(
                "cell_size must be at least 2 ** max_distance, or crowded cells cannot be split"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the 64-bit SimHash as a long: the bits set in over half the XXH64 hashes of the full text's shingles.

        ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than ``shingle_words``
        words is a single shingle. Null, empty or blank text has fingerprint zero.
        """
        fingerprint_slab = partial(_compute_fingerprints, self.shingle_words)
        return map_slabs(encode_utf8(text), lambda: fingerprint_slab, "long")

    def _finer_masks(self, mask: int) -> list[int]:
        """Split the bits outside ``mask`` into bands round-robin and return ``mask`` combined with each band."""
        free_bits = [1 << bit for bit in range(FINGERPRINT_BITS) if not mask >> bit & 1]
        n_bands = self.max_distance + 1
        return [
            mask | _to_signed(sum(free_bits[band::n_bands])) for band in range(n_bands)
        ]

    def _cells(self, nodes: DataFrame, n_nodes: int) -> DataFrame:
        """Group ``nodes`` into cells and return those with between two and ``cell_size`` members."""
        cell_key = ["mask", "value"]
        finalized = []
        total_rows = 0
        members = nodes.withColumn("mask", F.lit(0))
        counts_by_mask = {0: n_nodes}
        while counts_by_mask:
            masks, n_rows = list(counts_by_mask), sum(counts_by_mask.values()) * (
                self.max_distance + 1
            )
            splits = F.map_from_arrays(
                F.lit(masks), F.lit([self._finer_masks(mask) for mask in masks])
            )
            members = members.select(
                "node", F.explode(splits[F.col("mask")]).alias("mask")
            )
            members = members.selectExpr("*", "node.fingerprint & mask AS value")
            members = (
                checkpointed(coalesce_for_rows(members.distinct(), n_rows))
                if finalized
                else members
            )

            counts = coalesce_for_rows(members.groupBy(*cell_key).count(), n_rows)
            oversized = broadcast_if_small(
                counts.filter(F.col("count") > self.cell_size)
            )
            finalized.append(members.join(oversized, cell_key, "left_anti"))
            members = members.join(oversized, cell_key, "left_semi")
            total_rows = total_rows + n_rows
            counts_by_mask = dict(
                oversized.groupBy("mask").sum("count").coalesce(1).collect()
            )
        cells = (
            union_all(*finalized)
            .groupBy(*cell_key)
            .agg(F.collect_list("node").alias("nodes"))
        )
        return coalesce_for_rows(cells.filter("size(nodes) > 1"), total_rows)

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` and an ``is_first`` flag for component roots.

        ``component_id`` is the smallest id in the connected component. Texts without words are matched normally.
        Duplicate rows are preserved, and rows with the same id but different texts are evaluated separately.
        Rows with a null id are not matched and have a null component. Extra columns are ignored.

        Identical fingerprints are first collapsed into one node, and joins on their rows are salted to avoid skew.
        """
        fingerprints = checkpointed(
            docs.select(
                F.col("doc_id").cast("long"),
                self.fingerprint("text").alias("fingerprint"),
            )
        )
        salted = fingerprints.withColumn(
            "salt", F.pmod(F.xxhash64("doc_id"), F.lit(NUM_SALTS))
        )
        node = F.struct(F.min("doc_id").alias("doc_id"), "fingerprint").alias("node")
        grouped = salted.dropna(subset="doc_id").groupBy("fingerprint")
        nodes = checkpointed(
            coalesce_for_rows(
                grouped.agg(node, F.collect_set("salt").alias("salts")),
                fingerprints.count(),
            )
        )

        pivots = np.array(
            [xxhash.xxh64_intdigest(b"pivot", seed) for seed in range(self.pivots)],
            np.uint64,
        )
        cells = self._cells(nodes.select("node"), nodes.count())
        edges = cells.mapInArrow(
            partial(_build_spanning_edges, pivots, self.max_distance), _EDGE_SCHEMA
        )
        roots = nodes.join(connected_components(edges, []), "node", "left").select(
            "fingerprint",
            F.explode("salts").alias("salt"),
            F.coalesce("root", "node").alias("root"),
        )
        root = F.when(F.isnotnull("doc_id"), F.col("root"))
        return salted.join(roots, ["fingerprint", "salt"], "left").select(
            "doc_id",
            "fingerprint",
            root.doc_id.alias("component_id"),
            (root == F.struct("doc_id", "fingerprint")).alias("is_first"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return one row per connected component plus all rows with a null id, preserving all columns.

        The row with the smallest id is kept. If several rows in a component share that id, only one is kept.
        """
        components = checkpointed(self.components(docs).dropna(subset="doc_id"))
        id_stats = components.groupBy("doc_id").agg(
            F.count("*").alias("copies"), F.bool_or("is_first").alias("stays")
        )
        duplicate_ids = broadcast_if_small(id_stats.filter("copies > 1 OR NOT stays"))
        keyed = docs.select("doc_id", F.struct("*").alias("document"))
        deduplicated = keyed.join(duplicate_ids, "doc_id", "left_anti")

        repeated_root_ids = duplicate_ids.filter("stays")
        if not repeated_root_ids.isEmpty():
            candidates = keyed.join(repeated_root_ids, "doc_id", "left_semi")
            candidates = candidates.withColumn(
                "fingerprint", self.fingerprint("document.text")
            )
            root_rows = candidates.join(
                components.filter("is_first"), ["doc_id", "fingerprint"], "left_semi"
            )
            deduplicated = union_all(
                deduplicated,
                top_per_key(root_rows, ["doc_id", "fingerprint"], ["document.text"]),
            )
        return deduplicated.select("document.*")
