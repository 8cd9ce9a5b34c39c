"""Test SimHash fingerprints and connected components against a brute-force reference."""

import random

import numpy as np
import pytest
import xxhash

from holdshort.llm.simhash import SimHash, find_close_pairs
from tests.llm.corpus import (
    DOCS,
    make_edge_case_documents,
    make_prose,
    with_colliding_columns,
)
from tests.support import sort_rows, collect_sorted_rows


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[n : n + 3]), 42)
        for n in range(max(len(words) - 2, 1))
        if words
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(docs: list[tuple], max_distance: int = 3) -> list[tuple]:
    """Return each row's ID, unsigned fingerprint and the minimum ID in its connected component, comparing all pairs."""
    rows = [(doc_id, reference_fingerprint(text)) for doc_id, text in docs]
    unvisited, component_ids = {
        fingerprint for doc_id, fingerprint in rows if doc_id is not None
    }, {}
    for doc_id, fingerprint in sorted(row for row in rows if row[0] is not None):
        frontier = [fingerprint] if fingerprint in unvisited else []
        for current in frontier:
            frontier += (
                neighbours := {
                    other
                    for other in unvisited
                    if (other ^ current).bit_count() <= max_distance
                }
            )
            unvisited -= neighbours
            component_ids[current] = doc_id
    return sort_rows(
        (doc_id, fingerprint, None if doc_id is None else component_ids[fingerprint])
        for doc_id, fingerprint in rows
    )


def make_near_duplicates(seed: int, count: int, drift: bool) -> list[str]:
    """Generate texts that each differ by one word from the original, or from the previous text if ``drift`` is set."""
    rng = random.Random(seed)
    words = make_prose(seed, 250).split()
    texts = []
    for index in range(count):
        edited = words.copy()
        edited[rng.randrange(len(words))] = f"edit{index}"
        words = edited if drift else words
        texts.append(" ".join(edited))
    return texts


@pytest.mark.parametrize("max_distance", [0, 3, 6])
def test_pivot_pruning_keeps_all_close_pairs(max_distance):
    rng = np.random.default_rng(max_distance)
    flip_masks = np.bitwise_xor.reduce(
        np.uint64(1) << rng.integers(0, 12, (400, 3), np.uint64), axis=1
    )
    fingerprints = rng.integers(0, 2**64, 8, np.uint64).repeat(50) ^ flip_masks
    cells = rng.integers(0, 3, 400)
    batches = find_close_pairs(
        cells, fingerprints, rng.integers(0, 2**64, 16, np.uint64), max_distance
    )
    is_close = (
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    ) & (cells[:, None] == cells)
    actual_pairs = sorted(sorted(pair) for batch in batches for pair in zip(*batch))
    assert actual_pairs == np.argwhere(np.triu(is_close, 1)).tolist()


@pytest.mark.parametrize("cell_size", [2_048, 24], ids=["roomy cells", "crowded cells"])
def test_components_match_reference_for_duplicates_clusters_chains_and_edge_cases(
    table, cell_size
):
    texts = [
        *make_near_duplicates(1, 200, drift=False),
        *make_near_duplicates(2, 60, drift=True),
        *[make_prose(3, 40)] * 150,
        make_prose(3, 40).upper(),
    ]
    random.Random(0).shuffle(texts)
    docs = [
        *make_edge_case_documents(),
        *enumerate(texts, 100),
        (100, "the same id with another text"),
        (None, texts[0]),
    ]
    components_df = SimHash(cell_size=cell_size).components(
        with_colliding_columns(table(docs, DOCS), "fingerprint", "salt", "root")
    )
    actual = sort_rows(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id, _ in collect_sorted_rows(components_df)
    )
    assert actual == reference_components(docs)
    assert (
        len({component_id for *_, component_id in actual})
        < len({fingerprint for _, fingerprint, _ in actual}) - 50
    )


def test_deduplicate_keeps_one_row_per_component(table):
    a, b, c = (make_prose(seed, 50) for seed in range(3))
    expected_rows = [(1, a), (2, b), (2, c), (7, None), (None, a)]
    duplicate_rows = [(1, a), (2, a), (3, a.upper()), (4, f" {b}\n"), (8, ""), (9, c)]
    docs_df = with_colliding_columns(
        table(expected_rows + duplicate_rows, DOCS),
        "document",
        "fingerprint",
        "stays",
        "_place",
    )
    result_df = SimHash().deduplicate(docs_df)
    assert result_df.columns == docs_df.columns
    assert collect_sorted_rows(result_df, "doc_id", "text") == sort_rows(expected_rows)
