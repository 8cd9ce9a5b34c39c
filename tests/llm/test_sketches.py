"""Test bottom-k sketches against exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from holdshort.llm.sketches import BottomK, sketch_to_hex
from tests.llm.corpus import DOCS, make_edge_case_documents, make_prose
from tests.support import sort_rows, collect_sorted_rows

PAIRS = "n long, a string, b string"


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def sketch_estimates(pairs_df, bottom_k: BottomK) -> list[tuple]:
    a, b = F.col("a"), F.col("b")
    sketches_df = pairs_df.select(
        "n", bottom_k.sketch(a).alias("a"), bottom_k.sketch(b).alias("b")
    )
    metrics = [
        bottom_k.resemblance(a, b),
        bottom_k.containment(a, b),
        bottom_k.distinct_shingles(a),
    ]
    return collect_sorted_rows(
        sketches_df.select("n", *metrics).toDF(
            "n", "resemblance", "containment", "distinct"
        )
    )


def test_sketch_keeps_smallest_hashes_regardless_of_chunking(table):
    docs = make_edge_case_documents()
    all_hashes = BottomK(size=10**6, part_shingles=10**6).sketch("text").alias("every")
    actual = collect_sorted_rows(
        table(docs, DOCS).select(
            "doc_id", "text", all_hashes, BottomK(16, 5, 7).sketch("text").alias("few")
        )
    )
    assert [row[:2] for row in actual] == sort_rows(docs)
    for _, text, hashes, sketch in actual:
        assert len(set(hashes)) == len(shingles(text)) and sketch == sorted(hashes)[:16]


def test_estimates_are_exact_for_short_texts(table):
    pairs = [
        (0, "a b c d e f g", "b c\td e  f g h i"),
        (1, None, " "),
        (2, "", "word"),
        (3, "few words", "few words"),
        (4, "x x x x x x x x", "x x x x x"),
        (5, "word", None),
    ]
    expected = [
        (0, 2 / 5, 2 / 3, 3),
        (1, 1, 1, 0),
        (2, 0, 1, 0),
        (3, 1, 1, 1),
        (4, 1, 1, 1),
        (5, 0, 0, 1),
    ]
    assert sketch_estimates(table(pairs, PAIRS), BottomK()) == expected


def test_estimates_are_within_tolerance_for_long_texts(table):
    words = make_prose(1, 12_000).split()
    pairs = [
        (n, " ".join(words[:4_000]), " ".join(words[n : n + 7_000]))
        for n in range(0, 5_000, 1_000)
    ]
    for (_, a, b), (_, resemblance, containment, distinct_count) in zip(
        pairs, sketch_estimates(table(pairs, PAIRS), BottomK(512))
    ):
        a, b = shingles(a), shingles(b)
        assert resemblance == pytest.approx(len(a & b) / len(a | b), abs=0.07)
        assert containment == pytest.approx(len(a & b) / len(a), abs=0.09)
        assert distinct_count == pytest.approx(len(a), rel=0.15)


def test_merged_chunk_sketches_match_full_text_sketch(table):
    bottom_k = BottomK(size=32)
    words = make_prose(2, 3_000).split()
    chunks = [
        ("long", " ".join(words[start : start + 104])) for start in range(0, 3_000, 100)
    ]
    null_cases = [(None, "a b"), ("blank", None)]
    schema = "hash string, key string"
    merged_df = bottom_k.merge_groups(
        table([*chunks, chunks[0], *null_cases], schema),
        ["hash"],
        bottom_k.sketch("key"),
    )
    full_text_df = table([("long", " ".join(words)), *null_cases], schema)
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        full_text_df.select("hash", bottom_k.sketch("key").alias("sketch"))
    )


def test_hex_encoding_and_null_sketches(table):
    bottom_k = BottomK()
    sketch_col = F.col("some")
    null_col = F.col("none")
    result_cols = [
        sketch_to_hex(sketch_col),
        bottom_k.resemblance(sketch_col, null_col),
        bottom_k.distinct_shingles(null_col),
    ]
    result_df = (
        table([([-1, 10], None)], "some array<long>, none array<long>")
        .select(*result_cols)
        .toDF("a", "b", "c")
    )
    assert collect_sorted_rows(result_df) == [("f" * 16 + "0" * 15 + "a", None, None)]
