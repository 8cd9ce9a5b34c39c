"""Test that importance resampling separates clean from corrupted unlabelled text and samples in proportion to the weights."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from holdshort.llm.resampling import ImportanceResampler, hash_ngrams
from tests.llm.corpus import DOCS, make_prose, with_colliding_columns
from tests.support import sort_rows, collect_sorted_rows

LABELS = "doc_id long, quality int"
# Synthetic text corruptions for these tests.
CORRUPTIONS = [
    lambda text: "### ".join(text.split()),
    lambda text: "!! ".join(text.upper().split()),
    lambda text: " | ".join(text.split()),
    lambda text: " ".join(
        word.strip(".,") for word in text.split()[:3] for _ in range(40)
    ),
]
CLEAN_DOCS = [(n, make_prose(n, 30 + 3 * n)) for n in range(200)]
CORRUPTED_DOCS = [
    (1_000 + n, CORRUPTIONS[n // 2 % 4](make_prose(n, 40 + 9 * n))) for n in range(48)
]
EVEN_LABELS = [
    (n, int(n < 1_000)) for n, _ in CLEAN_DOCS + CORRUPTED_DOCS if n % 2 == 0
]


def test_ngrams_do_not_cross_document_boundaries():
    ngrams, row_indices = hash_ngrams(
        pa.array(["né 42!?", "", " ", "x x"], pa.binary()), 2**20
    )
    a, b, c, x = (
        xxhash.xxh32_intdigest(token.encode()) for token in ("né", "42", "!?", "x")
    )
    expected = [(0, a), (0, b), (0, c), (0, b - a), (0, c - b), (3, x), (3, x), (3, 0)]
    assert Counter(zip(row_indices, ngrams)) == Counter(
        (row_index, value % 2**20) for row_index, value in expected
    )


def test_classifies_unlabelled_documents(table):
    accepted_rows = [
        *CLEAN_DOCS,
        CLEAN_DOCS[1],
        (None, make_prose(900, 90)),
        (3_000, make_prose(901, 40_000)),
    ]
    rejected_rows = [
        *CORRUPTED_DOCS,
        (2_000, None),
        (2_001, ""),
        (2_002, " \n"),
        (None, CORRUPTED_DOCS[0][1]),
        (3, CORRUPTED_DOCS[2][1]),
    ]
    docs_df = with_colliding_columns(
        table([*accepted_rows, *rejected_rows], DOCS),
        "row",
        "keep",
        "document",
        "in_target",
        "quality",
    )
    labels_df = table(
        [*EVEN_LABELS, EVEN_LABELS[0], (5, None), (None, 1), (9_999, 0)], LABELS
    )
    result_df = ImportanceResampler().filter(docs_df, labels_df)
    assert result_df.columns == docs_df.columns
    assert collect_sorted_rows(result_df, "doc_id", "text", "keep") == sort_rows(
        (*row, "clash") for row in accepted_rows
    )


def test_sampling_follows_importance_weights(table):
    """The sample should match the target distribution (75% "yes") rather than the corpus (50% "yes")."""
    docs_df = table([(n, "yes" if n % 2 else "no") for n in range(20_000)], DOCS)
    labels_df = table([(n, 1) for n in range(6_000) if n % 2 or n % 6 == 0], LABELS)
    result_pdf = (
        ImportanceResampler(prior_count=1e-9, passage_ngrams=1)
        .resample(docs_df, labels_df, k=1_000)
        .toPandas()
    )
    assert sorted(set(result_pdf.log_weight)) == pytest.approx(
        [math.log(0.5), math.log(1.5)]
    )
    assert (
        result_pdf.keep.sum() == 1_000
        and result_pdf.sample_key[result_pdf.keep].min()
        > result_pdf.sample_key[~result_pdf.keep].max()
    )
    assert (result_pdf.doc_id[result_pdf.keep] % 2).mean() == pytest.approx(
        0.75, abs=0.04
    )


def test_log_ratios_are_independent_of_partitioning(table):
    docs_df = table(CLEAN_DOCS + CORRUPTED_DOCS, DOCS)
    labels_df = table(EVEN_LABELS, LABELS)
    resampler = ImportanceResampler(max_target_documents=30)
    np.testing.assert_array_equal(
        *(
            resampler.log_ratios(df, labels_df)
            for df in (docs_df, docs_df.repartition(2, "text"))
        )
    )


def test_keeps_non_null_texts_when_labels_are_empty(table):
    result_df = ImportanceResampler().resample(
        table([(1, "some"), (2, "### ###"), (3, None)], DOCS), table([], LABELS)
    )
    assert collect_sorted_rows(result_df, "doc_id", "log_weight", "keep") == [
        (1, 0.0, True),
        (2, 0.0, True),
        (3, None, False),
    ]
