"""Test the queries and the pipeline on a supplied corpus, edge-case rows and empty tables."""

import hashlib
import html
import re
import zlib
from itertools import accumulate

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from holdshort.llm import queries
from holdshort.sources.store import OutputStore
from tests.llm.corpus import (
    reference_token_ids,
    pack_token_ids,
    make_prose,
    write_corpus,
)
from tests.llm.test_resampling import CLEAN_DOCS, EVEN_LABELS, CORRUPTED_DOCS
from tests.llm.test_simhash import reference_components
from tests.support import assert_same_rows, data_folder, collect_sorted_rows


@pytest.fixture(scope="module")
def data_dir():
    return data_folder("sf0.001")


@pytest.fixture(scope="module")
def docs(data_dir):
    return sorted(
        zip(
            *pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def expected_pieces(docs: list[tuple]) -> list[tuple]:
    docs_with_eos = [(doc_id, [*reference_token_ids(text), 0]) for doc_id, text in docs]
    pieces = [
        (doc_id, start, ids[start : start + 1_024], len(ids))
        for doc_id, ids in docs_with_eos
        for start in range(0, len(ids), 1_024)
    ]
    return [
        (doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids)), doc_tokens)
        for doc_id, start, ids, doc_tokens in pieces
    ]


def test_neighbours_match_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS SELECT * FROM '{data_dir}/embeddings.parquet'"
        )
        expected = pa.table(connection.sql(queries.EMBEDDING_NEIGHBOURS_SQL))
    assert_same_rows(queries.embedding_neighbours(spark, data_dir), expected)


def test_page_texts_match_article_content(spark, data_dir):
    expected = []
    for page in pq.read_table(f"{data_dir}/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(queries.page_texts(spark, data_dir)) == sorted(expected)


def test_packing_preserves_all_pieces_with_little_padding(spark, data_dir, docs):
    layout = collect_sorted_rows(queries.packed_documents(spark, data_dir))
    assert [row[:5] for row in layout] == expected_pieces(docs)
    assert sum(row[2] for row in layout) > 0.97 * 1_024 * len(
        {row[5] for row in layout}
    )


def test_quality_predictions_match_labels(spark, data_dir):
    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    predictions_df = queries.document_quality(spark, data_dir).join(labels_df, "doc_id")
    assert predictions_df.selectExpr("avg(int(keep = (quality = 1)))").first()[0] > 0.97


def test_stored_tokens(spark, data_dir, docs):
    ids_per_doc = [[*reference_token_ids(text), 2] for _, text in docs]
    assert collect_sorted_rows(queries.stored_tokens(spark, data_dir)) == [
        (doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids)))
        for (doc_id, _), start, ids in zip(
            docs, accumulate(map(len, ids_per_doc), initial=0), ids_per_doc
        )
    ]


def test_key_based_sharding_moves_rows_only_to_new_shard(spark, data_dir, docs):
    rows = collect_sorted_rows(queries.document_shards(spark, data_dir))
    assert [row[:4] for row in rows] == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for doc_id, text in docs
    ]
    assert {shard for *_, shard, _, _ in rows} == set(range(8))
    assert {new_shard for *_, shard, _, new_shard in rows if new_shard != shard} == {8}


def test_secret_counts_and_digests(spark, tmp_path):
    # These keys are fake.
    texts = [
        None,
        f"é token={'a1' * 12} AKIA{'X' * 16} q7Zk2Vx9LmP4tR8wYb3NcJ6hG1sD5fAu",
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[{"doc_id": n, "text": text} for n, text in enumerate(texts)],
    )
    base_spans = "assign:2:32,hex:8:32,access:33:53"
    assert collect_sorted_rows(queries.document_secrets(spark, corpus_dir)) == [
        (0, 0, 0, 0, sha256(b""), ""),
        (1, 1, 1, 1, sha256(base_spans.encode()), f"{base_spans},entropy_base64:54:86"),
    ]


def test_secret_assignment_span_starts_at_name_and_detection_depends_on_value(
    spark, tmp_path
):
    # These passwords are fake.
    spans_by_text = {
        "😀 'API_Key' : 'abc.de'": "assign:3:21",
        "password=abcde": "",
        "token=secret=abcdef": "assign:0:19",
    }
    corpus_dir = write_corpus(
        tmp_path,
        documents=[{"doc_id": n, "text": text} for n, text in enumerate(spans_by_text)],
    )
    assert collect_sorted_rows(
        queries.document_secrets(spark, corpus_dir), "doc_id", "base_sha256", "spans"
    ) == [
        (n, sha256(spans.encode()), spans)
        for n, spans in enumerate(spans_by_text.values())
    ]


def test_bpe_round_trip(spark, data_dir, docs):
    assert collect_sorted_rows(queries.bpe_round_trip(spark, data_dir)) == [
        (
            doc_id,
            len(ids := reference_token_ids(text)),
            sha256(pack_token_ids(ids)),
            sha256(text.encode()),
        )
        for doc_id, text in docs
    ]


def test_near_duplicates(spark, data_dir, docs):
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_components(docs)
    ]
    assert collect_sorted_rows(queries.near_duplicates(spark, data_dir)) == expected


@pytest.mark.parametrize(
    "query",
    [
        queries.embedding_neighbours,
        queries.page_texts,
        queries.stored_tokens,
        queries.document_shards,
        queries.document_secrets,
        queries.bpe_round_trip,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_pipeline_applies_each_stage_and_reuses_outputs_on_rerun(spark, tmp_path):
    # This password is fake.
    raw_text, redacted_text = (
        f"{make_prose(500, 200)} password={value} {make_prose(501, 200)}"
        for value in ("hunter2hunter2", "[SECRET]")
    )
    duplicates = [
        (600, CLEAN_DOCS[150][1]),
        (601, CLEAN_DOCS[150][1].replace(" ", "  ")),
    ]
    rows = [
        *CLEAN_DOCS,
        (500, raw_text),
        *duplicates,
        *CORRUPTED_DOCS,
        (2_000, None),
        (2_001, ""),
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            {"doc_id": doc_id, "text": text, "lang": "en"} for doc_id, text in rows
        ],
        labels=[
            {"doc_id": doc_id, "quality": quality} for doc_id, quality in EVEN_LABELS
        ],
    )
    layout = collect_sorted_rows(
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path / "out"))
    )

    store = OutputStore(spark, tmp_path / "out")
    assert collect_sorted_rows(store.read("quality"), "doc_id", "text") == [
        *CLEAN_DOCS,
        (500, raw_text),
        *duplicates,
    ]
    assert collect_sorted_rows(store.read("near_duplicates"), "doc_id", "text") == [
        *CLEAN_DOCS,
        (500, raw_text),
    ]
    assert collect_sorted_rows(store.read("secrets"), "doc_id", "text") == [
        *CLEAN_DOCS,
        (500, redacted_text),
    ]
    assert (
        store.read("secrets").dtypes
        == queries.read_corpus_table(spark, corpus_dir).dtypes
    )
    assert [row[:5] for row in layout] == expected_pieces(
        [*CLEAN_DOCS, (500, redacted_text)]
    )

    part_files = set(tmp_path.rglob("part-*"))
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, corpus_dir, str(tmp_path / "out"))
        )
        == layout
    )
    assert set(tmp_path.rglob("part-*")) == part_files
