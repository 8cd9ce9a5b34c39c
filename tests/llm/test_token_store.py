"""Test that the token store round-trips documents in order and writes ORC indexes for data skipping."""

from itertools import accumulate

import pyarrow.orc
import pytest
from pyspark.errors import AnalysisException

from holdshort.llm.queries import TOKENIZER
from holdshort.llm.token_store import TokenStore
from holdshort.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import (
    DOCS,
    reference_token_ids,
    make_edge_case_documents,
    with_colliding_columns,
)
from tests.support import sort_rows, collect_sorted_rows


def test_round_trip_in_document_order(spark, table, tmp_path):
    docs = sort_rows(make_edge_case_documents())
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(
        with_colliding_columns(table(docs, DOCS), "ids", "part", "place"),
        resolve_tokenizer_path(TOKENIZER),
        2,
    )

    expected = [(doc_id, [*reference_token_ids(text), 2]) for doc_id, text in docs]
    stored_rows = [
        row
        for path in sorted(tmp_path.glob("store/part-*"))
        for row in pyarrow.orc.read_table(path).to_pylist()
    ]
    assert [(row["doc_id"], row["ids"]) for row in stored_rows] == expected
    offsets = accumulate((len(ids) for _, ids in expected), initial=0)
    assert collect_sorted_rows(
        store.read().join(store.starts(), "place"), "start", "doc_id", "n_tokens"
    ) == [
        (offset, doc_id, len(ids)) for offset, (doc_id, ids) in zip(offsets, expected)
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(table(docs, DOCS), resolve_tokenizer_path(TOKENIZER), 2)


def rows_scanned(df) -> int:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_lookups_skip_stripes_and_row_groups(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path / "store"))
    docs_df = spark.range(0, 200_000, 2).selectExpr(
        "id AS doc_id", "repeat(string(id % 997) || ' ', 20) AS text"
    )
    store.write(
        docs_df,
        resolve_tokenizer_path(TOKENIZER),
        2,
        stripe_bytes=1 << 15,
        bloom_error_rate=1e-6,
    )

    assert (
        max(
            pyarrow.orc.ORCFile(path).nstripes for path in tmp_path.glob("store/part-*")
        )
        > 1
    )
    assert collect_sorted_rows(store.lookup([77_776]), "ids") == [
        ([*reference_token_ids("10 " * 20), 2],)
    ]
    assert rows_scanned(store.lookup([77_776])) <= 1_000
    # This odd ID is absent but within a row group's min/max range, so only the Bloom filter can rule it out.
    assert rows_scanned(store.lookup([77_777])) == 0
