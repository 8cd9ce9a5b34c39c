"""Test that chunked encoding, via the tokenizer library or BPE merge replay, matches full-text reference encoding."""

import random
from itertools import product

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from holdshort.llm import bpe
from holdshort.llm.queries import RANKS, TOKENIZER
from holdshort.llm.slabs import (
    SLAB_BYTES,
    split_at_offsets,
    decode_strings,
    flatten_binary,
    iter_array_slab_slices,
)
from holdshort.llm.tokenizing import (
    find_chunk_bounds,
    encode_by_chunks,
    token_ids,
    resolve_tokenizer_path,
)
from tests.llm.corpus import (
    DOCS,
    reference_token_ids,
    make_edge_case_documents,
    pack_token_ids,
    load_token_ranks,
)
from tests.support import sort_rows, collect_sorted_rows

EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from("  \n\t'sdlAé1.,!  　\x85\x1cà€😀"), max_size=12
)


@settings(max_examples=1_000, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=3))
def test_chunk_boundaries_align_with_regex_matches(texts):
    data, offsets = flatten_binary(pa.array(texts, pa.binary()))
    chunks = decode_strings(split_at_offsets(data, find_chunk_bounds(data, offsets)))
    chunk_matches, text_matches = (
        [word for part in parts for word in regex.findall(bpe.SPLIT_PATTERN, part)]
        for parts in (chunks, texts)
    )
    assert chunk_matches == text_matches


def test_slabs_cover_each_row_once_and_isolate_oversized_rows():
    values = pa.array(
        [b"skipped", b"ab", b"", b"cd", b"e" * 9, b"f", b""], pa.large_binary()
    )[1:]
    assert [
        values[row_slice].to_pylist() for row_slice in iter_array_slab_slices(values, 4)
    ] == [[b"ab", b"", b"cd"], [b"e" * 9], [b"f", b""]]


def test_each_distinct_chunk_is_encoded_once_across_slabs():
    encoder_inputs = []
    texts = [b"one two two", b" two" * SLAB_BYTES, b"", b"one three."]

    def fake_encode(chunks: pa.Array) -> pa.Array:
        encoder_inputs.extend(chunks.to_pylist())
        return pa.array([chunk.upper() for chunk in chunks.to_pylist()])

    batches = encode_by_chunks(fake_encode, pa.array(texts))
    assert [ids for batch in batches for ids in batch.to_pylist()] == [
        text.upper() for text in texts
    ]
    assert encoder_inputs == [b" three", b" two", b".", b"one"]


def test_encodes_partition_with_only_null_or_empty_texts(table):
    vocabulary = bpe.Vocabulary({bytes([byte]): byte for byte in range(256)})
    token_cols = [
        token_ids("text", resolve_tokenizer_path(TOKENIZER), 7).alias("ended"),
        bpe.encode("text", vocabulary).alias("bare"),
    ]
    assert (
        collect_sorted_rows(table([(1, None), (2, "")], DOCS).select(*token_cols))
        == [(pack_token_ids([7]), b"")] * 2
    )


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_full_text_encoding(table, name):
    docs = make_edge_case_documents()
    path = resolve_tokenizer_path(name)
    token_cols = [
        token_ids("text", path, 7).alias("packed"),
        token_ids("text", path, 7, as_array=True).alias("listed"),
    ]
    expected = [
        (doc_id, [*reference_token_ids(text, name), 7]) for doc_id, text in docs
    ]
    assert collect_sorted_rows(
        table(docs, DOCS).select("doc_id", *token_cols)
    ) == sort_rows((doc_id, pack_token_ids(ids), ids) for doc_id, ids in expected)


@pytest.mark.parametrize("name", [RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_merge_replay_matches_tiktoken_and_round_trips(table, name):
    docs = make_edge_case_documents()
    vocabulary = bpe.Vocabulary.read(resolve_tokenizer_path(name))
    reference_encoder = tiktoken.Encoding(
        name,
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=load_token_ranks(name),
        special_tokens={},
    )
    encoded_df = table(docs, DOCS).select(
        "doc_id", bpe.encode("text", vocabulary).alias("ids")
    )
    expected = [
        (
            doc_id,
            pack_token_ids(reference_encoder.encode_ordinary(text or "")),
            (text or "").encode(),
        )
        for doc_id, text in docs
    ]
    assert collect_sorted_rows(
        encoded_df.withColumn("spelled", bpe.decode("ids", vocabulary))
    ) == sort_rows(expected)


@pytest.mark.parametrize("seed", range(20))
def test_merge_replay_handles_arbitrary_rank_order(seed):
    """Cover overlapping pairs and merges that create a lower-ranked pair."""
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(letters)
        for size in range(2, 6)
        for letters in product(b"ab", repeat=size)
    ]
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([b]) for b in range(256)), *rng.sample(multibyte_tokens, 40)]
        )
    }
    reference_encoder = tiktoken.Encoding(
        "shuffled", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    words = ["".join(rng.choices("aab", k=rng.randrange(6, 30))) for _ in range(200)]
    actual = bpe.MergeReplay(pa.array(words, pa.binary()), bpe.Vocabulary(ranks)).run()
    assert actual.to_pylist() == [
        pack_token_ids(reference_encoder.encode_ordinary(word)) for word in words
    ]


def test_decoding_null_and_unknown_ids(table):
    vocabulary = bpe.Vocabulary(
        {bytes([byte]): byte for byte in range(256)} | {b"ab": 300}
    )
    ids_df = table(
        [(0, None), (1, pack_token_ids([300, 99])), (2, pack_token_ids([299]))],
        "n long, ids binary",
    ).checkpoint()
    decoded_col = bpe.decode("ids", vocabulary).alias("spelled")
    assert collect_sorted_rows(ids_df.filter("n < 2").select("n", decoded_col)) == [
        (0, b""),
        (1, b"abc"),
    ]
    with pytest.raises(PythonException, match="not in the vocabulary"):
        ids_df.select(decoded_col).collect()
    with pytest.raises(ValueError, match="every single byte"):
        bpe.Vocabulary({b"a": 0})
