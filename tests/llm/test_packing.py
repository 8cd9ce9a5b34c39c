"""Test that sequence packing preserves every token, respects capacity and needs little padding."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, product

import pytest

from holdshort.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    tokenize_and_split_documents,
    pack_pieces,
    generate_packing_patterns,
)
from holdshort.llm.queries import TOKENIZER
from holdshort.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import (
    DOCS,
    reference_token_ids,
    make_edge_case_documents,
    pack_token_ids,
    with_colliding_columns,
)
from tests.support import sort_rows, collect_sorted_rows

PIECES = "doc_id long, start long, length long"


@pytest.mark.parametrize("seed", range(30))
def test_subset_sum_matches_brute_force(seed):
    rng = random.Random(seed)
    length_counts = {length: rng.randrange(4) for length in rng.sample(range(3, 40), 5)}
    capacity = rng.randrange(70)
    sums = (
        sum(map(int.__mul__, length_counts, counts))
        for counts in product(*(range(n + 1) for n in length_counts.values()))
    )
    selected = solve_subset_sum(length_counts, capacity)
    assert selected <= Counter(length_counts)
    assert sum(selected.elements()) == max(total for total in sums if total <= capacity)


def test_patterns_pack_tighter_than_first_fit_decreasing():
    assert list(generate_packing_patterns({4: 10**12, 3: 2 * 10**12 + 1}, 10)) == [
        ({4: 1, 3: 2}, 10**12),
        ({3: 1}, 1),
    ]


def test_packs_every_token_exactly_once(table):
    docs, capacity = make_edge_case_documents(), 64
    pieces_df = tokenize_and_split_documents(
        with_colliding_columns(table(docs, DOCS), "ids", "start"),
        resolve_tokenizer_path(TOKENIZER),
        capacity,
        0,
    )
    packed_df = pack_pieces(
        with_colliding_columns(pieces_df, "rank", "offset", "piece", "copies"), capacity
    ).checkpoint()

    docs_with_eos = [(doc_id, [*reference_token_ids(text), 0]) for doc_id, text in docs]
    assert collect_sorted_rows(
        packed_df, "doc_id", "start", "doc_tokens", "ids", "rank"
    ) == sort_rows(
        (
            doc_id,
            start,
            len(ids),
            pack_token_ids(ids[start : start + capacity]),
            "clash",
        )
        for doc_id, ids in docs_with_eos
        for start in range(0, len(ids), capacity)
    )

    pieces_by_sequence = defaultdict(list)
    for sequence_id, *piece in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length", "ids"
    ):
        pieces_by_sequence[sequence_id].append(piece)
    sequences = collect_sorted_rows(assemble_sequences(packed_df, capacity, pad_id=9))
    assert [sequence_id for sequence_id, *_ in sequences] == list(
        range(len(pieces_by_sequence))
    )
    for sequence_id, n_tokens, starts, ids in sequences:
        offsets, lengths, parts = zip(*pieces_by_sequence[sequence_id])
        assert (
            [*offsets, n_tokens]
            == [*starts, n_tokens]
            == list(accumulate(lengths, initial=0))
        )
        assert ids == b"".join(parts) + pack_token_ids(
            [9] * (capacity - n_tokens) * (n_tokens.bit_count() > 1)
        )
        assert n_tokens <= capacity
    assert len(sequences) <= sum(len(ids) for _, ids in docs_with_eos) / capacity + 3


def test_handles_skewed_piece_lengths(table, many_partitions):
    packed_df = pack_pieces(
        table([(n, 0, 3 if n < 900 else 1) for n in range(1_200)], PIECES), 10
    )
    assert collect_sorted_rows(packed_df.groupBy("sequence_id").sum("length")) == [
        (n, 10) for n in range(300)
    ]


def test_accepts_empty_input_and_rejects_invalid_lengths(table):
    assert pack_pieces(table([], PIECES), 10).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(table([(1, 0, 11), (2, 0, None), (3, 0, 0), (4, 0, 5)], PIECES), 10)
