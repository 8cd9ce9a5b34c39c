"""Byte-level BPE encoding, by replaying merges in rank order, and decoding.

Rather than merging word by word, each task concatenates the distinct words of its partition and indexes their
positions by token pair. Each merge is then applied to all words at once, in rank order, and only the pairs adjacent
to a merged position are reindexed. A word's ids do not depend on the other words, so the result is independent of
partitioning and no text is shuffled.
"""

import base64
from collections.abc import Mapping
from functools import partial
from heapq import heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from holdshort.llm.slabs import (
    split_at_offsets,
    decode_strings,
    flatten_binary,
    concat_by_offsets,
    map_slabs,
    iter_array_slab_slices,
    encode_utf8,
)
from holdshort.llm.tokenizing import ENCODING_SLAB_BYTES, ID_BYTES, encode_by_chunks

# Pre-tokenisation pattern that splits text into words for GPT-2 style vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes of distinct words per replay. Each input byte needs about 60 bytes of memory.
REPLAY_BYTES = 1 << 20

# Marks a word boundary, and is also the rank of a pair that does not merge into a token.
_SENTINEL = 2**31 - 1


class Vocabulary:
    """Tokens indexed by rank, which is also their id, and a lookup table of all mergeable token pairs."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must rank every single byte")
        by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split_at]] << 32 | ranks[token[split_at:]]: rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        self._pairs, self._pair_ranks = np.array(
            [*sorted(merges.items()), (2**63 - 1, _SENTINEL)]
        ).T.copy()

    @classmethod
    def read(cls, path: str | Path) -> "Vocabulary":
        """Load a ``.tiktoken`` file, in which each line holds a base64-encoded token and its rank."""
        lines = filter(None, Path(path).read_bytes().splitlines())
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        )

    def merge_ranks(
        self, left: np.ndarray | int, right: np.ndarray | int
    ) -> np.ndarray:
        """Return the rank of each pair's merged token, or ``_SENTINEL`` if the pair cannot be merged."""
        pairs = np.int64(left) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], _SENTINEL
        )


class MergeReplay:
    """The tokens of many words as a doubly linked list, with an inverted index from each pair to its positions.

    Pairs are keyed by the rank of their merged token. Entries invalidated by an adjacent merge are deleted lazily:
    they stay in the index and are skipped when their rank is processed.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, offsets = flatten_binary(words)
        self._vocabulary = vocabulary
        self._tokens = np.insert(vocabulary.byte_ids[data], offsets, _SENTINEL)
        self._gaps = offsets + np.arange(len(offsets))
        self._word = np.cumsum(self._tokens == _SENTINEL, dtype=np.int32)
        positions = np.arange(len(self._tokens), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._pair_at = np.full_like(positions, _SENTINEL)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._pending: list[int] = []
        self._index(positions[:-1])

    def run(self) -> pa.Array:
        """Apply every merge, lowest rank first and leftmost first within a rank. Return each word's packed ids."""
        while self._pending:
            rank = heappop(self._pending)
            candidates = np.concatenate(self._positions.pop(rank), dtype=np.intp)
            if len(
                valid_positions := np.sort(
                    candidates[self._pair_at[candidates] == rank]
                )
            ):
                self._merge(self._due(valid_positions, rank), rank)
        remaining = np.flatnonzero(self._tokens != _SENTINEL)
        return split_at_offsets(
            self._tokens[remaining].astype("<u4"), remaining.searchsorted(self._gaps)
        )

    def _index(self, positions: np.ndarray) -> None:
        ranks = self._vocabulary.merge_ranks(
            self._tokens[positions], self._tokens[self._after[positions]]
        )
        self._pair_at[positions] = ranks
        entries = np.sort((ranks << 32 | positions)[ranks != _SENTINEL])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = (
            [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
            if len(ranks)
            else []
        )
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts, len(ranks)]), strict=True
        ):
            if rank not in self._positions:
                heappush(self._pending, rank)
            self._positions.setdefault(rank, []).append(positions[start:end])

    def _due(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Return the positions that can be merged in one step while matching a left-to-right merge of each word."""
        same_word = self._word[positions[1:]] == self._word[positions[:-1]]
        if not same_word.any():
            return positions
        earlier = positions[:-1][same_word]
        merge_ranks = self._vocabulary.merge_ranks
        left = self._tokens[self._before[earlier]]
        right = self._tokens[self._after[self._after[earlier]]]
        if (
            min(
                merge_ranks(left, rank).min(),
                merge_ranks(rank, right).min(),
                merge_ranks(rank, rank),
            )
            < rank
        ):
            # A merge would create a lower-rank pair that takes priority, so defer each word's other positions.
            self._index(positions[1:][same_word])
            return positions[np.append(True, ~same_word)]
        overlaps = np.append(False, self._after[positions[:-1]] == positions[1:])
        indices = np.arange(len(positions))
        return positions[
            (indices - np.maximum.accumulate(indices * ~overlaps)) % 2 == 0
        ]

    def _merge(self, left: np.ndarray, rank: int) -> None:
        right = self._after[left]
        next_pos = self._after[right]
        self._tokens[left] = rank
        self._tokens[right] = self._pair_at[right] = _SENTINEL
        self._after[left], self._before[next_pos] = next_pos, left
        prev_pos = self._before[left]
        self._index(
            np.concatenate(
                [left, prev_pos[:1], prev_pos[1:][prev_pos[1:] != left[:-1]]]
            )
        )


def _replay_merges(vocabulary: Vocabulary, chunks: pa.Array) -> pa.Array:
    """Encode chunks as packed ids. A word that is itself a token gets that id, even if no merges produce it."""
    word_lists = pa.array(
        map(regex.compile(SPLIT_PATTERN).findall, decode_strings(chunks)),
        pa.list_(pa.binary()),
    )
    words = word_lists.values.dictionary_encode()
    matches = pc.index_in(words.dictionary, vocabulary.tokens)
    matched_ids = split_at_offsets(
        matches.fill_null(0).to_numpy().astype("<u4"), np.arange(len(matches) + 1)
    )
    ids = pc.if_else(
        matches.is_valid(), matched_ids, MergeReplay(words.dictionary, vocabulary).run()
    )
    return concat_by_offsets(ids.take(words.indices), word_lists.offsets.to_numpy())


def _encode_chunks(vocabulary: Vocabulary, chunks: pa.Array) -> pa.Array:
    encoded = [
        _replay_merges(vocabulary, chunks[rows])
        for rows in iter_array_slab_slices(chunks, REPLAY_BYTES)
    ]
    return pa.concat_arrays(encoded or [chunks])


def _decode(tokens: pa.Array, ids: pa.Array) -> pa.Array:
    data, offsets = flatten_binary(ids)
    token_bytes = tokens.take(data.view("<u4"))
    if token_bytes.null_count:
        raise IndexError("an id is not in the vocabulary")
    return concat_by_offsets(token_bytes, offsets // ID_BYTES)


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as packed token ids, without special tokens. Null or empty text produces no ids."""
    encode_batch = partial(encode_by_chunks, partial(_encode_chunks, vocabulary))
    return map_slabs(
        encode_utf8(text), lambda: encode_batch, "binary", ENCODING_SLAB_BYTES
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode packed token ids to bytes. Null input gives empty bytes, and an out-of-vocabulary id raises an error."""
    decode_batch = partial(_decode, vocabulary.tokens)
    return map_slabs(F.coalesce(ids, F.lit(b"")), lambda: decode_batch, "binary")
