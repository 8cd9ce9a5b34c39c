"""Pack documents into training sequences using minimum bin slack bin packing.

A document is split only if it exceeds the sequence capacity. Packing patterns are computed from the histogram of
piece lengths, which has at most ``capacity`` entries regardless of corpus size. Spark ranks the pieces of each
length, and a piece's rank determines its sequence and offset.

Follows Gupta and Ho, "A new heuristic algorithm for the one-dimensional bin-packing problem" (1999), with each bin
seeded with the longest remaining piece, as proposed by Fleszar and Hindi (2002).
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.llm.tokenizing import ID_BYTES, token_ids
from holdshort.operators.lookups import broadcast_if_small, local_table
from holdshort.operators.ranking import with_rank
from holdshort.session import checkpointed

_PLACEMENT_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, first_offset long, copies long"


def tokenize_and_split_documents(
    docs: DataFrame, tokenizer_path: str | Path, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of ``capacity`` tokens (the last may be shorter).

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and the packed ``ids``. Null or empty text produces one
    piece containing only ``end_id``. Duplicate rows and null ids are processed normally; extra columns are ignored.
    """
    start, length = F.col("start"), F.col("length")
    return (
        docs.select("doc_id", token_ids("text", tokenizer_path, end_id).alias("ids"))
        .withColumn("doc_tokens", F.expr(f"length(ids) DIV {ID_BYTES}"))
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(0), F.col("doc_tokens") - 1, F.lit(capacity))),
        )
        .withColumn("length", F.least(F.col("doc_tokens") - start, F.lit(capacity)))
        .withColumn(
            "ids",
            F.substring(
                "ids",
                (start * ID_BYTES + 1).cast("int"),
                (length * ID_BYTES).cast("int"),
            ),
        )
        .select("doc_id", "start", "length", "doc_tokens", "ids")
    )


def solve_subset_sum(counts: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the multiset of lengths from ``counts`` with the largest sum not exceeding ``capacity``.

    Bit ``s`` of ``reachable`` is set if the lengths tried so far can sum to ``s``. Lengths are tried longest first,
    and backtracking uses as few short ones as possible, saving them for gaps that nothing else can fill.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length in sorted(
        (length for length in counts if length <= capacity), reverse=True
    ):
        history.append((length, reachable))
        for _ in range(min(counts[length], capacity // length)):
            reachable |= reachable << length & capacity_mask
        if reachable >> capacity:
            break

    selected = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def generate_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield ``(pattern, n_sequences)`` pairs covering the histogram; a pattern counts the lengths in one sequence."""
    remaining = +Counter(histogram)
    while remaining:
        longest = max(remaining)
        pattern = solve_subset_sum(
            {**remaining, longest: remaining[longest] - 1}, capacity - longest
        )
        pattern[longest] += 1
        n_sequences = min(
            remaining[length] // copies for length, copies in pattern.items()
        )
        remaining -= {
            length: copies * n_sequences for length, copies in pattern.items()
        }
        yield pattern, n_sequences


def _generate_placements(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield a placement row for each pattern and length, with its range of piece ranks and starting position."""
    next_rank, sequence_id = Counter(), 0
    for pattern, n_sequences in generate_packing_patterns(histogram, capacity):
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + copies * n_sequences, sequence_id, offset, copies
            next_rank[length] += copies * n_sequences
            offset += copies * length
        sequence_id += n_sequences


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, both contiguous from 0.

    Requires ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``; any other length raises ``ValueError``.
    Pieces of equal length are placed in ``doc_id``, ``start`` order, and duplicate rows are placed separately. All
    other columns are preserved, except that existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    pieces = pieces.drop("sequence_id", "offset")
    materialized = checkpointed(
        pieces.select("length", "doc_id", "start", F.struct("*").alias("piece"))
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    placements = broadcast_if_small(
        local_table(
            pieces.sparkSession,
            _generate_placements(histogram, capacity),
            _PLACEMENT_SCHEMA,
        )
    )
    return (
        with_rank(materialized, ["length"], ["doc_id", "start"])
        .join(placements, "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )


def assemble_sequences(
    packed_pieces: DataFrame, capacity: int, pad_id: int
) -> DataFrame:
    """Concatenate pieces into sequences with ``sequence_id``, ``n_tokens``, piece ``offsets`` and packed ``ids``.

    Sequences are padded to ``capacity`` unless their token count is a power of two, which already batches well.
    """
    n_tokens = F.col("n_tokens")
    pad_length = (
        F.when(F.bit_count(n_tokens) > 1, capacity - n_tokens).otherwise(0).cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(ID_BYTES, "little").hex()), pad_length)
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.offset").alias("offsets"),
            F.concat(ids, padding).alias("ids"),
        )
    )
