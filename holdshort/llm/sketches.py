"""Bottom-k sketches of texts, implemented as column expressions that run entirely in the JVM.

A sketch is the sorted array of the ``size`` smallest distinct hashes of a text's word shingles. Sketches are
mergeable, so long texts are sketched in batches and groups of documents by merging their sketches.
See Broder, "On the resemblance and containment of documents" (1997), and Beyer et al., "On synopses for
distinct-value estimation under multiset operations" (2007).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.operators.dedup import top_n_per_key

_MAX_HASH = 2**63 - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it inside a loop."""
    return F.transform(F.array(value), body)[0]


@dataclass(frozen=True)
class BottomK:
    """Build sketches of ``size`` hashes over shingles of ``shingle_words`` words, in batches of ``part_shingles``.

    Estimates are exact until the sketches are full, after which the error is about ``1 / sqrt(size)``.
    They are null if any input sketch is null.
    """

    size: int = 64
    shingle_words: int = 5
    part_shingles: int = 256

    def sketch(self, text: Column | str) -> Column:
        """Compute the sketch of a text. Words are split on whitespace and compared without normalisation.

        A text with fewer than ``shingle_words`` words is one shingle. A null, empty or blank text has an empty sketch.
        """
        words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), "")
        return _let(
            F.transform(words, lambda word: F.xxhash64(word)), self._sketch_of_words
        )

    def _sketch_of_words(self, word_hashes: Column) -> Column:
        n_shingles = F.greatest(F.size(word_hashes) - self.shingle_words + 1, F.lit(1))

        def merge_batch(acc: Column, batch_start: Column) -> Column:
            starts = F.sequence(
                batch_start, F.least(batch_start + self.part_shingles - 1, n_shingles)
            )
            hashes = F.transform(
                starts,
                lambda start: F.xxhash64(
                    F.slice(word_hashes, start, self.shingle_words)
                ),
            )
            return self.merge(acc, self._up_to(hashes, self._limit(acc)))

        empty_sketch = F.array().cast("array<long>")
        batch_starts = F.sequence(F.lit(1), n_shingles, F.lit(self.part_shingles))
        return F.when(
            F.size(word_hashes) > 0,
            F.aggregate(batch_starts, empty_sketch, merge_batch),
        ).otherwise(empty_sketch)

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two sketches into the sketch of the union of their shingles."""
        return F.slice(F.sort_array(F.array_union(left, right)), 1, self.size)

    def merge_groups(
        self, df: DataFrame, keys: Sequence[str], sketch: Column | str
    ) -> DataFrame:
        """Merge sketches by key, including null keys. Each task sends at most ``size`` hashes per key to the merge."""
        hashes_df = df.select(
            F.struct(*keys).alias("key"), F.explode_outer(sketch).alias("hash")
        ).distinct()
        bottom_k_df = top_n_per_key(
            hashes_df, ["key"], [F.asc_nulls_last("hash")], self.size
        )
        merged_df = bottom_k_df.groupBy("key").agg(
            F.sort_array(F.collect_list("hash")).alias("sketch")
        )
        return merged_df.select("key.*", "sketch")

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two shingle sets, or return 1 if both are empty."""
        return self._shared_part(F.array_union(left, right), left, right, F.lit(1.0))

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of ``query``'s shingles found in ``reference``, or return 1 if ``query`` is empty.

        The result is null if ``reference`` is so much larger that no ``query`` hash falls within its sketch's range.
        """
        return self._shared_part(
            query, query, reference, F.when(F.size(query) == 0, 1.0)
        )

    def distinct_shingles(self, sketch: Column) -> Column:
        """Estimate the distinct shingle count from the fraction of the hash range that a full sketch covers."""
        covered_fraction = F.get(sketch, self.size - 1) / 2.0**64 + 0.5
        return F.coalesce(
            F.try_divide(F.lit(self.size - 1), covered_fraction), F.array_size(sketch)
        )

    def _shared_part(
        self, hashes: Column, left: Column, right: Column, fallback: Column
    ) -> Column:
        """Estimate the overlap ratio. Both sketches are complete up to the lower threshold, so that sample is unbiased."""
        sample = self._up_to(hashes, F.least(self._limit(left), self._limit(right)))
        overlap_ratio = F.try_divide(
            F.size(F.array_intersect(left, right)), F.size(sample)
        )
        return F.when(
            left.isNotNull() & right.isNotNull(), F.coalesce(overlap_ratio, fallback)
        )

    def _limit(self, sketch: Column) -> Column:
        return F.coalesce(F.get(sketch, self.size - 1), F.lit(_MAX_HASH))

    @staticmethod
    def _up_to(hashes: Column, threshold: Column) -> Column:
        return _let(
            threshold, lambda bound: F.filter(hashes, lambda value: value <= bound)
        )


def sketch_to_hex(sketch: Column | str) -> Column:
    """Format a sketch as a string of 16 lowercase hexadecimal digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )
