"""Select high-quality documents by importance resampling.

Two generative models over hashed unigrams and bigrams are fitted: one to the target (documents labelled high quality)
and one to the raw corpus. Their likelihood ratio is a document's importance weight. Adding Gumbel noise to the log
weights and taking the top k samples k documents without replacement in proportion to their weights. See Xie et al.,
"Data selection for language models via importance resampling" (2023).
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.llm.slabs import (
    split_at_offsets,
    flatten_binary,
    limit_arrow_batches,
    map_slabs,
    release_memory,
    iter_array_slab_slices,
    encode_utf8,
)
from holdshort.operators.lookups import broadcast_if_small
from holdshort.operators.ranking import with_rank
from holdshort.session import checkpointed

_SPACE, _WORD, _SIGN = range(3)
_BYTE_KINDS = np.full(256, _WORD, np.uint8)
_BYTE_KINDS[list(string.punctuation.encode())] = _SIGN
_BYTE_KINDS[list(string.whitespace.encode())] = _SPACE


def hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source row index of every unigram and bigram in a slab of texts.

    Tokens are runs of word characters or runs of punctuation. A bigram's hash is the difference of its token hashes,
    so all doubled words share a bucket and repetition is detectable even for rare words.
    """
    data, text_offsets = flatten_binary(texts)
    kinds = _BYTE_KINDS[data]
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = kinds[1:] != kinds[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = kinds[boundaries[:-1]] != _SPACE

    tokens = split_at_offsets(data, boundaries).filter(is_token).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, tokens.dictionary.to_numpy(zero_copy_only=False)),
        np.uint32,
    )
    hashes = vocab_hashes[tokens.indices.to_numpy()]
    rows = np.repeat(
        np.arange(len(texts)),
        np.diff(np.searchsorted(boundaries[:-1][is_token], text_offsets)),
    )
    is_same_row = rows[1:] == rows[:-1]
    ngrams = np.concatenate([hashes, np.diff(hashes)[is_same_row]])
    return ngrams % buckets, np.concatenate([rows, rows[1:][is_same_row]])


def _count_ngrams(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count one partition's n-grams per bucket, for all texts and for target texts."""
    raw_counts, target_counts = np.zeros((2, buckets), np.int64)
    for slab in (
        batch[rows]
        for batch in batches
        for rows in iter_array_slab_slices(batch["text"])
    ):
        ngrams, rows = hash_ngrams(slab["text"], buckets)
        raw_counts += np.bincount(ngrams, minlength=buckets)
        target_counts += np.bincount(
            ngrams[np.asarray(slab["in_target"])[rows]], minlength=buckets
        )
    release_memory()
    nonempty = np.flatnonzero(raw_counts)
    yield pa.record_batch(
        {
            "bucket": nonempty,
            "raw": raw_counts[nonempty],
            "target": target_counts[nonempty],
        }
    )


def _mean_log_ratios(log_ratios: np.ndarray, texts: pa.Array) -> pa.Array:
    ngrams, rows = hash_ngrams(texts, len(log_ratios))
    sums = np.bincount(rows, log_ratios[ngrams], len(texts))
    counts = np.bincount(rows, minlength=len(texts))
    return pa.array(sums / np.maximum(counts, 1), mask=counts == 0)


def _row_key() -> Column:
    """Build a composite key that distinguishes rows even when ``doc_id`` is null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


@dataclass(frozen=True)
class ImportanceResampler:
    """Resamples ``docs`` (``doc_id``, ``text``) towards those with ``quality`` 1 in ``labels``.

    The raw model is fitted to all documents. The target model is fitted to at most ``max_target_documents``
    high-quality documents, sampled by hash, and is smoothed towards the raw model by ``prior_count`` n-grams per
    bucket. Weights are normalized to a passage of ``passage_ngrams`` n-grams to avoid document length bias.
    """

    buckets: int = 1 << 14
    prior_count: float = 20.0
    passage_ngrams: int = 256
    max_target_documents: int = 200_000
    seed: int = 0

    def log_ratios(self, docs: DataFrame, labels: DataFrame) -> np.ndarray:
        """Return the target-to-corpus log probability ratio per bucket, or all zeros if the target is empty."""
        limit_arrow_batches()
        positive_ids = labels.filter("quality = 1").select("doc_id").distinct()
        target_ids = positive_ids.orderBy(F.xxhash64("doc_id", F.lit(self.seed))).limit(
            self.max_target_documents
        )
        flagged_docs = docs.select("doc_id", encode_utf8("text").alias("text")).join(
            broadcast_if_small(target_ids.withColumn("in_target", F.lit(True))),
            "doc_id",
            "left",
        )
        totals = (
            flagged_docs.select("text", F.isnotnull("in_target").alias("in_target"))
            .mapInArrow(
                partial(_count_ngrams, self.buckets),
                "bucket long, raw long, target long",
            )
            .groupBy("bucket")
            .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
            .toArrow()
        )
        buckets, raw_counts, target_counts = (
            column.to_numpy() for column in totals.columns
        )
        log_ratios = np.zeros(self.buckets)
        if target_counts.any():
            raw_probs = raw_counts / raw_counts.sum()
            ratios = (target_counts + self.prior_count) / (
                raw_probs * target_counts.sum() + self.prior_count
            )
            log_ratios[buckets] = np.log(ratios / np.sort(ratios * raw_probs).sum())
        return log_ratios

    def log_weight(self, text: Column | str, log_ratios: np.ndarray) -> Column:
        """Return the log importance weight of the full text, or null if the text is null, empty or blank."""
        return self.passage_ngrams * map_slabs(
            encode_utf8(text), lambda: partial(_mean_log_ratios, log_ratios), "double"
        )

    def resample(
        self, docs: DataFrame, labels: DataFrame, k: int | None = None
    ) -> DataFrame:
        """Return each row's ``doc_id``, ``log_weight``, perturbed ``sample_key`` and a ``keep`` flag for the top k.

        ``k`` defaults to the number of documents above the weight threshold that best separates positive from
        negative labels, or to all documents if no threshold reduces the error. Texts without tokens have a null
        weight and are never kept. Identical rows get the same noise and are kept or dropped together, even if that
        exceeds ``k``. Null labels and extra columns are ignored, and rows with a null id are treated as unlabelled.
        """
        return self._decide(docs, labels, k).select(
            "row.doc_id", "log_weight", "sample_key", "keep"
        )

    def filter(
        self, docs: DataFrame, labels: DataFrame, k: int | None = None
    ) -> DataFrame:
        """Return the rows selected by ``resample``, preserving all columns."""
        rejected = broadcast_if_small(
            self._decide(docs, labels, k).filter("NOT keep").select("row").distinct()
        )
        keyed = docs.select(_row_key().alias("row"), F.struct("*").alias("document"))
        return keyed.join(rejected, "row", "left_anti").select("document.*")

    def _decide(self, docs: DataFrame, labels: DataFrame, k: int | None) -> DataFrame:
        log_weight = self.log_weight("text", self.log_ratios(docs, labels))
        weights = checkpointed(
            docs.select(_row_key().alias("row"), log_weight.alias("log_weight"))
        )
        uniform = (
            F.shiftrightunsigned(F.xxhash64("row", F.lit(self.seed)), 12) + 0.5
        ) / 2.0**52
        perturbed = weights.withColumn(
            "sample_key", F.col("log_weight") - F.log(-F.log(uniform))
        )

        k = _count_above_best_threshold(weights, labels) if k is None else k
        top_k = with_rank(
            perturbed.select("sample_key").dropna(), [], [F.desc("sample_key")]
        ).filter(F.col("rank") < k)
        threshold = F.lit(top_k.agg(F.min("sample_key")).first()[0])
        return perturbed.withColumn(
            "keep", F.coalesce(F.col("sample_key") >= threshold, F.lit(False))
        )


def _count_above_best_threshold(weights: DataFrame, labels: DataFrame) -> int:
    """Count the documents above the log-weight threshold that misclassifies the fewest labelled documents.

    The search uses a histogram of floored log weights, whose range is bounded by the passage length. The threshold
    is the midpoint between the labelled documents on either side.
    """
    doc_labels = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    histogram = (
        weights.select("row.doc_id", F.floor("log_weight").alias("level"))
        .dropna(subset="level")
        .join(doc_labels, "doc_id", "left")
        .groupBy("level")
        .agg(
            F.count("*").alias("documents"),
            F.expr("count_if(quality = 0) - count_if(quality = 1) AS gain"),
        )
        .toArrow()
        .sort_by("level")
    )
    levels, doc_counts, gains = (column.to_numpy() for column in histogram.columns)
    gains = np.cumsum(gains)
    if gains.max(initial=0) == 0:
        return int(doc_counts.sum())
    best_indices = np.flatnonzero(gains == gains.max())
    lower_bound = levels[best_indices[0]]
    upper_bound = levels[min(best_indices[-1] + 1, len(levels) - 1)]
    return int(doc_counts[levels > (lower_bound + upper_bound) / 2].sum())
