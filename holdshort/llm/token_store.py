"""ORC storage for a tokenised corpus, sorted by document id.

Token ids are stored in an integer array column, which ORC compresses with run-length, delta and bit-packing encodings.
Stripes can be read by separate tasks. File, stripe and row group statistics, plus a Bloom filter on ``doc_id``, let a
lookup skip row groups that do not contain the requested documents.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdshort.llm.tokenizing import token_ids
from holdshort.operators.lookups import broadcast_if_small
from holdshort.operators.sequence import preceding_frame
from holdshort.session import parallelism

SCHEMA = "doc_id long, part int, place long, n_tokens long, ids array<int>"


@dataclass(frozen=True)
class TokenStore:
    """ORC files under ``path``, one per ``doc_id`` range partition (``part``). ``place`` is the global sort key."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs_df: DataFrame,
        tokenizer_path: str | Path,
        eos_id: int,
        *,
        stripe_bytes: int = 32 << 20,
        row_index_stride: int = 1_000,
        bloom_error_rate: float = 0.01,
    ) -> None:
        """Write each row's token ids, followed by ``eos_id``, in ascending ``doc_id`` order. The path must not exist.

        A null or empty text is stored as just the EOS token. Null ``doc_id`` values sort last, and ties are broken
        by text. Other columns are ignored. Empty input produces an empty store.
        """
        sorted_df = (
            docs_df.select(F.col("doc_id").cast("long"), "text")
            .repartitionByRange(parallelism(self.spark), F.asc_nulls_last("doc_id"))
            .sortWithinPartitions(F.asc_nulls_last("doc_id"), "text")
        )
        tokens_df = sorted_df.select(
            "doc_id",
            token_ids("text", tokenizer_path, eos_id, as_array=True).alias("ids"),
        ).select(
            "doc_id",
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("place"),
            F.size("ids").cast("long").alias("n_tokens"),
            "ids",
        )
        orc_options = {
            "orc.stripe.size": stripe_bytes,
            "orc.rows.between.memory.checks": row_index_stride,
            "orc.create.index": True,
            "orc.row.index.stride": row_index_stride,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": bloom_error_rate,
        }
        tokens_df.write.options(**orc_options).orc(self.path, compression="zstd")

    def read(self) -> DataFrame:
        """Read all stored rows. Filters on ``doc_id`` are pushed down to skip data using ORC metadata where possible."""
        return self.spark.read.schema(SCHEMA).orc(self.path)

    def lookup(self, doc_ids: Iterable[int]) -> DataFrame:
        """Return the stored rows for a small set of document ids."""
        return self.read().filter(F.col("doc_id").isin(list(doc_ids)))

    def starts(self) -> DataFrame:
        """Return the ``start`` offset of each ``place`` in the global token stream, without reading the token ids."""
        counts_df = self.read().select("part", "place", "n_tokens")
        partition_totals_df = counts_df.groupBy("part").agg(
            F.sum("n_tokens").alias("n_tokens")
        )
        partition_offset = F.zeroifnull(
            F.sum("n_tokens").over(preceding_frame(Window.orderBy("part")))
        )
        local_offset = F.zeroifnull(
            F.sum("n_tokens").over(
                preceding_frame(Window.partitionBy("part").orderBy("place"))
            )
        )
        offsets_df = broadcast_if_small(
            partition_totals_df.select("part", partition_offset.alias("part_start"))
        )
        return counts_df.join(offsets_df, "part").select(
            "place", (F.col("part_start") + local_offset).alias("start")
        )
