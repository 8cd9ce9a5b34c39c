"""Read text files from a landing folder and ingest each file exactly once.

An input file is either a plain file or, when it is too large for one, a ``file_name=<name>`` folder whose part
files are read in name order.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdshort.operators.lookups import local_table
from holdshort.sources.incremental import BatchTable
from holdshort.sources.store import OutputStore

LINE_ORDER = ("file_name", "part", "line_id")
FILES_PER_BATCH = 1_000


def _file_name(df: DataFrame) -> Column:
    source_column = "file_name" if "file_name" in df.columns else "_metadata.file_name"
    return F.col(source_column).cast("string").alias("file_name")


def read_lines(
    spark: SparkSession, folder: str, file_names: list[str] | None = None
) -> DataFrame:
    """Read all files, or only ``file_names``, as ``line_text`` rows. Sort by ``LINE_ORDER`` to restore file order."""
    raw_df = spark.read.text(folder, lineSep="\n")
    # Line IDs follow scan order, which matches file order within a single block of a part file.
    part = F.concat(
        "_metadata.file_name", F.lpad("_metadata.file_block_start", 16, "0")
    )
    return (
        raw_df
        if file_names is None
        else raw_df.filter(_file_name(raw_df).isin(file_names))
    ).select(
        _file_name(raw_df),
        part.alias("part"),
        F.monotonically_increasing_id().alias("line_id"),
        F.rtrim("value", F.lit("\r")).alias("line_text"),
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file, with its ``file_name`` and full contents in ``body``."""
    raw_df = spark.read.text(folder, wholetext=True)
    if "file_name" not in raw_df.columns:
        return raw_df.select(_file_name(raw_df), F.col("value").alias("body"))
    parts = F.sort_array(F.collect_list(F.struct("_metadata.file_name", "value")))
    return raw_df.groupBy(_file_name(raw_df)).agg(
        F.array_join(parts["value"], "").alias("body")
    )


def ingest_new_files(
    input_dir: str,
    suffix: str,
    store: OutputStore,
    manifest_name: str,
    load_batch: Callable[[DataFrame, int], None],
    files_per_batch: int = FILES_PER_BATCH,
) -> list[int]:
    """Pass the lines of unprocessed files to ``load_batch``, in file name order, and return the new batch IDs.

    Batch IDs start at 1, as 0 is reserved for pre-existing data. Files are recorded in the manifest only after
    ``load_batch`` returns, so an interrupted batch is retried with the same ID.
    """
    spark = store.spark
    manifest = BatchTable(store, manifest_name, "file_name string")
    listing = spark.read.format("binaryFile").load(input_dir)
    input_files = (
        listing.select(_file_name(listing))
        .filter(F.col("file_name").endswith(suffix))
        .distinct()
    )
    batch_ids = []
    while True:
        pending = (
            input_files.join(manifest.read(), "file_name", "left_anti")
            .orderBy("file_name")
            .take(files_per_batch)
        )
        if pending:
            batch_ids.append(max(manifest.next_batch(), 1))
            load_batch(
                read_lines(spark, input_dir, [name for (name,) in pending]),
                batch_ids[-1],
            )
            manifest.append(
                local_table(spark, pending, manifest.schema).coalesce(1), batch_ids[-1]
            )
        if len(pending) < files_per_batch:
            return batch_ids
