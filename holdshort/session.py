"""SparkSession defaults and helpers for checkpointing, partitioning and concurrent jobs."""

import atexit
import gc
import math
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile larger methods, which wide projections such as feature scaling generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Micro-batches and training passes repeat the same query plans; these settings keep the generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
ROWS_PER_TASK = 100_000
# Approximate upper limit on the rows that one task should sort or aggregate.
ROWS_PER_SHUFFLE_TASK = 500_000

_folder_lock = threading.Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with ``SESSION_DEFAULTS``, overridden by ``conf``."""
    builder = SparkSession.builder.appName("holdshort").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out. It then gets a temporary folder that goes away on exit.
    """
    sc = spark.sparkContext
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get("spark.checkpoint.dir", None) or _local_folder(spark)
            )
        return sc.getCheckpointDir()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _local_folder(spark: SparkSession) -> str:
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="holdshort-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def parallelism(spark: SparkSession) -> int:
    """Return an explicit partition count for small but compute-heavy data that AQE would otherwise coalesce."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def coalesce_for_rows(df: DataFrame, rows: int) -> DataFrame:
    """Coalesce ``df`` to suit roughly ``rows`` narrow rows, targeting at least the default parallelism.

    Iterative algorithms use this so that a shrinking table does not run a task per shuffle partition in every step.
    """
    return df.coalesce(
        max(
            df.sparkSession.sparkContext.defaultParallelism,
            math.ceil(rows / ROWS_PER_TASK),
        )
    )


def repartition_for_rows(
    df: DataFrame, *keys: str, in_order: bool = False, rows: int | None = None
) -> DataFrame:
    """Hash-partition ``df`` by ``keys``, or range-partition it if ``in_order`` is set.

    Spark sizes partitions by compressed bytes. Large tables are sized by row count instead, to bound memory per task.
    Pass the row count as ``rows`` unless ``df`` is cheap to count.
    """
    repartition = df.repartitionByRange if in_order else df.repartition
    n_tasks = math.ceil((df.count() if rows is None else rows) / ROWS_PER_SHUFFLE_TASK)
    return (
        repartition(n_tasks, *keys)
        if n_tasks > df.sparkSession.sparkContext.defaultParallelism
        else repartition(*keys)
    )


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so that the result survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


@cache
def settle_worker() -> None:
    """Exclude the modules already loaded from garbage collection, once per Python worker.

    Workers run GC after every task. In loops of short tasks, scanning the modules costs as much as the task itself.
    """
    gc.freeze()


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
