"""Manage the tables and reports in a job's output folder."""

import json
from collections.abc import Callable, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdshort.operators.checks import require_unique
from holdshort.session import new_scratch_path
from holdshort.sources import files
from holdshort.sources.delimited import write_csv

_CLAIMS = "_outputs"
_SCHEMA_FILE = "_schema.json"


class OutputStore:
    """Named outputs under a root folder. A write only ever overwrites a previous output with the same name.

    If no root is given, outputs are written to a new folder inside the session's shared scratch folder.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root) if root else new_scratch_path(spark, "outputs")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def claim(self, name: str) -> str:
        """Mark an output as safe to overwrite and return its path. Raise if the path holds data no store wrote."""
        marker = self.path(f"{_CLAIMS}/{quote(name, safe='')}")
        if not files.exists(self.spark, marker):
            if files.exists(self.spark, self.path(name)):
                raise FileExistsError(
                    f"{self.path(name)} is not an output of this library and will not be replaced"
                )
            files.write_text(self.spark, marker, "")
        return self.path(name)

    def materialize(
        self,
        name: str,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        unique: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``df`` as a Parquet table and return the stored table.

        ``sort_by`` orders rows within and across files to enable data skipping with min/max statistics. The table
        is marked complete only after the ``unique`` key has been validated.
        """
        if sort_by:
            df = df.repartitionByRange(*partition_by, *sort_by).sortWithinPartitions(
                *partition_by, *sort_by
            )
        df.write.parquet(self.claim(name), "overwrite", list(partition_by))
        stored = self._open(name, df.schema)
        if unique:
            require_unique(stored, unique)
        files.write_text(
            self.spark, f"{self.path(name)}/{_SCHEMA_FILE}", df.schema.json()
        )
        return stored

    def is_finished(self, name: str) -> bool:
        return files.exists(self.spark, f"{self.path(name)}/{_SCHEMA_FILE}")

    def read(self, name: str) -> DataFrame:
        schema_json = files.read_text(self.spark, f"{self.path(name)}/{_SCHEMA_FILE}")
        return self._open(name, StructType.fromJson(json.loads(schema_json)))

    def stage(
        self, name: str, build: Callable[[], DataFrame], **write_options: Sequence[str]
    ) -> DataFrame:
        """Return the stored table if a previous run completed it; otherwise build and materialize it."""
        return (
            self.read(name)
            if self.is_finished(name)
            else self.materialize(name, build(), **write_options)
        )

    def report(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Export ``df`` as CSV for manual inspection and external tools."""
        write_csv(df, self.claim(name), "overwrite", partition_by)

    def _open(self, name: str, schema: StructType) -> DataFrame:
        table = self.spark.read.schema(schema).parquet(self.path(name))
        return table if table.columns == schema.names else table.select(*schema.names)
