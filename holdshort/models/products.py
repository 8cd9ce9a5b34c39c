"""The Gram matrix of a design matrix, which thousands of small regressions can share.

Spark aggregates the sparse column products once, so feature selection never rescans the training rows.
The Gram matrix stays in a DataFrame; only the block that a regression uses is converted to an array.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.columns import LABEL
from holdshort.session import checkpointed, parallelism

# Maximum number of elements per array in a feature search. Larger searches fail fast rather than run out of memory.
MAX_CELLS = 25_000_000


def require_within_cell_limit(n_cells: int, description: str) -> None:
    """Raise ``ValueError`` if ``n_cells`` exceeds ``MAX_CELLS``."""
    if n_cells > MAX_CELLS:
        raise ValueError(
            f"{description} would take {n_cells:,} numbers, and the limit is {MAX_CELLS:,}"
        )


class Block(NamedTuple):
    """A symmetric block of the Gram matrix in sparse COO format, indexed as in ``compute_gram_matrix``."""

    size: int
    rows: np.ndarray
    columns: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, tiles: pa.Table, size: int) -> "Block":
        """Build a block by mirroring the upper triangle, given as list columns ``i``, ``j`` and ``total``."""
        i, j, sums = (
            tiles[name].combine_chunks().flatten().to_numpy()
            for name in ("i", "j", "total")
        )
        off_diag = i != j
        return cls(
            size,
            np.append(i, j[off_diag]),
            np.append(j, i[off_diag]),
            np.append(sums, sums[off_diag]),
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.sums * vector[self.columns], self.size)

    def column(self, index: int) -> np.ndarray:
        return self.times(np.arange(self.size) == index % self.size)

    def diagonal(self) -> np.ndarray:
        return np.bincount(
            self.rows, self.sums * (self.rows == self.columns), self.size
        )

    def dense(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return the dense submatrix at ``rows`` and ``columns``, which must both be sorted in ascending order."""
        require_within_cell_limit(
            len(rows) * len(columns), "a dense block of column products"
        )
        mask = np.isin(self.rows, rows) & np.isin(self.columns, columns)
        block = np.zeros((len(rows), len(columns)))
        block[
            rows.searchsorted(self.rows[mask]), columns.searchsorted(self.columns[mask])
        ] = self.sums[mask]
        return block


def compute_gram_matrix(encoded: DataFrame, width: int) -> DataFrame:
    """Compute the sums of pairwise column products for an encoded matrix with ``width`` columns.

    Returns ``i``, ``j`` and ``total`` for both triangles. Column 0 is the intercept, followed by the encoded columns
    and finally the label.
    """
    indices = F.concat(F.array(F.lit(-1)), "indices", F.array(F.lit(width))).alias(
        "index"
    )
    values = F.concat(
        F.array(F.lit(1.0)), "values", F.array(F.col(LABEL).cast("double"))
    ).alias("value")
    upper_triangle = checkpointed(
        encoded.select(F.arrays_zip(indices, values).alias("entries"))
        .repartition(parallelism(encoded.sparkSession))
        .selectExpr("entries", "inline(entries) AS (i, x)")
        .selectExpr("i", "x", "inline(entries) AS (j, y)")
        .filter("i <= j")
        .groupBy((F.col("i") + 1).alias("i"), (F.col("j") + 1).alias("j"))
        .agg(F.expr("sum(x * y) AS total"))
    )
    return upper_triangle.unionByName(
        upper_triangle.filter("i != j").selectExpr("j AS i", "i AS j", "total")
    )
