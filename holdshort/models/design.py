"""Design matrices for linear models, and MLlib regression on them.

Training rows are materialised once as sparse vectors and shared by all estimators. Regularised least squares takes a
single pass, provided the feature count is within the limit of MLlib's normal equation solver. All other cases use its
quasi-Newton solver, whose memory use is linear rather than quadratic in the feature count.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from holdshort.columns import LABEL, Roles
from holdshort.models.encoding import Preprocessor, build_preprocessor
from holdshort.models.fits import LabelStats, fit_id, lookup_by_fit, summarize_labels
from holdshort.session import run_concurrently, new_scratch_path

TOLERANCE = 1e-6
MAX_ITERATIONS = 10_000
ROWS_PER_TASK = 250_000

# Value of the constant feature used as a fit's intercept. Large enough to make the penalty on its weight negligible.
FIT_INTERCEPT_SCALE = 1e6

# Feature value in a synthetic penalty row. Large enough to make the intercept's effect on the residual negligible.
_PENALTY_ENTRY = 2.0**40
_FEATURES_FIELD = StructField("features", VectorUDT())
_ROWS_PER_BATCH = 256
_lapack_lock = threading.Lock()
# Limit concurrent fits, because MLlib holds each fit's normal equations in memory while solving them.
_solver_semaphore = threading.Semaphore(4)


class ConvergenceError(RuntimeError):
    """Raised when a solver reaches its iteration limit without converging."""


@dataclass(frozen=True)
class DesignMatrix:
    """Training data for one or more fits. ``vectors`` has the columns of ``encoded`` plus MLlib's ``features``."""

    preprocessor: Preprocessor
    by: str | None
    training: Mapping[int, LabelStats]
    vectors: DataFrame

    @property
    def encoded(self) -> DataFrame:
        """The encoded rows, with ``fit``, ``sample_id``, label, ``indices`` and ``values`` columns."""
        return self.vectors.drop("features")

    @classmethod
    def learn(
        cls, train_df: DataFrame, roles: Roles, by: str | None = None
    ) -> DesignMatrix:
        """Learn each fit's feature encoding from ``train_df`` and build the design matrix."""
        jobs = [
            lambda: build_preprocessor(train_df, roles, by),
            lambda: summarize_labels(train_df, by),
        ]
        preprocessor, label_stats = run_concurrently(train_df.sparkSession, jobs)
        return cls.of(preprocessor.encode(train_df), preprocessor, by, label_stats)

    @classmethod
    def of(
        cls,
        encoded_df: DataFrame,
        preprocessor: Preprocessor,
        by: str | None = None,
        label_stats: Mapping[int, LabelStats] | None = None,
    ) -> DesignMatrix:
        """Materialise rows encoded by ``preprocessor``, partitioned by fit so each can be read independently."""
        train_df = encoded_df.select(
            fit_id(by), "sample_id", LABEL, "indices", "values"
        )
        label_stats = (
            summarize_labels(train_df, "fit") if label_stats is None else label_stats
        )
        row_counts = {fit: stats.rows for fit, stats in label_stats.items()}
        feature_counts = {fit: preprocessor.width(fit) for fit in label_stats}
        return cls(
            preprocessor,
            by,
            label_stats,
            materialize_feature_vectors(train_df, row_counts, feature_counts, "fit"),
        )


def linear_predictor(weights: Mapping[int, np.ndarray], by: str | None) -> Column:
    """Score each encoded row with its fit's weights (intercept first). Return null if the fit has no weights."""

    def predict_batch(
        fit_ids: pa.Array, indices: pa.Array, values: pa.Array
    ) -> pa.Array:
        fit_positions = pc.index_in(fit_ids, pa.array(weights.keys(), pa.int64()))
        has_weights = fit_positions.is_valid()
        predictions = pa.nulls(len(fit_ids), pa.float64())
        if not has_weights.true_count:
            return predictions
        flat_weights = np.concatenate(list(weights.values()))
        indices = indices.filter(has_weights)
        weight_offsets = np.cumsum([0, *map(len, weights.values())])[
            fit_positions.drop_null().to_numpy()
        ]
        row_indices = pc.list_parent_indices(indices).to_numpy()
        row_sums = flat_weights[weight_offsets]
        coefficients = flat_weights[
            weight_offsets[row_indices] + 1 + indices.flatten().to_numpy()
        ]
        np.add.at(
            row_sums,
            row_indices,
            values.filter(has_weights).flatten().to_numpy() * coefficients,
        )
        return pc.replace_with_mask(predictions, has_weights, pa.array(row_sums))

    return F.arrow_udf(predict_batch, "double")(fit_id(by), "indices", "values")


def count_within_margin(
    encoded_df: DataFrame, weights: np.ndarray, margin: float
) -> np.ndarray:
    """For each model (row of ``weights``), count the predictions with absolute error strictly below ``margin``.

    Searches evaluate a hundred models at a time, so predictions are computed as a NumPy matrix product.
    """
    intercepts = weights[:, 0]
    coefficients = np.ascontiguousarray(weights[:, 1:].T)

    def count_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = np.zeros(len(intercepts), np.int64)
        for rows in (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(_ROWS_PER_BATCH)
        ):
            row_lengths = rows["indices"].value_lengths().to_numpy()
            mask = np.arange(row_lengths.max(initial=0)) < row_lengths[:, None]
            indices = np.zeros(mask.shape, int)
            values = np.zeros(mask.shape)
            indices[mask], values[mask] = (
                rows["indices"].flatten(),
                rows["values"].flatten(),
            )
            predictions = intercepts + (values[:, None] @ coefficients[indices])[:, 0]
            hits += (
                np.abs(predictions - rows[LABEL].to_numpy()[:, None]) < margin
            ).sum(axis=0)
        yield pa.record_batch({"model": np.arange(len(hits)), "hits": hits})

    counts_df = encoded_df.select(LABEL, "indices", "values").mapInArrow(
        count_hits, "model long, hits long"
    )
    hits_by_model = dict(counts_df.groupBy("model").sum("hits").collect())
    return np.array([hits_by_model.get(model, 0) for model in range(len(weights))])


def prepare_lapack(spark: SparkSession) -> None:
    """Initialise the machine constants of the JVM's fallback LAPACK, which hangs if two fits do so concurrently."""
    with _lapack_lock:
        spark._jvm.org.netlib.lapack.Dlamch.dlamch("e")


def stack_block_diagonal(
    encoded_df: DataFrame, block_sizes: Mapping[int, int]
) -> DataFrame:
    """Stack fits into a block-diagonal matrix. Each gets ``block_sizes[fit]`` columns, ``FIT_INTERCEPT_SCALE`` first."""
    block_offset = lookup_by_fit(
        dict(zip(block_sizes, accumulate(block_sizes.values(), initial=0))),
        "int",
        "fit",
    )
    indices = F.array_prepend(
        F.transform("indices", lambda index: index + block_offset + 1), block_offset
    )
    values = F.array_prepend("values", FIT_INTERCEPT_SCALE)
    return encoded_df.drop("features").withColumns(
        {"indices": indices, "values": values}
    )


def unstack_weights(
    model: LinearRegressionModel, block_sizes: Mapping[int, int]
) -> dict[int, np.ndarray]:
    """Extract each fit's weights (intercept first) from a model trained on ``stack_block_diagonal`` output."""
    intercept = model.intercept
    blocks = np.split(
        model.coefficients.toArray(), list(accumulate(block_sizes.values()))
    )
    return {
        fit: np.append(intercept + FIT_INTERCEPT_SCALE * block[0], block[1:])
        for fit, block in zip(block_sizes, blocks)
    }


def materialize_feature_vectors(
    encoded_df: DataFrame,
    row_counts: Mapping[int, int],
    feature_counts: Mapping[int, int],
    by: str | None = None,
) -> DataFrame:
    """Write encoded rows to Parquet and read them back with an additional MLlib ``features`` vector column.

    Each fit has its own files. Rows are hash-partitioned and sorted by id, so the layout is independent of cluster size.
    """
    spark = encoded_df.sparkSession
    file_counts = {
        fit: math.ceil(n_rows / ROWS_PER_TASK) for fit, n_rows in row_counts.items()
    }
    offsets = dict(zip(file_counts, accumulate(file_counts.values(), initial=0)))
    partition_id = lookup_by_fit(offsets, "int", by) + F.pmod(
        F.hash("sample_id"), lookup_by_fit(file_counts, "int", by)
    )
    n_partitions = max(sum(file_counts.values()), spark.sparkContext.defaultParallelism)
    partitioned_df = encoded_df.repartitionById(
        n_partitions, partition_id
    ).sortWithinPartitions("fit", "sample_id")

    # Spark SQL has no sparse vector constructor, but it can read vectors from Parquet structs with the same fields.
    vector_type = F.lit(0).cast("tinyint").alias("type")
    size = lookup_by_fit(feature_counts, "int", by).alias("size")
    structs_df = partitioned_df.withColumn(
        "features", F.struct(vector_type, size, "indices", "values")
    ).drop("indices", "values")
    structs_df.write.parquet(path := new_scratch_path(spark, "design"), partitionBy=by)
    vectors_df = spark.read.schema(
        StructType([*structs_df.drop("features").schema, _FEATURES_FIELD])
    ).parquet(path)
    sparse_columns = {
        name: F.unwrap_udt("features")[name] for name in ("indices", "values")
    }
    return vectors_df.withColumns(sparse_columns).select(
        *encoded_df.columns, "features"
    )


def regress(
    rows: DataFrame, tolerance: float, solver: str = "l-bfgs", **params
) -> LinearRegressionModel:
    """Fit MLlib's ``LinearRegression`` on rows with ``features``, ``target`` and ``weight`` columns."""
    prepare_lapack(rows.sparkSession)
    estimator = LinearRegression(
        labelCol="target",
        weightCol="weight",
        solver=solver,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=tolerance,
        **params,
    )
    model = estimator.fit(rows.select("features", "target", "weight"))
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ConvergenceError(
            f"the regression did not converge in {MAX_ITERATIONS} iterations"
        )
    return model


def fit_least_squares(
    design: DesignMatrix,
    ridge: float = 0.0,
    lasso: float = 0.0,
    *,
    target: Column | str = LABEL,
    weight: Column | float = 1.0,
    averaged: bool = False,
    tolerance: float = TOLERANCE,
) -> dict[int, np.ndarray]:
    """Return per-fit weights that minimise the weighted squared error plus ``ridge * w**2`` and ``2 * lasso * |w|``.

    Errors are summed, or averaged over the fit's rows if ``averaged`` is set. Without regularisation the normal
    equations are singular, so all fits are stacked into one block-diagonal regression and share the solver's passes.
    """
    if not design.training:
        return {}
    spark = design.vectors.sparkSession
    train_df = design.vectors.withColumns(
        {"target": F.coalesce(target).cast("double"), "weight": F.lit(weight)}
    )
    if not ridge and not lasso:
        block_sizes = {
            fit: 1 + design.preprocessor.width(fit) for fit in design.training
        }
        n_rows = sum(stats.rows for stats in design.training.values())
        vectors_df = materialize_feature_vectors(
            stack_block_diagonal(train_df, block_sizes),
            {0: n_rows},
            {0: sum(block_sizes.values())},
        )
        return unstack_weights(regress(vectors_df, tolerance), block_sizes)

    def solve_fit(fit: int) -> np.ndarray:
        fit_df = train_df.filter(F.col("fit") == fit).select(
            "features", "target", "weight"
        )
        penalty_scale = design.training[fit].rows if averaged else 1
        # MLlib averages its loss over the total sample weight.
        l1_penalty = (
            lasso and lasso * penalty_scale / fit_df.agg(F.sum("weight")).first()[0]
        )
        if ridge:
            fit_df = fit_df.unionByName(
                _build_penalty_rows(
                    spark, design.preprocessor.width(fit), ridge * penalty_scale
                )
            )
        with _solver_semaphore:
            model = regress(
                fit_df, tolerance, "auto", regParam=l1_penalty, elasticNetParam=1.0
            )
        return np.append(model.intercept, model.coefficients.toArray())

    return dict(
        zip(
            design.training,
            run_concurrently(
                spark, [partial(solve_fit, fit) for fit in design.training]
            ),
        )
    )


def _build_penalty_rows(
    spark: SparkSession, n_features: int, ridge: float
) -> DataFrame:
    """Build one synthetic row per feature, whose weighted squared error is ``ridge * w**2``.

    MLlib scales features by their standard deviation, so its built-in L2 term dominates for rare categories and the
    solver needs thousands of iterations. Adding the penalty as rows includes it in that standard deviation.
    """
    vector_sql = f"struct(0 AS type, {n_features} AS size, array(id) AS indices, array({_PENALTY_ENTRY}D) AS values)"
    features = F.from_json(
        F.expr(f"to_json(named_struct('features', {vector_sql}))"),
        StructType([_FEATURES_FIELD]),
    ).features
    columns = {
        "features": features,
        "target": F.lit(0.0),
        "weight": F.lit(ridge / _PENALTY_ENTRY**2),
    }
    return spark.range(0, n_features, numPartitions=1).withColumns(columns).drop("id")
