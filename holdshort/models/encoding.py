"""Feature encoders, fitted on training data only and applied as projections and lookups."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from holdshort.columns import LABEL, Roles
from holdshort.models.fits import MAX_FITS, fit_id, lookup_by_fit
from holdshort.operators.lookups import BROADCAST_ROWS, collect_at_most
from holdshort.operators.ranking import even_quantiles, with_rank
from holdshort.session import checkpointed, run_concurrently

NULL_CATEGORY = "(null)"

type PerFeature[T] = Mapping[str, Mapping[int, T]]
# Encodes one feature of an Arrow batch, given each row's fit ID and feature value.
type Coder = Callable[[pa.Array, pa.Array], pa.Array]


def _unpivot_numeric_features(
    train_df: DataFrame, features: Sequence[str], by: str | None
) -> DataFrame:
    """Unpivot to one row per training row and feature, with columns ``fit``, ``feature`` (index) and ``value``."""
    values = F.expr(
        f"CAST(array({', '.join(f'double(`{name}`)' for name in features)}) AS array<double>)"
    )
    return train_df.select(fit_id(by), F.posexplode(values).alias("feature", "value"))


def _unpivot_categorical_features(
    train_df: DataFrame, features: Sequence[str], by: str | None, *extra_cols: str
) -> DataFrame:
    values = F.expr(
        f"CAST(array({', '.join(f'string(`{name}`)' for name in features)}) AS array<string>)"
    )
    return train_df.select(
        fit_id(by), F.posexplode(values).alias("feature", "value"), *extra_cols
    )


def _collect_per_feature(summary_df: DataFrame, features: Sequence[str]) -> PerFeature:
    """Collect ``(fit, feature index, result)`` rows into a mapping keyed by feature name, then fit ID."""
    results = {name: {} for name in features}
    for fit, feature_idx, result in collect_at_most(
        summary_df, MAX_FITS * len(features), "fitted features"
    ):
        results[features[feature_idx]][fit] = result
    return results


@dataclass(frozen=True)
class ScalingStats:
    """Imputation value, mean and scale for each numeric feature and fit."""

    statistics: PerFeature[Sequence[float]]
    by: str | None

    def column(self, name: str) -> Column:
        statistics = lookup_by_fit(self.statistics[name], "array<double>", self.by)
        fill_value, mean, scale = (statistics[i] for i in range(3))
        return F.zeroifnull(
            (F.coalesce(F.col(name).cast("double"), fill_value) - mean) / scale
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: self.column(name) for name in self.statistics})


def _lookup_fit_values(
    values_by_fit: Mapping[int, Sequence[float]], fits: pa.Array, count: int
) -> list[pa.Array]:
    """Look up the first ``count`` values for each row's fit, returning nulls for unknown fits."""
    positions = pc.index_in(fits, pa.array(values_by_fit.keys(), pa.int64()))
    return [
        pa.array(
            [fit_values[i] for fit_values in values_by_fit.values()], pa.float64()
        ).take(positions)
        for i in range(count)
    ]


def _apply_scaling(
    statistics: Mapping[int, Sequence[float]], fits: pa.Array, values: pa.Array
) -> pa.Array:
    fill_value, mean, scale = _lookup_fit_values(statistics, fits, 3)
    return pc.divide(pc.subtract(pc.coalesce(values, fill_value), mean), scale)


def fit_imputer_scaler(
    train_df: DataFrame, features: Sequence[str], by: str | None = None
) -> ScalingStats:
    """Compute the exact median for imputing nulls, and the post-imputation mean and population standard deviation."""
    group_cols = ["fit", "feature"]
    counts_df = checkpointed(
        _unpivot_numeric_features(train_df, features, by)
        .groupBy(*group_cols, "value")
        .count()
    )
    medians_df = even_quantiles(
        counts_df, group_cols, "value", 2, F.col("count")
    ).select(*group_cols, F.expr("quantiles[1] AS median"))
    # Compute moments about the median, so imputed values contribute zero and rounding error stays small.
    deviation = F.zeroifnull(F.col("value") - F.col("median"))
    first_moment, second_moment = (
        F.sum(F.col("count") * deviation**power) / F.sum("count") for power in (1, 2)
    )
    scale = F.when(
        second_moment > 0, F.sqrt(second_moment - first_moment**2)
    ).otherwise(1.0)
    stats_df = (
        counts_df.join(medians_df, group_cols)
        .groupBy(*group_cols, "median")
        .agg(F.array("median", F.col("median") + first_moment, scale))
        .drop("median")
    )
    return ScalingStats(_collect_per_feature(stats_df, features), by)


@dataclass(frozen=True)
class QuantileTransformer:
    """Maps values to [0, 1] using evenly spaced training quantiles (knots) for each feature and fit."""

    knots: PerFeature[Sequence[float]]
    by: str | None

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``<feature>_level`` columns. A value equal to several knots gets the midpoint of their levels."""
        fit_col = fit_id(self.by)
        return df.withColumns(
            {
                f"{name}_level": _quantile_level(knots, fit_col, name)
                for name, knots in self.knots.items()
            }
        )


def _quantile_level(
    knots: Mapping[int, Sequence[float]], fit_col: Column, feature: str
) -> Column:
    """Return a feature's quantile level within the row's fit, or null for a null value or a fit without knots."""

    def compute_levels(fits: pa.Array, values: pa.Array) -> pa.Array:
        return _compute_quantile_levels(knots, fits, values)

    return F.arrow_udf(compute_levels, "double")(fit_col, F.col(feature).cast("double"))


def _compute_quantile_levels(
    knots: Mapping[int, Sequence[float]], fits: pa.Array, values: pa.Array
) -> pa.Array:
    fits_np, values_np = (
        column.to_numpy(zero_copy_only=False) for column in (fits, values)
    )
    levels = np.full(len(values_np), np.nan)
    for fit in knots.keys() & fits.unique().to_pylist():
        mask = fits_np == fit
        fit_knots = np.array(knots[fit])
        x = values_np[mask]
        n_intervals = len(fit_knots) - 1
        left_idx = fit_knots.searchsorted(x)
        right_idx = fit_knots.searchsorted(x, "right")
        low, high = fit_knots.take([left_idx - 1, left_idx], mode="clip")
        with np.errstate(divide="ignore", invalid="ignore"):
            position = np.where(
                right_idx > left_idx,
                (left_idx + right_idx - 1) / 2,
                left_idx - 1 + (x - low) / (high - low),
            )
        levels[mask] = np.select(
            [x <= fit_knots[0], right_idx > n_intervals],
            [0.0, 1.0],
            position / n_intervals,
        )
    return pc.if_else(values.is_valid(), pa.array(levels, from_pandas=True), None)


def fit_quantile_transformer(
    train_df: DataFrame, knots: Mapping[str, int], by: str | None = None
) -> QuantileTransformer:
    """Fit quantiles for ``{feature: number of knots}``, capped at one knot per row. Requires at least two rows."""
    n_knots = F.lit(list(knots.values())).cast("array<int>")[F.col("feature")]
    n_intervals = F.greatest(F.least(n_knots, "n") - 1, F.lit(1))
    quantiles_df = even_quantiles(
        _unpivot_numeric_features(train_df, list(knots), by),
        ["fit", "feature"],
        "value",
        n_intervals,
    ).where("n >= 2")
    return QuantileTransformer(
        _collect_per_feature(
            quantiles_df.select("fit", "feature", "quantiles"), list(knots)
        ),
        by,
    )


@dataclass(frozen=True)
class Categories:
    """A ``code`` for every training category, including null, and the cardinality of each feature per fit."""

    vocabulary: DataFrame
    sizes: PerFeature[int]
    by: str | None

    def transform(
        self, df: DataFrame, suffix: str = "", broadcast_rows: int = BROADCAST_ROWS
    ) -> DataFrame:
        """Set ``<feature><suffix>`` to the category's code, or null for categories unseen in training.

        The smallest vocabularies, up to ``broadcast_rows`` rows in total, are sent to every task. The rest are joined.
        """
        joined_df, encoders = self.coders(df, broadcast_rows)
        code_type = self.vocabulary.schema["code"].dataType
        fit_col = fit_id(self.by)
        encoded_cols = {
            f"{name}{suffix}": F.col(f"_code_{name}") for name in self.sizes
        }
        for name, encoder in encoders.items():
            encoded_cols[f"{name}{suffix}"] = F.arrow_udf(encoder, code_type)(
                fit_col, F.col(name).cast("string")
            )
        return joined_df.withColumns(encoded_cols).drop(
            *(f"_code_{name}" for name in self.sizes)
        )

    def coders(
        self, df: DataFrame, broadcast_rows: int = BROADCAST_ROWS
    ) -> tuple[DataFrame, dict[str, Coder]]:
        """Return ``df`` with ``_code_<feature>`` for each large vocabulary, and a string encoder for each small one."""
        features_by_size = sorted(
            self.sizes, key=lambda name: sum(self.sizes[name].values())
        )
        cumulative_sizes = accumulate(
            sum(self.sizes[name].values()) for name in features_by_size
        )
        broadcast_features = [
            name
            for name, total in zip(features_by_size, cumulative_sizes)
            if total <= broadcast_rows
        ]
        for name in features_by_size[len(broadcast_features) :]:
            join_key = _category_join_key(
                fit_id(self.by), F.lit(name), F.col(name).cast("string")
            )
            codes_df = (
                self._codes_of([name])
                .drop("name")
                .hint("merge")
                .toDF("_key", f"_code_{name}")
            )
            df = df.join(codes_df, join_key == F.col("_key"), "left").drop("_key")
        lookup_table = self._codes_of(broadcast_features).toArrow()
        return df, {
            name: _build_code_lookup(
                name, lookup_table.filter(pc.equal(lookup_table["name"], name))
            )
            for name in broadcast_features
        }

    def only(self, features: Sequence[str]) -> "Categories":
        """Return a copy restricted to ``features``, in the given order."""
        feature_idx = (
            F.array_position(
                F.lit(list(features)).cast("array<string>"), F.col("name")
            ).cast("int")
            - 1
        )
        vocabulary_df = self.vocabulary.withColumn("feature", feature_idx).where(
            "feature >= 0"
        )
        return Categories(
            vocabulary_df, {name: self.sizes[name] for name in features}, self.by
        )

    def _codes_of(self, features: Sequence[str]) -> DataFrame:
        return self.vocabulary.where(F.col("name").isin(list(features))).select(
            "name", "key", "code"
        )

    @classmethod
    def from_codes(
        cls, codes_df: DataFrame, features: Sequence[str], by: str | None
    ) -> "Categories":
        feature_name = F.lit(list(features)).cast("array<string>")[F.col("feature")]
        join_key = _category_join_key(F.col("fit"), feature_name, F.col("value"))
        vocabulary_df = checkpointed(
            codes_df.select(
                "fit",
                "feature",
                feature_name.alias("name"),
                "value",
                join_key.alias("key"),
                "code",
            )
        )
        return cls(
            vocabulary_df,
            _collect_per_feature(
                vocabulary_df.groupBy("fit", "feature").count(), features
            ),
            by,
        )


def _build_code_lookup(feature: str, vocabulary: pa.Table) -> Coder:
    """Build a function that maps category strings to their ``code``, or null if unseen.

    This avoids chaining one join per feature, which generates more code than the JVM will compile.
    """
    keys = vocabulary["key"].combine_chunks()
    codes = vocabulary["code"].combine_chunks()

    def lookup_codes(fits: pa.Array, values: pa.Array) -> pa.Array:
        key_parts = fits.cast(pa.string()), feature, values.cast(pa.string())
        return codes.take(
            pc.index_in(
                pc.binary_join_element_wise(*key_parts, ":", null_handling="skip"), keys
            )
        )

    return lookup_codes


def _category_join_key(fit: Column, feature: Column, value: Column) -> Column:
    """Build a non-null join key. A null value adds no separator, which distinguishes it from an empty string."""
    return F.concat_ws(":", fit, feature, value)


def fit_one_hot_encoder(
    train_df: DataFrame, features: Sequence[str], by: str | None = None
) -> Categories:
    """Index each feature's categories from 0, ordering numbers by value, strings by code point and nulls last."""
    numeric_indices = [
        i
        for i, name in enumerate(features)
        if isinstance(train_df.schema[name].dataType, NumericType)
    ]
    numeric_value = F.when(
        F.col("feature").isin(numeric_indices), F.col("value").cast("decimal(38,18)")
    )
    categories_df = _unpivot_categorical_features(train_df, features, by).distinct()
    ranked_df = with_rank(
        categories_df,
        ["fit", "feature"],
        [numeric_value.asc_nulls_last(), F.asc_nulls_last("value")],
    )
    return Categories.from_codes(
        ranked_df.withColumn("code", F.col("rank").cast("int")), features, by
    )


@dataclass(frozen=True)
class Preprocessor:
    """Builds the linear models' design matrix: quantile levels, scaled numerics, then a one-hot block per feature."""

    levels: QuantileTransformer
    scaling: ScalingStats
    categories: Categories

    @property
    def dense_features(self) -> list[str]:
        return [*self.levels.knots, *self.scaling.statistics]

    def only(self, roles: Roles) -> "Preprocessor":
        """Return a preprocessor for a subset of the roles. Features are fitted independently, so no refit is needed."""
        return Preprocessor(
            QuantileTransformer(
                {name: self.levels.knots[name] for name in roles.circular},
                self.levels.by,
            ),
            ScalingStats(
                {name: self.scaling.statistics[name] for name in roles.numeric},
                self.scaling.by,
            ),
            self.categories.only(roles.categorical),
        )

    def block_sizes(self, fit: int) -> list[int]:
        """Return the number of categories per feature. An encoder fitted without ``by`` applies to every fit."""
        return [
            sizes.get(fit if self.categories.by else 0, 0)
            for sizes in self.categories.sizes.values()
        ]

    def width(self, fit: int) -> int:
        return len(self.dense_features) + sum(self.block_sizes(fit))

    def column_features(self, fit: int) -> list[str]:
        """Return the source feature of each design matrix column."""
        blocks = zip(self.categories.sizes, self.block_sizes(fit), strict=True)
        return [
            *self.dense_features,
            *(name for name, size in blocks for _ in range(size)),
        ]

    def _block_starts(self) -> dict[int, list[int]]:
        """Return the one-hot block offsets, followed by the matrix width, for each fit with training rows."""
        fits = {fit for sizes in self.categories.sizes.values() for fit in sizes}
        return {
            fit: list(
                accumulate(self.block_sizes(fit), initial=len(self.dense_features))
            )
            for fit in fits
        }

    def encode(self, df: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
        """Replace the feature columns with a sparse vector of ascending ``indices`` and their ``values``.

        Unseen categories produce no entry. Encoding is vectorised over whole batches, because Spark interprets
        higher-order array functions element by element.
        """
        joined_df, category_encoders = self.categories.coders(df, broadcast_rows)
        dense_encoders = [
            *(
                partial(_compute_quantile_levels, knots)
                for knots in self.levels.knots.values()
            ),
            *(
                partial(_apply_scaling, statistics)
                for statistics in self.scaling.statistics.values()
            ),
        ]
        categorical_cols = list(self.categories.sizes)
        block_starts = self._block_starts()

        def encode_batch(fits: pa.Array, *columns: pa.Array) -> pa.Array:
            indices = np.tile(np.arange(len(columns), dtype=np.int32), (len(fits), 1))
            values = np.ones(indices.shape)
            for i, encoder in enumerate(dense_encoders):
                values[:, i] = encoder(fits, columns[i]).fill_null(0.0)
            for i, (name, start) in enumerate(
                zip(
                    categorical_cols,
                    _lookup_fit_values(block_starts, fits, len(categorical_cols)),
                ),
                len(dense_encoders),
            ):
                codes = (
                    category_encoders[name](fits, columns[i])
                    if name in category_encoders
                    else columns[i]
                )
                indices[:, i] = pc.add(codes, start).fill_null(-1.0)
            valid_mask = indices >= 0
            offsets = pa.array(
                np.append(0, valid_mask.sum(axis=1).cumsum()), pa.int32()
            )
            list_arrays = [
                pa.ListArray.from_arrays(offsets, matrix[valid_mask])
                for matrix in (indices, values)
            ]
            return pa.StructArray.from_arrays(list_arrays, ["indices", "values"])

        encoded_col = F.arrow_udf(
            encode_batch, "indices array<int>, values array<double>"
        )(
            fit_id(self.categories.by),
            *(F.col(name).cast("double") for name in self.dense_features),
            *(
                (
                    F.col(name).cast("string")
                    if name in category_encoders
                    else F.col(f"_code_{name}")
                )
                for name in categorical_cols
            ),
        )
        return joined_df.withColumn("_encoded", encoded_col).select(
            *df.drop(*self.dense_features, *categorical_cols).columns, "_encoded.*"
        )

    def entries(self, df: DataFrame) -> DataFrame:
        """Explode the sparse matrix into rows of ``column_no``, ``entry_value`` and the matrix width ``n_columns``."""
        width = lookup_by_fit(
            {fit: starts[-1] for fit, starts in self._block_starts().items()},
            "int",
            self.categories.by,
        )
        return (
            self.encode(df)
            .selectExpr(
                "*", "inline(arrays_zip(indices, values)) AS (column_no, entry_value)"
            )
            .withColumn("n_columns", F.coalesce(width, F.size("indices")))
            .drop("indices", "values")
        )


def build_preprocessor(
    train_df: DataFrame, roles: Roles, by: str | None = None
) -> Preprocessor:
    """Fit an encoder for each feature according to its role. ``train_df`` is scanned several times."""
    fit_tasks = [
        lambda: fit_quantile_transformer(train_df, roles.circular, by),
        lambda: fit_imputer_scaler(train_df, roles.numeric, by),
        lambda: fit_one_hot_encoder(train_df, roles.categorical, by),
    ]
    return Preprocessor(*run_concurrently(train_df.sparkSession, fit_tasks))


@dataclass(frozen=True)
class OrdinalEncoder:
    """Encodes each feature as a single number for tree models.

    String features are target-encoded with the category's mean training label, the optimal ordering for a split.
    Numeric features pass through. Null numerics and unseen categories are imputed with the feature's median.
    """

    means: Categories
    medians: Mapping[str, float]

    @property
    def features(self) -> list[str]:
        return list(self.medians)

    def transform(self, df: DataFrame) -> DataFrame:
        return _fill_nulls(self.means.transform(df), self.medians)


def _fill_nulls(df: DataFrame, values: Mapping[str, float]) -> DataFrame:
    return df.withColumns(
        {
            name: F.expr(f"coalesce(double(`{name}`), {value!r}D)")
            for name, value in values.items()
        }
    )


def fit_ordinal_encoder(
    train_df: DataFrame, features: Sequence[str]
) -> tuple[OrdinalEncoder, DataFrame]:
    """Fit an ``OrdinalEncoder`` and return it with the encoded training data."""
    categorical_cols = [
        name
        for name in features
        if not isinstance(train_df.schema[name].dataType, NumericType)
    ]
    codes_df = (
        _unpivot_categorical_features(train_df, categorical_cols, None, LABEL)
        .groupBy("fit", "feature", "value")
        .agg(F.avg(LABEL).alias("code"))
    )
    target_means = Categories.from_codes(codes_df, categorical_cols, None)
    encoded_df = checkpointed(target_means.transform(train_df))
    quantiles_df = even_quantiles(
        _unpivot_numeric_features(encoded_df, features, None),
        ["fit", "feature"],
        "value",
        2,
    )
    medians_by_feature = _collect_per_feature(
        quantiles_df.selectExpr("fit", "feature", "quantiles[1]"), features
    )
    medians = {
        name: median_by_fit.get(0, 0.0)
        for name, median_by_fit in medians_by_feature.items()
    }
    return OrdinalEncoder(target_means, medians), _fill_nulls(encoded_df, medians)
