"""Test that linear models materialize their training data once and make few passes over it."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdshort.columns import Roles
from holdshort.models.design import DesignMatrix
from holdshort.models.encoding import build_preprocessor
from holdshort.models.linear import TUNED_HUBER, Huber, Tweedie, fit_learners
from holdshort.models.selection import cross_validate, fit_orthogonal_matching_pursuit
from tests import dense
from tests.support import collect_sorted_rows

ROLES = Roles(numeric=["traffic"], categorical=["gate"], circular={"minute": 7})


@pytest.fixture(scope="module")
def departures(spark):
    """Build departures with skewed gate frequencies, ranging from half of all rows to a single row."""
    feature_exprs = [
        "string(5000 DIV id) AS gate",
        "id % 7 AS traffic",
        "id % 61 AS minute",
    ]
    features_df = spark.range(1, 5_001).selectExpr(
        "id AS sample_id", "30 AS horizon", "id AS t_predict", *feature_exprs
    )
    return features_df.selectExpr(
        "*", "400 + pmod(hash(gate), 500) + 9 * traffic + minute AS t_taxi"
    )


@pytest.fixture(scope="module")
def design(departures):
    return DesignMatrix.learn(departures, ROLES)


def test_rare_categories_do_not_slow_convergence_under_strong_regularization(
    departures, design, monkeypatch
):
    monkeypatch.setattr("holdshort.models.design.MAX_ITERATIONS", 30)
    predictions_pdf = (
        fit_learners(design, {"gamma": Tweedie(2)})
        .predict(departures)
        .toPandas()
        .sort_values("sample_id")
    )
    train_pdf = departures.toPandas()
    x = dense.encode(train_pdf, train_pdf.sample_id > 0, ROLES).to_numpy()
    assert (
        dense.rms(
            predictions_pdf.prediction
            - np.exp(x @ dense.log_link(x, train_pdf.t_taxi.to_numpy(float), 2))
        )
        < 0.25
    )


def test_folds_share_materialized_training_data(spark, departures, design):
    class RowCountCheckingLearner:
        def fit(self, folds: DesignMatrix) -> dict[int, np.ndarray]:
            assert spark.read.parquet(*folds.encoded.inputFiles()).count() == 5_000
            assert dict(
                folds.encoded.groupBy("fit").count().collect()
            ) == dict.fromkeys(range(5), 4_000)
            return {
                fit_id: np.zeros(1 + folds.preprocessor.width(fit_id))
                for fit_id in folds.training
            }

    (expected_mse,) = departures.agg(F.expr("avg(t_taxi * t_taxi)")).first()
    assert cross_validate(design, departures, {"zero": RowCountCheckingLearner()}) == {
        "zero": pytest.approx(expected_mse)
    }


def test_encoding_avoids_small_vocabulary_joins_and_per_row_sorts(departures, design):
    plan = (
        design.preprocessor.encode(departures)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Join" not in plan and "sort_array" not in plan
    category_encoder = design.preprocessor.categories
    df = departures.replace("2", "unseen", "gate")
    assert sorted(category_encoder.transform(df).collect()) == sorted(
        category_encoder.transform(df, "", 0).collect()
    )


def test_matching_pursuit_selects_best_features_with_fewer_jobs_than_steps(
    spark, departures, design
):
    sc, num_steps = spark.sparkContext, 100
    sc.setLocalProperty("spark.jobGroup.id", "pursuit")
    _, steps_df = fit_orthogonal_matching_pursuit(design, num_steps)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("pursuit")) < num_steps / 2

    train_pdf = departures.toPandas()
    steps = steps_df.orderBy("step_no").collect()
    encoded_pdf = dense.encode(train_pdf, train_pdf.sample_id > 0, ROLES)
    y = train_pdf.t_taxi.to_numpy(float)
    x = encoded_pdf.to_numpy()
    active_set = [0]
    residual = y - y.mean()
    gram = x.T @ x
    feature_std = np.where(x.std(axis=0) > 0, x.std(axis=0), np.inf)
    assert len(steps) == num_steps
    for step in steps:
        correlation = np.abs(residual @ x) / feature_std / len(y) / residual.std()
        active_set.append(
            encoded_pdf.columns.get_loc((step.feature_name, step.category or ""))
        )
        assert correlation[active_set[-1]] > correlation.max() - 1e-6
        residual = y - x[:, active_set] @ np.linalg.solve(
            gram[np.ix_(active_set, active_set)], y @ x[:, active_set]
        )
        assert step.train_rmse == pytest.approx(dense.rms(residual))


@pytest.fixture(scope="module")
def noisy(departures):
    """Add up to 120 s of label noise, 2,000 s outliers in 5% of rows, and a larger traffic effect for ``half`` = 1."""
    label_expr = "t_taxi + hash(sample_id) % 120 + 2000 * int(sample_id % 40 < 2) + 20 * traffic * (sample_id % 2)"
    return departures.withColumns(
        {"t_taxi": F.expr(label_expr), "half": F.col("sample_id") % 2}
    )


@pytest.fixture
def large_fits(monkeypatch):
    """Lower ``ROWS_PER_TASK`` so that a few thousand rows span several tasks."""
    monkeypatch.setattr("holdshort.models.linear.ROWS_PER_TASK", 1_000, raising=False)


def excess_loss(train_pdf, predictions_pdf, learner: Huber) -> float:
    """Return the relative Huber objective gap between the model recovered from predictions and the dense solver."""
    x = dense.encode(train_pdf, train_pdf.sample_id > 0, ROLES).to_numpy()
    y = train_pdf.t_taxi.to_numpy(float)
    recovered_weights = dense.ridge(
        x,
        predictions_pdf.set_index("sample_id")
        .prediction[train_pdf.sample_id]
        .to_numpy(),
        1e-7,
    )
    actual_loss, optimal_loss = (
        dense.huber_objective(x, y, weights, learner.alpha, learner.epsilon)[0]
        for weights in (
            recovered_weights,
            dense.huber(x, y, learner.alpha, learner.epsilon),
        )
    )
    return actual_loss / optimal_loss - 1


def test_large_huber_fits_converge_without_per_fit_regression(
    noisy, large_fits, monkeypatch
):
    monkeypatch.delattr("holdshort.models.linear.regress")
    predictions_pdf = (
        fit_learners(DesignMatrix.learn(noisy, ROLES, "half"), {"m": TUNED_HUBER})
        .predict(noisy)
        .toPandas()
    )
    for _, group_pdf in noisy.toPandas().groupby("half"):
        assert excess_loss(group_pdf, predictions_pdf, TUNED_HUBER) < 0.002


def test_large_huber_fit_is_independent_of_partitioning(design, large_fits):
    repartitioned = replace(design, vectors=design.vectors.repartition(5))
    assert (
        Huber(alpha=1.0).fit(design)[0].tolist()
        == Huber(alpha=1.0).fit(repartitioned)[0].tolist()
    )


def test_rows_are_batch_encoded_with_per_fit_preprocessing(table):
    schema = "fold long, traffic long, gate string, minute long"
    train_df = table(
        [(0, 1, "", 10), (0, 3, None, 20), (1, 4, "B", 0), (1, 8, "C", 40)], schema
    )
    test_df = table(
        [
            (0, None, None, 15),
            (0, 3, "", None),
            (1, 2, "C", 10),
            (1, 6, "", 50),
            (2, 1, "B", 5),
        ],
        schema,
    )
    preprocessor = build_preprocessor(train_df, ROLES, "fold")
    plan = preprocessor.encode(test_df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "lambdafunction" not in plan
    for broadcast_rows in (0, 100):
        assert collect_sorted_rows(preprocessor.encode(test_df, broadcast_rows)) == [
            (0, [0, 1, 2], [0.0, 1.0, 1.0]),
            (0, [0, 1, 3], [0.5, 0.0, 1.0]),
            (1, [0, 1], [1.0, 0.0]),
            (1, [0, 1, 3], [0.25, -2.0, 1.0]),
            (2, [0, 1], [0.0, 0.0]),
        ]


def test_huber_hyperparameter_grid_shares_data_passes_on_large_fit(
    spark, noisy, large_fits
):
    learners = {
        f"huber_{n}": Huber(alpha=10.0**-n, epsilon=1.05 + n / 10) for n in range(4)
    }
    sc = spark.sparkContext
    design = DesignMatrix.learn(noisy, ROLES)
    job_counts = []
    for suffixes in (["a"], ["a", "b"]):
        sc.setLocalProperty("spark.jobGroup.id", job_group := f"huber grid {suffixes}")
        models = fit_learners(
            design,
            {
                name + suffix: learner
                for name, learner in learners.items()
                for suffix in suffixes
            },
        )
        sc.setLocalProperty("spark.jobGroup.id", None)
        job_counts.append(len(sc.statusTracker().getJobIdsForGroup(job_group)))
    assert job_counts[0] == job_counts[1]
    train_pdf = noisy.toPandas()
    predictions_pdf = models.predict(noisy).toPandas()
    for name in ("huber_0", "huber_3"):
        assert (
            excess_loss(
                train_pdf,
                predictions_pdf[predictions_pdf.model_name == f"{name}b"],
                learners[name],
            )
            < 0.002
        )
