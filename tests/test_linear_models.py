"""Test that linear model jobs minimize their objectives, using dense single-machine solvers as the reference.

MLlib's solver is iterative, so predictions match the exact solution only to within a fraction of a second.
"""

import numpy as np
import pytest

from holdshort.columns import Roles
from holdshort.models.design import ConvergenceError, DesignMatrix
from holdshort.models.linear import Ridge
from holdshort.models.selection import fit_orthogonal_matching_pursuit
from tests import dense
from tests.dense import rms
from tests.support import data_folder


@pytest.fixture(scope="module")
def data_dir():
    return data_folder("sf0.01")


@pytest.fixture(scope="module")
def many_gates(spark):
    """Build five departures for each of 20,000 gates. Gate and traffic determine taxi time to within ten seconds."""
    features_df = spark.range(100_000).selectExpr(
        "id AS sample_id", "string(id % 20000) AS gate", "id % 7 AS traffic"
    )
    labelled_df = features_df.selectExpr(
        "*",
        "400 + pmod(hash(gate), 500) + 9 * traffic + hash(sample_id) % 11 AS t_taxi",
    )
    return labelled_df, DesignMatrix.learn(
        labelled_df, Roles(numeric=["traffic"], categorical=["gate"])
    )


def test_matching_pursuit_selects_two_slow_gates_among_fifty_thousand(spark):
    label_expr = "600 + 900 * int(id = 7) + 500 * int(id = 49999) AS t_taxi"
    labelled_df = spark.range(50_100).selectExpr(
        "id AS sample_id", "string(id) AS gate", "id % 7 AS traffic", label_expr
    )
    model, steps_df = fit_orthogonal_matching_pursuit(
        DesignMatrix.learn(labelled_df, Roles(["traffic"], ["gate"]))
    )
    assert [row.category for row in steps_df.orderBy("step_no").collect()] == [
        "7",
        "49999",
    ]
    assert (
        model.predict(labelled_df).filter("abs(prediction - t_taxi) < 1e-6").count()
        == 50_100
    )


def test_solver_raises_on_non_convergence(many_gates, monkeypatch):
    monkeypatch.setattr("holdshort.models.design.MAX_ITERATIONS", 1)
    with pytest.raises(ConvergenceError):
        Ridge().fit(many_gates[1])
