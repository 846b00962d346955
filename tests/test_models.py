"""Test the models on small synthetic panels with a known signal."""

import inspect

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when
from pytest import approx
from panelwright.models.forest import RegressionForest, TierForest
from panelwright.models.group_forest import (
    predict_forest_probabilities,
    score_with_group_forests,
)
from panelwright.models.groves import ForestSettings
from panelwright.models.lasso import Lasso
from panelwright.models.logistic import TierLogistic
from panelwright.models.spec import ModelSpec, NotFittedError
from panelwright.operators import metrics
from panelwright.operators.tiers import with_class_weights
from panelwright.session import materialize, create_small_dataframe
from tests.plain_models import fit_logistic_newton, scaled
from tests.support import assert_rows_equal, month

SPEC = ModelSpec(("signal", "weak", "noise", "constant"), "target")
SMALL_FOREST = ForestSettings(tree_count=8, max_depth=4)
PROBABILITY_COLUMNS = ["p_s", "p_a", "p_b", "p_c"]


@pytest.fixture(scope="module")
def panel(spark):
    samples = np.random.default_rng(8).normal(size=(600, 4)).tolist()
    rows = [
        (i % 5, month(i // 5), a, b, c, 0.1, 3 * a + b + 0.2 * d)
        for i, (a, b, c, d) in enumerate(samples)
    ]
    columns = ", ".join(f"{name} double" for name in (*SPEC.features, SPEC.target))
    return create_small_dataframe(
        spark, rows, f"area_id long, month_start date, {columns}"
    )


@pytest.fixture(scope="module")
def rows(panel):
    return materialize(SPEC.tiered_complete_rows(panel))


@pytest.mark.parametrize("model", [TierForest, RegressionForest, TierLogistic, Lasso])
def test_unfitted_model_raises_on_evaluate(rows, model):
    with pytest.raises(NotFittedError):
        model(SPEC).evaluate(rows)


def test_target_cannot_be_a_feature():
    with pytest.raises(ValueError):
        ModelSpec(("a", "b"), "b")


def test_forest_is_invariant_to_row_order_partitioning_and_column_order(rows):
    first = TierForest(SPEC, SMALL_FOREST).fit(rows)
    second = TierForest(SPEC, SMALL_FOREST).fit(
        rows.repartition(3).sortWithinPartitions("noise")
    )
    assert first.importances() == second.importances()
    assert (
        max(first.importances(), key=first.importances().get) == "signal"
        and first.importances()["constant"] == 0
    )
    reordered_df = rows.select(rows.columns[::-1])
    assert_rows_equal(
        first.score(rows).select(*SPEC.ids, *PROBABILITY_COLUMNS),
        second.score(reordered_df).select(*SPEC.ids, *PROBABILITY_COLUMNS),
    )


def test_class_weights_balance_forest_probabilities(rows):
    model = TierForest(SPEC, ForestSettings(tree_count=50, max_depth=0)).fit(
        with_class_weights(rows)
    )
    assert list(model.score(rows).select(PROBABILITY_COLUMNS).first()) == approx(
        [0.25] * 4, abs=0.02
    )
    assert set(model.importances().values()) == {0}


def test_max_depth_above_spark_ml_limit_is_rejected():
    with pytest.raises(ValueError, match="Spark ML"):
        ForestSettings(max_depth=31)


def test_local_forest_learns_feature_interaction():
    rng = np.random.default_rng(9)
    points = np.c_[rng.normal(size=(900, 2)), np.ones((900, 2))]
    labels = (points[:, 0] * points[:, 1] > 0).astype(int)
    probabilities = predict_forest_probabilities(
        points[:400], labels[:400], points, 50, rng
    )
    assert (
        np.allclose(probabilities.sum(axis=1), 1) and (probabilities[:, 2:] == 0).all()
    )
    correct = probabilities.argmax(axis=1) == labels
    assert correct[:400].all() and correct[400:].mean() > 0.93


def test_local_forest_predicts_class_frequencies_for_identical_features():
    probabilities = predict_forest_probabilities(
        np.zeros((40, 2)),
        np.arange(40) % 4 // 3,
        np.ones((1, 2)),
        200,
        np.random.default_rng(1),
    )
    assert probabilities[0] == approx([0.75, 0.25, 0, 0], abs=0.02)


def test_per_group_forests_are_independent(rows):
    split_df = rows.withColumn(
        "split", when(col("area_id") > 0, "train").otherwise("test")
    )
    all_scores = score_with_group_forests(split_df, SPEC, tree_count=10).collect()
    single_group_df = score_with_group_forests(
        split_df.where("area_id = 2").repartition(3), SPEC, tree_count=10
    )
    assert_rows_equal(
        single_group_df, [row for row in all_scores if row["area_id"] == 2], tolerance=0
    )
    assert {row["predicted_tier"] for row in all_scores if row["area_id"] == 0} == {
        None
    }


def test_two_tier_logistic_model_save_load_round_trip(spark, rows, tmp_path):
    model = TierLogistic(SPEC).fit(rows.where("tier IN ('S', 'B')"))
    model.save(spark, str(tmp_path / "model"))
    scored_df = TierLogistic.load(spark, str(tmp_path / "model")).score(rows)
    assert_rows_equal(scored_df, model.score(rows), tolerance=0)
    assert scored_df.where("p_a + p_c <> 0 OR abs(p_s + p_b - 1) > 1e-12").isEmpty()
    assert model.score(rows.withColumn("signal", lit(1e100))).first()["p_s"] == 1


@pytest.mark.parametrize("noise", ["signal * 2", "signal + noise * 1e-6", "0.0D"])
def test_logistic_model_converges_with_collinear_features(rows, noise):
    collinear_df = rows.withColumn("noise", expr(noise))
    pdf = collinear_df.toPandas()
    expected = fit_logistic_newton(
        scaled(pdf[list(SPEC.features)]), np.eye(4)[pdf["tier"].map("SABC".index)]
    )
    assert np.array(
        list(TierLogistic(SPEC).fit(collinear_df).weights.values())
    ) == approx(expected, abs=1e-5)


def test_logistic_model_with_constant_feature_predicts_tier_priors(rows):
    scored_df = TierLogistic(ModelSpec(["constant"], "target")).fit(rows).score(rows)
    assert list(scored_df.select(PROBABILITY_COLUMNS).first()) == approx(
        [0.15, 0.25, 0.3, 0.3]
    )


def test_single_tier_logistic_model_has_no_coefficients_or_predictions(spark, rows):
    model = TierLogistic(SPEC).fit(rows.where("tier = 'S'"))
    assert model.coefficients(spark).isEmpty()
    assert_rows_equal(
        model.score(rows).select("is_scored", "predicted_tier", "p_s").distinct(),
        [(False, None, None)],
    )


def test_lasso_selects_informative_features(rows):
    lasso = Lasso(SPEC).fit(rows)
    assert lasso.coefficients() == approx(
        {"signal": 3, "weak": 1, "noise": 0, "constant": 0}, abs=0.2
    )
    assert lasso.coefficients()["constant"] == 0 and lasso.evaluate(rows) > 0.99
    assert Lasso(SPEC).fit(rows.withColumn("target", lit(0.1))).coefficients() == {}


def test_blockwise_auc_matches_pairwise_auc(spark):
    rng = np.random.default_rng(4)
    is_positive = rng.random(4000) < 0.3
    score = np.round(rng.normal(size=4000) + is_positive, 3)
    records = [
        ("S" if is_s else "C", p, -p) for is_s, p in zip(is_positive, score.tolist())
    ]
    predictions = create_small_dataframe(
        spark, records, "tier string, s double, c double"
    )
    actual = metrics.roc_auc(
        predictions, probabilities={"S": "s", "C": "c"}, min_block_rows=50
    )
    expected_auc = float(
        (np.sign(score[is_positive, None] - score[~is_positive]).mean() + 1) / 2
    )
    assert_rows_equal(
        actual, [(4000, expected_auc, expected_auc, expected_auc)], tolerance=1e-12
    )
