"""Multinomial logistic regression that predicts the tier from scaled features."""

from __future__ import annotations

import math
from typing import Self

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PCA, VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, exp, greatest, lit, when

from panelwright.functions.text import map_code
from panelwright.models.spec import ModelSpec, TierModel
from panelwright.operators.partitioning import count_by_label
from panelwright.operators.scaling import Scaler
from panelwright.operators.selection import all_finite
from panelwright.operators.tiers import PROBABILITY_COLUMNS, TIERS, most_probable_tier
from panelwright.session import create_small_dataframe

INTERCEPT = "intercept"
MAX_ITERATIONS = 1000

# Principal components with an explained variance ratio below this contain only floating-point noise.
_NOISE_TOLERANCE = 1e-14

# Spark ML scales every component to unit variance. If a component's variance ratio times the row count is below this,
# the rescaled penalty dominates the loss and the optimiser stalls, so the PCA rotation is skipped.
_FLAT_AXIS_THRESHOLD = 1e-3

_SAVED_MODEL_SCHEMA = (
    "features array<string>, target string, train_rows long, "
    "means map<string,double>, deviations map<string,double>, weights map<string,array<double>>"
)


def _project_onto_principal_axes(
    df: DataFrame, num_features: int, row_count: int
) -> tuple[DataFrame, np.ndarray]:
    """Decorrelate the ``scaled`` vectors into ``features`` with PCA, and return them with the projection matrix.

    The loss and the penalty are rotation-invariant, so the optimum is unchanged. Without the rotation, nearly collinear
    features, such as a series and its moving averages, would take the optimiser several times as many iterations.
    """
    pca_model = PCA(k=num_features, inputCol="scaled", outputCol="rotated").fit(df)
    variance_ratios = pca_model.explainedVariance.toArray()
    num_components = int(np.count_nonzero(variance_ratios > _NOISE_TOLERANCE))
    if (
        not num_components
        or variance_ratios[num_components - 1] * row_count < _FLAT_AXIS_THRESHOLD
    ):
        return df.withColumnRenamed("scaled", "features"), np.eye(num_features)
    slicer = VectorSlicer(
        inputCol="rotated", outputCol="features", indices=list(range(num_components))
    )
    return (
        slicer.transform(pca_model.transform(df)),
        pca_model.pc.toArray()[:, :num_components],
    )


class TierLogistic(TierModel):
    """L2-regularised softmax regression: minimises the summed log loss plus half the sum of squared coefficients.

    Training uses Spark ML. The fitted model is small, and scoring is a column expression that also supports streaming.
    """

    def __init__(self, spec: ModelSpec) -> None:
        super().__init__(spec)
        self.scaler: Scaler | None = None
        # Maps each tier seen in training to [intercept, *coefficients]. Empty if there were fewer than two tiers.
        self.weights: dict[str, list[float]] = {}

    def fit(self, train_df: DataFrame) -> Self:
        self.scaler = Scaler.fit(train_df, self.spec.features)
        self.train_rows, self.weights = self.scaler.row_count, {}
        tier_counts = count_by_label(train_df, "tier")
        tiers = [tier for tier in TIERS if tier in tier_counts]
        if len(tiers) < 2:
            return self
        features_df = train_df.select(
            array_to_vector(array(*map(self.scaler.scaled, self.spec.features))).alias(
                "scaled"
            ),
            map_code(
                "tier", {tier: float(index) for index, tier in enumerate(tiers)}
            ).alias("label"),
        )
        features_df, components = _project_onto_principal_axes(
            features_df, len(self.spec.features), self.train_rows
        )
        # Spark ML averages the loss, so the penalty is divided by the row count as well. The fit runs to the limit of
        # floating-point precision, so the optimiser may log a failed line search on termination; this is expected.
        model = LogisticRegression(
            family="multinomial",
            regParam=1 / self.train_rows,
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=1e-12,
        ).fit(features_df)
        intercepts = model.interceptVector.toArray()
        coefficients = model.coefficientMatrix.toArray() @ components.T
        self.weights = {
            tier: [float(intercept), *tier_coefs.tolist()]
            for tier, intercept, tier_coefs in zip(
                tiers, intercepts - intercepts.mean(), coefficients, strict=True
            )
        }
        return self

    def score(self, df: DataFrame) -> DataFrame:
        """Add predictions and ``is_scored``. Rows with a non-finite feature get false and null predictions."""
        self._require_fit()

        def build_logit(tier: str) -> Column:
            intercept, *coefficients = self.weights.get(tier, [-math.inf])
            terms = (
                self.scaler.scaled(name) * weight
                for name, weight in zip(self.spec.features, coefficients)
            )
            return sum(terms, lit(intercept))

        logits = {f"_logit_{tier}": build_logit(tier) for tier in TIERS}
        exp_logits = {name: exp(col(name) - greatest(*logits)) for name in logits}
        probabilities = {
            column: when(col("is_scored"), col(name) / sum(map(col, exp_logits)))
            for column, name in zip(PROBABILITY_COLUMNS.values(), exp_logits)
        }
        is_scored = coalesce(all_finite(self.spec.features), lit(False)) & lit(
            bool(self.weights)
        )
        return (
            df.withColumns({"is_scored": is_scored, **logits})
            .withColumns(exp_logits)
            .withColumns(probabilities)
            .withColumn("predicted_tier", most_probable_tier())
            .drop(*logits)
        )

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return one row per tier (ordered S, A, B, C) and ``feature``. The intercept is listed as a feature."""
        self._require_fit()
        rows = [
            (tier, feature, weight)
            for tier in TIERS
            for feature, weight in zip(
                [INTERCEPT, *self.spec.features], self.weights.get(tier, [])
            )
        ]
        return create_small_dataframe(
            spark, rows, "tier string, feature string, coefficient double"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model and its scaler to Parquet."""
        self._require_fit()
        spec, scaler = self.spec, self.scaler
        row = (
            list(spec.features),
            spec.target,
            self.train_rows,
            scaler.means,
            scaler.deviations,
            self.weights,
        )
        create_small_dataframe(spark, [row], _SAVED_MODEL_SCHEMA).write.mode(
            "overwrite"
        ).parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TierLogistic:
        """Load a model written by :meth:`save`."""
        row = spark.read.schema(_SAVED_MODEL_SCHEMA).parquet(path).first()
        model = cls(ModelSpec(row["features"], row["target"]))
        model.train_rows, model.weights = row["train_rows"], row["weights"]
        model.scaler = Scaler(row["means"], row["deviations"], row["train_rows"])
        return model
