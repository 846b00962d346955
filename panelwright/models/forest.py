"""Random forests fitted on a whole table: Spark ML models for small training sets, node tables for large ones."""

from __future__ import annotations

import functools
import itertools
import json
import math
import operator
from abc import abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from typing import ClassVar, Self

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    col,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    raise_error,
    sqrt,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from panelwright.functions.columns import as_column
from panelwright.functions.draws import random_long
from panelwright.models.groves import (
    SUBFOREST_NODES,
    ForestSettings,
    Subforest,
    SubforestEstimator,
    SubforestModel,
    Kept,
    fit_subforests,
    plan_subforests,
    prune_small_splits,
)
from panelwright.models.large_forests import grow_nodes
from panelwright.models.spec import Model, ModelSpec, NumericModel, TierModel
from panelwright.models.tree_tables import TreeTable, assign_chunks
from panelwright.models.votes import (
    VOTING_ROWS,
    PruningSpec,
    can_broadcast_forest,
    compute_mean_votes,
    compute_broadcast_votes,
)
from panelwright.operators.oversample import balance_classes
from panelwright.operators.selection import all_finite
from panelwright.operators.splits import (
    with_contiguous_folds,
    with_holdout,
    with_random_folds,
)
from panelwright.operators.tiers import (
    PROBABILITY_COLUMNS,
    TIERS,
    TierLevels,
    apply_cuts,
    most_probable_tier,
)
from panelwright.session import (
    run_concurrently,
    allocate_unique_path,
    materialize,
    create_small_dataframe,
)
from panelwright.sources.files import StorePath

# Spark ML processes one row at a time, shuffles every node's full histogram from every partition, and keeps all nodes
# in a single heap. Training sets with more rows than this are therefore handled by ``large_forests``.
SMALL_TRAINING_ROWS = 50_000

# Every partition sends statistics for every node, so small partitions slow down the training of deep forests.
_ROWS_PER_PARTITION = 10_000

# Per-task memory for node statistics. A lower limit means more passes, which are cheap when there are few partitions.
_STATISTICS_MB_PER_PARTITION = 12
_MAX_STATISTICS_MB = 256

# A scoring task holds a copy of every tree it applies, so forests with more nodes are scored in multiple passes.
_NODES_PER_PASS = 200_000

# On the investing panel, no depth above the default improves accuracy or R squared by a standard error.
DEFAULT_FOREST = ForestSettings()


class Forest(Model):
    """Base class for the tier and regression forests. An optional ``class_weight`` column provides sample weights.

    Each tree outputs a *vote* per row, an array of ``vote_size`` numbers, and predictions derive from the mean vote.
    Fitted trees are stored as subforests in ``groves``, or in the ``nodes`` table for large training sets.
    """

    vote_size: ClassVar[int]
    class_count: ClassVar[int] = 0

    def __init__(
        self,
        spec: ModelSpec,
        settings: ForestSettings = DEFAULT_FOREST,
        grove_nodes: int = SUBFOREST_NODES,
    ):
        super().__init__(spec)
        self.settings = settings
        self.grove_nodes = grove_nodes
        self.groves: list[SubforestModel] = []
        self.nodes: DataFrame | None = None

    def with_settings(self, settings: ForestSettings) -> Self:
        """Return an unfitted forest with the same spec and the given settings."""
        return type(self)(self.spec, settings, self.grove_nodes)

    @abstractmethod
    def holdout(
        self, rows: DataFrame, fraction: float = 0.3, held_out: str = "test"
    ) -> DataFrame:
        """Add a random holdout ``split`` column appropriate for the target type."""

    @abstractmethod
    def folds(self, rows: DataFrame, count: int = 5) -> DataFrame:
        """Add a cross-validation ``fold`` column appropriate for the target type."""

    def prepare(self, train: DataFrame) -> DataFrame:
        """Preprocess the training rows before fitting. Returns them unchanged by default."""
        return train

    def fit(self, train: DataFrame) -> Self:
        def prune(subforest: Subforest, model: SubforestModel) -> SubforestModel:
            return prune_small_splits(train.sparkSession, model, subforest.settings)

        self._start_fit(train, train.count())
        if self.train_rows > SMALL_TRAINING_ROWS:
            self.nodes = self._grow_nodes(train, self.train_rows, [self.settings])
        elif self.train_rows:
            self.groves = self.grow(train, self.train_rows, [self.settings], prune)
        return self

    def fit_each(
        self, train: DataFrame, settings: Sequence[ForestSettings]
    ) -> list[Self]:
        """Fit one forest per entry in ``settings``, as :meth:`fit` would. On large data the fits share most work."""
        forests = list(map(self.with_settings, settings))
        if len(forests) == 1 or (size := train.count()) <= SMALL_TRAINING_ROWS:
            return run_concurrently(
                train.sparkSession, lambda forest: forest.fit(train), forests
            )
        nodes = self._grow_nodes(train, size, settings, twins=True)
        tree = col("tree")
        for forest, first_tree in zip(
            forests,
            itertools.accumulate((config.tree_count for config in settings), initial=0),
        ):
            forest._start_fit(train, size)
            forest.nodes = nodes.withColumn("tree", tree - first_tree).where(
                tree.between(0, forest.settings.tree_count - 1)
            )
        return forests

    def grow_chunks(
        self, train: DataFrame, size: int, forests: Sequence[ForestSettings]
    ) -> tuple[DataFrame, int]:
        """Train all ``forests`` on the ``size`` training rows and return them in the :meth:`tree_chunks` format."""
        if size > SMALL_TRAINING_ROWS:
            return assign_chunks(self._grow_nodes(train, size, forests))
        table = TreeTable(train.sparkSession)
        self.grow(
            train,
            size,
            forests,
            lambda subforest, model: table.add(subforest.first_tree, model),
        )
        return table.chunks(*self.node_summary())

    def grow(
        self,
        train: DataFrame,
        size: int,
        forests: Sequence[ForestSettings],
        postprocess: Callable[[Subforest, SubforestModel], Kept],
    ) -> list[Kept]:
        """Partition the ``size`` rows once, fit the subforests of all ``forests`` and apply ``postprocess`` to each."""
        partitions = math.ceil(size / _ROWS_PER_PARTITION)
        estimator = self._estimator().setParams(
            featuresCol="_features",
            labelCol="_label",
            seed=self.spec.seed,
            cacheNodeIds=True,
            maxMemoryInMB=min(
                _STATISTICS_MB_PER_PARTITION * partitions, _MAX_STATISTICS_MB
            ),
        )
        weight_cols = [name for name in train.columns if name == "class_weight"]
        if weight_cols:
            estimator.setWeightCol(*weight_cols)
        examples = self._arranged(train, partitions).select(
            self._vector(), self._label(), *weight_cols
        )
        return fit_subforests(
            estimator,
            materialize(examples),
            plan_subforests(forests, size, self.grove_nodes),
            postprocess,
        )

    def score(self, rows: DataFrame) -> DataFrame:
        self._require_fit()
        if self.nodes is not None:
            return self._score_by_nodes(rows)
        initial_total = array_repeat(
            lit(0.0 if self.groves else None).cast("double"), self.vote_size
        )
        rows = rows.select("*", self._vector(), initial_total.alias("_total"))
        nodes_in_pass = 0
        for subforest in self.groves:
            if nodes_in_pass >= _NODES_PER_PASS and not rows.isStreaming:
                rows, nodes_in_pass = materialize(rows), 0
            weight = subforest.getNumTrees / self.settings.tree_count
            total = zip_with(
                "_total", self._grove_vote(), lambda acc, vote: acc + weight * vote
            )
            rows = subforest.transform(rows).withColumn("_total", total).drop("_vote")
            nodes_in_pass = nodes_in_pass + subforest.totalNumNodes
        return self.with_predictions(rows, col("_total")).drop("_features", "_total")

    @abstractmethod
    def with_predictions(self, rows: DataFrame, mean_vote: Column) -> DataFrame:
        """Add the prediction columns derived from the trees' mean vote."""

    @abstractmethod
    def node_summary(self) -> tuple[Column, Column]:
        """Return expressions for a node's training weight and vote, based on the node fields that Spark ML saves."""

    def importances(self) -> dict[str, float]:
        """Return each feature's normalised impurity decrease, averaged over the trees; all 0 if no tree splits."""
        self._require_fit()
        total = np.zeros(len(self.spec.features))
        if self.nodes is not None:
            gains = np.zeros((self.settings.tree_count, len(total)))
            for tree, feature, gain in (
                self.nodes.where("gain > 0")
                .groupBy("tree", "feature")
                .sum("gain")
                .collect()
            ):
                gains[tree, feature] = gain
            total += sum(
                tree_gains / tree_gains.sum()
                for tree_gains in gains
                if tree_gains.any()
            )
        for subforest in self.groves:
            total += subforest.getNumTrees * subforest.featureImportances.toArray()
        return dict(
            zip(self.spec.features, (total / (total.sum() or 1)).tolist(), strict=True)
        )

    def tree_chunks(self, spark: SparkSession) -> tuple[DataFrame, int]:
        """Return the fitted trees as a chunked node table, along with the number of chunks."""
        if self.nodes is not None:
            return assign_chunks(self.nodes)
        table = TreeTable(spark)
        first_trees = itertools.accumulate(
            (subforest.getNumTrees for subforest in self.groves), initial=0
        )
        run_concurrently(
            spark,
            lambda offset_and_model: table.add(*offset_and_model),
            zip(first_trees, self.groves),
        )
        return table.chunks(*self.node_summary())

    def votes(
        self,
        rows: DataFrame,
        nodes: DataFrame,
        chunk_count: int,
        cuts: Sequence[PruningSpec],
        block_rows: int | None = None,
    ) -> DataFrame:
        """Compute each row's ``_mean_vote`` over the chunked ``nodes``, once per pruning spec in ``cuts``.

        ``_candidate`` is the zero-based index of the spec. A forest that fits in one task is broadcast unless
        ``block_rows`` is given; a larger one is applied to blocks of rows. Streaming input cannot be processed in
        blocks, so each task then holds the whole forest.
        """
        if rows.isStreaming or (
            block_rows is None and can_broadcast_forest(nodes, cuts)
        ):
            return compute_broadcast_votes(
                rows, self._point(), nodes, chunk_count, cuts, self.vote_size
            )
        return compute_mean_votes(
            self.points(rows), nodes, chunk_count, cuts, block_rows or VOTING_ROWS
        )

    def points(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows with a unique ``_row`` ID and a ``_point`` feature array."""
        return materialize(
            rows.withColumns(
                {"_row": monotonically_increasing_id(), "_point": self._point()}
            )
        )

    @abstractmethod
    def _estimator(self) -> SubforestEstimator:
        """Create the Spark ML estimator, without the shared settings. Its models add only the ``_vote`` column."""

    @abstractmethod
    def _grove_vote(self) -> Column:
        """Return a subforest's ``_vote`` column as an array."""

    @abstractmethod
    def _label(self) -> Column:
        """Return the training label as the numeric column ``_label``."""

    def _start_fit(self, train: DataFrame, size: int) -> None:
        """Clear previously fitted trees and record the statistics of the ``size`` training rows needed for scoring."""
        self.train_rows, self.groves, self.nodes = size, [], None

    def _grow_nodes(
        self,
        train: DataFrame,
        size: int,
        forests: Sequence[ForestSettings],
        twins: bool = False,
    ) -> DataFrame:
        random_key = random_long(
            [*self._identity(train), *self.spec.features],
            "training blocks",
            self.spec.seed,
        )
        weight_cols = [
            col(name).cast("double").alias("_weight")
            for name in train.columns
            if name == "class_weight"
        ]
        is_valid = all_finite(
            [*self.spec.features, self._label(), *map(sqrt, weight_cols)]
        )
        random_key = when(is_valid, random_key).otherwise(
            raise_error("Training rows must be finite, and no weight negative.")
        )
        examples = train.select(
            random_key.alias("_draw"),
            self._point().alias("_point"),
            self._label(),
            *weight_cols,
        )
        return grow_nodes(
            examples, size, self.class_count, forests, self.spec.seed, twins=twins
        )

    def _score_by_nodes(self, rows: DataFrame) -> DataFrame:
        full_forest = PruningSpec(
            range(self.settings.tree_count),
            self.settings.max_depth,
            self.settings.min_split,
        )
        votes_df = self.votes(rows, *assign_chunks(self.nodes), [full_forest])
        return self.with_predictions(votes_df, col("_mean_vote")).drop(
            "_candidate", "_mean_vote"
        )

    def _identity(self, train: DataFrame) -> list[str]:
        return [name for name in (*self.spec.ids, "sample_no") if name in train.columns]

    def _arranged(self, train: DataFrame, partitions: int) -> DataFrame:
        """Repartition and sort the rows deterministically, based only on their content.

        Spark ML draws bootstrap samples by partition and row position, so this makes seeded results reproducible on any
        cluster.
        """
        id_cols = self._identity(train)
        sort_cols = [self._label(), *map(as_column, [*self.spec.features, *id_cols])]
        return train.repartition(partitions, *id_cols).sortWithinPartitions(sort_cols)

    def _point(self) -> Column:
        return array(*[as_column(name).cast("double") for name in self.spec.features])

    def _vector(self) -> Column:
        metadata = {"ml_attr": {"num_attrs": len(self.spec.features)}}
        return array_to_vector(self._point()).alias("_features", metadata=metadata)


class TierForest(Forest, TierModel):
    """Random forest classifier for ``tier``. Tiers absent from the training data get probability 0."""

    vote_size = class_count = len(TIERS)

    # Target thresholds used to bin the training rows into tiers, if known.
    cuts: Mapping[str, float | None] | None = None

    def holdout(
        self, rows: DataFrame, fraction: float = 0.3, held_out: str = "test"
    ) -> DataFrame:
        return with_holdout(
            rows, self.spec.ids, fraction, "tier", self.spec.seed, held_out
        )

    def folds(self, rows: DataFrame, count: int = 5) -> DataFrame:
        return with_random_folds(rows, self.spec.ids, count, "tier", self.spec.seed)

    def prepare(self, train: DataFrame) -> DataFrame:
        """Oversample the minority tiers with synthetic rows to match the largest tier."""
        spec = self.spec
        return materialize(
            balance_classes(
                train,
                spec.ids,
                spec.features,
                seed=spec.seed,
                exact=spec.exact_neighbours,
            )
        )

    def with_predictions(self, rows: DataFrame, mean_vote: Column) -> DataFrame:
        probabilities = {
            name: mean_vote[index]
            for index, name in enumerate(PROBABILITY_COLUMNS.values())
        }
        return rows.withColumns(probabilities).withColumn(
            "predicted_tier", most_probable_tier()
        )

    def node_summary(self) -> tuple[Column, Column]:
        counts = [col("impurityStats")[index] for index in range(self.vote_size)]
        weight = functools.reduce(operator.add, counts)
        return weight, array(
            *[zeroifnull(try_divide(count, weight)) for count in counts]
        )

    def with_tiers(self, rows: DataFrame) -> DataFrame:
        """Add a ``tier`` column by binning the target with the thresholds used in training."""
        cuts = create_small_dataframe(
            rows.sparkSession,
            [self.cuts.values()],
            ", ".join(f"{name} double" for name in self.cuts),
        )
        return apply_cuts(rows, self.spec.target, cuts).drop(*self.cuts)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the trees, then the settings, feature names and tier thresholds. Overwrites any existing model."""
        self._require_fit()

        def save_subforest(index: int) -> None:
            self.groves[index].write().overwrite().save(f"{path}/groves/{index}")

        run_concurrently(spark, save_subforest, range(len(self.groves)))
        if self.nodes is not None:
            self.nodes.write.mode("overwrite").parquet(f"{path}/nodes")
        metadata = dict(
            spec=asdict(self.spec), settings=asdict(self.settings), cuts=self.cuts
        )
        metadata |= dict(
            rows=self.train_rows,
            groves=len(self.groves),
            has_nodes=self.nodes is not None,
        )
        create_small_dataframe(
            spark, [[json.dumps(metadata)]], "value string"
        ).write.mode("overwrite").text(f"{path}/description")

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether :meth:`save` has completed at ``path``."""
        return StorePath(spark, f"{path}/description").is_complete()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TierForest:
        """Load a forest written by :meth:`save`."""
        metadata = json.loads(spark.read.text(f"{path}/description").first()[0])
        spec = ModelSpec(
            **metadata["spec"] | {"levels": TierLevels(**metadata["spec"]["levels"])}
        )
        forest = cls(spec, ForestSettings(**metadata["settings"]))
        forest.cuts, forest.train_rows = metadata["cuts"], metadata["rows"]
        subforest_paths = [
            f"{path}/groves/{index}" for index in range(metadata["groves"])
        ]
        forest.groves = run_concurrently(
            spark, RandomForestClassificationModel.load, subforest_paths
        )
        if metadata.get("has_nodes"):
            # Copy the node table so the loaded forest stays valid if the saved model is overwritten.
            copy_path = allocate_unique_path(spark, "nodes")
            spark.read.parquet(f"{path}/nodes").write.parquet(copy_path)
            forest.nodes = spark.read.parquet(copy_path)
        return forest

    def _estimator(self) -> SubforestEstimator:
        return RandomForestClassifier(
            featureSubsetStrategy="sqrt",
            probabilityCol="_vote",
            predictionCol="",
            rawPredictionCol="",
        )

    def _grove_vote(self) -> Column:
        return vector_to_array("_vote")

    def _label(self) -> Column:
        index = array_position(lit(list(TIERS)), col("tier")) - 1
        return index.cast("double").alias(
            "_label", metadata={"ml_attr": {"type": "nominal", "vals": list(TIERS)}}
        )


class RegressionForest(Forest, NumericModel):
    """Random forest regressor for the numeric target."""

    vote_size = 1

    _target_range: tuple[float, float]

    def holdout(
        self, rows: DataFrame, fraction: float = 0.3, held_out: str = "test"
    ) -> DataFrame:
        return with_holdout(
            rows, self.spec.ids, fraction, seed=self.spec.seed, held_out=held_out
        )

    def folds(self, rows: DataFrame, count: int = 5) -> DataFrame:
        return with_contiguous_folds(rows, self.spec.keys, self.spec.day, count).drop(
            "row_no"
        )

    def _start_fit(self, train: DataFrame, size: int) -> None:
        target = as_column(self.spec.target)
        self._target_range = tuple(train.agg(F.min(target), F.max(target)).first())
        super()._start_fit(train, size)

    def score(self, rows: DataFrame) -> DataFrame:
        scored = super().score(rows)
        prediction = col("prediction")
        # Clip to the training target range, which a mean of those targets can only exceed through floating-point error.
        low, high = map(lit, self._target_range)
        return scored.withColumn("prediction", least(greatest(prediction, low), high))

    def with_predictions(self, rows: DataFrame, mean_vote: Column) -> DataFrame:
        return rows.withColumn("prediction", mean_vote[0])

    def node_summary(self) -> tuple[Column, Column]:
        return col("impurityStats")[0], array("prediction")

    def _estimator(self) -> SubforestEstimator:
        return RandomForestRegressor(featureSubsetStrategy="all", predictionCol="_vote")

    def _grove_vote(self) -> Column:
        return array("_vote")

    def _label(self) -> Column:
        return as_column(self.spec.target).cast("double").alias("_label")


def build_importance_table(
    spark: SparkSession, importances: Mapping[str, float]
) -> DataFrame:
    """Return the features with their ``importance_rank``, by descending ``importance`` with ties broken by name."""
    ranked = sorted(importances.items(), key=lambda item: (-item[1], item[0]))
    rows = [
        (feature, importance, rank)
        for rank, (feature, importance) in enumerate(ranked, start=1)
    ]
    return create_small_dataframe(
        spark, rows, "feature string, importance double, importance_rank int"
    )
