"""Memory-bounded training of arbitrarily large random forests.

During training, Spark ML holds all trees of a forest in one process at several times their final size. Forests are
therefore trained as *subforests*: small, independent Spark ML forests, each with its own seed. Subforests share one
training set, and their concurrency is limited by the heap size and their estimated node counts.
"""

from __future__ import annotations

import itertools
import math
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import TypeVar

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from panelwright.session import (
    run_concurrently,
    allocate_unique_path,
    get_max_heap_bytes,
    materialize,
)

SubforestEstimator = RandomForestClassifier | RandomForestRegressor
SubforestModel = RandomForestClassificationModel | RandomForestRegressionModel
Kept = TypeVar("Kept")

# Maximum tree depth supported by Spark ML.
MAX_DEPTH = 30

# Target node count per subforest. It must be machine-independent because it determines which seed each tree gets.
SUBFOREST_NODES = 250_000

# Every training row uses a few bytes per tree while a subforest is being fitted.
_MAX_SUBFOREST_TREES = 200

_BYTES_PER_TRAINING_NODE = 1000
_MAX_CONCURRENT_SUBFORESTS = 8

# Spark ML adds the partition index to the seed, so subforest seeds must be spaced far apart.
_SEED_STEP = 1_000_003


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. A split requires ``min_split`` rows in the node and ``min_leaf`` rows in each child."""

    tree_count: int = 100
    max_depth: int = 12
    min_split: int = 2
    min_leaf: int = 1

    def __post_init__(self) -> None:
        if self.max_depth > MAX_DEPTH:
            raise ValueError(
                f"Spark ML grows trees of at most {MAX_DEPTH} levels, not {self.max_depth}."
            )

    def nodes_per_tree(self, row_count: int) -> int:
        """Estimate the node count conservatively: even a fully grown tree averages 1.5 * ``min_leaf`` rows per leaf."""
        return (
            2
            * min(
                2**self.max_depth, math.ceil(max(row_count, 1) / (1.5 * self.min_leaf))
            )
            - 1
        )


@dataclass(frozen=True)
class Subforest:
    """A contiguous range of trees, with its estimated node count in ``nodes``."""

    first_tree: int
    settings: ForestSettings
    nodes: int


def plan_subforests(
    forests: Sequence[ForestSettings],
    row_count: int,
    subforest_nodes: int = SUBFOREST_NODES,
) -> list[Subforest]:
    """Split each forest into subforests of roughly equal size, numbering trees consecutively across all forests."""
    subforests, first_tree = [], 0
    for forest in forests:
        nodes_per_tree = forest.nodes_per_tree(row_count)
        subforest_count = math.ceil(
            forest.tree_count
            / min(max(subforest_nodes // nodes_per_tree, 1), _MAX_SUBFOREST_TREES)
        )
        for start, stop in itertools.pairwise(
            forest.tree_count * index // subforest_count
            for index in range(subforest_count + 1)
        ):
            tree_count = stop - start
            subforests.append(
                Subforest(
                    first_tree + start,
                    replace(forest, tree_count=tree_count),
                    nodes_per_tree * tree_count,
                )
            )
        first_tree += forest.tree_count
    return subforests


class NodeBudget:
    """Weighted semaphore limiting the total node count of concurrent work. A request above the limit runs alone."""

    def __init__(self) -> None:
        self._admitted = 0
        self._changed = threading.Condition()

    @contextmanager
    def reserve(self, node_count: int, limit: int) -> Iterator[None]:
        """Block until capacity is available, then hold it until the context exits."""
        with self._changed:
            self._changed.wait_for(
                lambda: not self._admitted or self._admitted + node_count <= limit
            )
            self._admitted += node_count
        try:
            yield
        finally:
            with self._changed:
                self._admitted -= node_count
                self._changed.notify_all()


# The budget is global because folds and subjects are also fitted concurrently and all share one heap.
_training_budget = NodeBudget()


def fit_subforests(
    estimator: SubforestEstimator,
    examples: DataFrame,
    subforests: Sequence[Subforest],
    postprocess: Callable[[Subforest, SubforestModel], Kept],
) -> list[Kept]:
    """Fit every subforest on the same materialized ``examples``, retaining only each model's ``postprocess`` result."""
    spark = examples.sparkSession
    max_nodes = max(subforest.nodes for subforest in subforests)
    limit = get_max_heap_bytes(spark) // _BYTES_PER_TRAINING_NODE

    def build_param_map(subforest: Subforest) -> dict:
        return {
            estimator.numTrees: subforest.settings.tree_count,
            estimator.maxDepth: subforest.settings.max_depth,
            estimator.minInstancesPerNode: subforest.settings.min_leaf,
            estimator.seed: estimator.getSeed() + _SEED_STEP * subforest.first_tree,
        }

    models = estimator.fitMultiple(examples, list(map(build_param_map, subforests)))

    def fit_next(_: Subforest) -> tuple[int, Kept]:
        with _training_budget.reserve(max_nodes, limit):
            index, model = next(models)
            return index, postprocess(subforests[index], model)

    results = dict(
        run_concurrently(spark, fit_next, subforests, _MAX_CONCURRENT_SUBFORESTS)
    )
    return [results[index] for index in range(len(subforests))]


def prune_small_splits(
    spark: SparkSession, model: SubforestModel, settings: ForestSettings
) -> SubforestModel:
    """Return the model with nodes of fewer than ``min_split`` rows pruned to leaves. Spark ML has no such parameter."""
    if settings.min_split <= 2 * settings.min_leaf:
        return model
    path = allocate_unique_path(spark, "grove")
    node = col("nodeData")
    model.save(path)
    leaf = node.withField("leftChild", lit(-1)).withField("rightChild", lit(-1))
    pruned = when(node["rawCount"] < settings.min_split, leaf).otherwise(node)
    nodes = materialize(
        spark.read.parquet(f"{path}/data").withColumn("nodeData", pruned)
    )
    nodes.write.mode("overwrite").parquet(f"{path}/data")
    return type(model).load(path)
