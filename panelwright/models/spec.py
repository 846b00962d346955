"""Model specification and the base classes shared by all models."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar, Self

from pyspark.sql import DataFrame

from panelwright.functions.columns import as_column
from panelwright.functions.draws import DEFAULT_SEED
from panelwright.operators import metrics
from panelwright.operators.selection import complete_rows
from panelwright.operators.tiers import STANDARD_LEVELS, TierLevels, with_tiers


@dataclass(frozen=True)
class ModelSpec:
    """The panel columns that a model uses. ``keys`` and ``day`` together uniquely identify a row.

    With ``exact_neighbours``, synthetic training rows are interpolated between exact nearest neighbours, regardless of
    the cost of the search.
    """

    features: Sequence[str]
    target: str
    keys: Sequence[str] = ("area_id",)
    day: str = "month_start"
    levels: TierLevels = STANDARD_LEVELS
    seed: int = DEFAULT_SEED
    exact_neighbours: bool = False

    def __post_init__(self) -> None:
        if not self.features or {self.target, *self.ids} & set(self.features):
            raise ValueError(
                "A model needs features, and neither its target nor a key can be one."
            )

    @property
    def ids(self) -> list[str]:
        """The columns that uniquely identify a row."""
        return [*self.keys, self.day]

    def with_neighbours(self, exact: bool) -> ModelSpec:
        """Return a copy of this spec with ``exact_neighbours`` set to ``exact``."""
        return replace(self, exact_neighbours=exact)

    def columns(self, panel_df: DataFrame) -> DataFrame:
        """Select the ID, feature and target columns."""
        return panel_df.select(
            *map(as_column, [*self.ids, *self.features, self.target])
        )

    def complete_rows(self, panel_df: DataFrame) -> DataFrame:
        """Return the rows whose features and target are all finite."""
        return complete_rows(self.columns(panel_df), [*self.features, self.target])

    def tiered(self, panel_df: DataFrame) -> DataFrame:
        """Return all rows with a ``tier`` column derived from the target."""
        return with_tiers(self.columns(panel_df), self.target, levels=self.levels)

    def tiered_complete_rows(self, panel_df: DataFrame) -> DataFrame:
        """Return complete rows with their ``tier``. Thresholds use all finite targets, including incomplete rows."""
        return complete_rows(self.tiered(panel_df), [*self.features, self.target])


class NotFittedError(RuntimeError):
    """Raised when a model is used before it is fitted."""


class Model(ABC):
    """Base class for models. Features are matched by name, so column order does not matter."""

    metric: ClassVar[str]

    def __init__(self, spec: ModelSpec) -> None:
        self.spec = spec
        self.train_rows: int | None = None

    @abstractmethod
    def fit(self, train_df: DataFrame) -> Self:
        """Fit the model on rows with finite features. A model fitted without usable training data predicts null."""

    @abstractmethod
    def score(self, df: DataFrame) -> DataFrame:
        """Add the model's prediction columns to ``df``."""

    @abstractmethod
    def measure(self, scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Compute the model's ``metric`` over scored rows, grouped by ``keys``."""

    def evaluate(self, df: DataFrame) -> float | None:
        """Score labelled rows and return the ``metric``, or ``None`` if there are too few rows."""
        return self.measure(self.score(df)).first()[self.metric]

    def _require_fit(self) -> None:
        if self.train_rows is None:
            raise NotFittedError(f"Fit the {type(self).__name__} first.")


class TierModel(Model):
    """Classifier for ``tier``. Adds ``predicted_tier`` and the probabilities ``p_s``, ``p_a``, ``p_b`` and ``p_c``."""

    metric = "accuracy"

    def measure(self, scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        return metrics.accuracy(scored_df, keys)


class NumericModel(Model):
    """Regressor for the numeric target. Adds ``prediction``."""

    metric = "r2"

    def measure(self, scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        return metrics.r_squared(scored_df, keys, self.spec.target)
