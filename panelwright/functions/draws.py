"""Deterministic random numbers.

Each value is a hash of the seed, a salt and the row's key columns. Unlike ``rand``, it does not depend on row order or
partitioning, so reruns and task retries give the same result. Different salts give independent values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import cos, lit, log, shiftrightunsigned, sqrt, xxhash64

from panelwright.functions.columns import ColumnOrName, as_column

DEFAULT_SEED = 42


def random_long(
    key_cols: Sequence[ColumnOrName], salt: str, seed: int = DEFAULT_SEED
) -> Column:
    """Return a uniformly distributed 64-bit integer."""
    return xxhash64(lit(f"{salt}:{seed}"), *map(as_column, key_cols))


def random_uniform(
    key_cols: Sequence[ColumnOrName], salt: str, seed: int = DEFAULT_SEED
) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(random_long(key_cols, salt, seed), 11) / float(2**53)


def random_normal(
    key_cols: Sequence[ColumnOrName], salt: str, seed: int = DEFAULT_SEED
) -> Column:
    """Return a standard normal value, using the Box-Muller transform."""
    radius = sqrt(-2 * log(1 - random_uniform(key_cols, f"{salt} radius", seed)))
    return radius * cos(2 * math.pi * random_uniform(key_cols, f"{salt} angle", seed))
