"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from panelwright.session import create_small_dataframe

# Column names that the operators use internally.
CLASHING_NAMES = """
    bag block bucket class_id count data depth digest held_out home host keep key leaf line lines listed node order page
    part payload perplexity position rank row rule score shard site size spans start tokens tree value values
""".split()


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CLASHING_NAMES})


def documents(spark, rows: Iterable[tuple[int | None, str | None]]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, with extra columns to expose name collisions."""
    return with_clashing_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string").coalesce(2)
    )


def random_words(seed: int, length: int, vocabulary: int = 100_000) -> list[str]:
    """Generate random lowercase words."""
    rng = random.Random(seed)
    return [
        "".join(chr(97 + int(digit)) for digit in str(rng.randrange(vocabulary))) + "x"
        for _ in range(length)
    ]


def has_python_operators(df: DataFrame, capsys) -> bool:
    capsys.readouterr()
    df.explain()
    plan = capsys.readouterr().out
    return any(keyword in plan for keyword in ("Python", "Pandas", "InArrow"))
