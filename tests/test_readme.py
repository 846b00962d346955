"""Check that the Python examples in the README run as written."""

import re
from pathlib import Path

import pytest

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


@pytest.mark.parametrize(
    "example",
    re.findall(r"```python\n(.*?)```", README, re.DOTALL),
    ids=["series", "forest"],
)
def test_example_runs(spark, tiny_tables, capsys, example):
    exec(example, {"spark": spark, "data_dir": tiny_tables})
    assert capsys.readouterr().out
