"""A shared local session, the folders of test tables, and the results of whole jobs."""

import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest

from panelwright.session import get_session
from tests.odd_tables import make_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def tables() -> str:
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("odd"), make_edge_case_rows())


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("empty"), {})


@dataclass(frozen=True)
class Run:
    """What one job gave on one folder of tables."""

    name: str
    folder: str
    result: pa.Table
    outputs: Path

    @property
    def frame(self) -> pd.DataFrame:
        return self.result.to_pandas()

    def report(self, name: str) -> pd.DataFrame:
        parts = [
            pd.read_csv(part) for part in sorted((self.outputs / name).glob("part-*"))
        ]
        return pd.concat(
            [part for part in parts if len(part)] or parts, ignore_index=True
        )


@pytest.fixture(scope="session")
def runs(request, spark, tmp_path_factory):
    """Start the jobs that the selected tests ask for, a few at a time: a small job alone leaves most cores idle."""

    def execute(job, folder: str, out_dir: Path) -> Run:
        settings = (
            {"out_dir": out_dir}
            if "out_dir" in inspect.signature(job).parameters
            else {}
        )
        return Run(
            job.__name__,
            folder,
            job(spark, folder, **settings).toArrow(),
            out_dir / job.__name__,
        )

    parameters = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    wanted = dict.fromkeys(
        parameter["run"] for parameter in parameters if "run" in parameter
    )
    folders = {tables: request.getfixturevalue(tables) for _, tables in wanted}
    pool = ThreadPoolExecutor(5)
    yield {
        (job, tables): pool.submit(
            execute, job, folders[tables], tmp_path_factory.mktemp("out")
        )
        for job, tables in wanted
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, runs) -> Run:
    """The run that :func:`tests.support.for_runs` chose for this test."""
    return runs[request.param].result()
