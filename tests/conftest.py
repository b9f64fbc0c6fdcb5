import os
import tempfile

import duckdb
import pytest

from enrolspark.session import build_session

DATA = os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "0.01") -> str:
    return os.path.join(DATA, f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-")
    s = build_session("local[8]", app="enrolspark-tests", shuffle_partitions=8,
                      extra={"spark.checkpoint.dir": work,
                             "spark.driver.memory": "8g"})
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(os.path.join(work, "rdd"))
    yield s


@pytest.fixture(scope="session")
def root():
    return sf_dir("0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(DATA, "odd")


def duck(root_dir: str):
    """DuckDB connection with every table of ``root_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(root_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root_dir}/{f}')")
    return con
