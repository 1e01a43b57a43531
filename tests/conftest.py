import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="forumlens-checkpoints-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("forumlens-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_root(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture()
def line_root(spark, tmp_path):
    """Writes line tables given as {table: [(site, dump, file, line_no, value), ...]} and returns the folder."""

    def write(tables: dict) -> str:
        for name, rows in tables.items():
            if name == "tagged_rows":
                df = spark.createDataFrame(rows, "split string, file string, line_no bigint, value string")
            else:
                df = spark.createDataFrame(rows, "site string, dump string, file string, line_no bigint, value string")
            df.coalesce(1).write.mode("overwrite").parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write
