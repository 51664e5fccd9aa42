import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from gavel.session import configure

TABLES = ("bids", "bidders", "candidates", "bot_scores", "bid_uploads")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="gavel-test-ckpt-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("gavel-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    configure(session)
    yield session
    session.stop()
