"""Streaming jobs: several micro-batches, stops and restarts must give the batch answer."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gavel.operators.displacement import displaced_bids
from gavel.plans import streams_sql as S
from tests.conftest import sf_dir
from tests.helpers import assert_same, sql_frame


@pytest.fixture(scope="module")
def split_bids(spark):
    """The sf0.001 bids shuffled into six files, so a stream sees several batches in no particular order."""
    out = os.path.join(tempfile.mkdtemp(prefix="gavel-test-stream-"), "bids")
    bids = spark.read.parquet(os.path.join(sf_dir("sf0.001"), "bids.parquet"))
    bids.orderBy(F.rand(7)).repartition(6).write.parquet(out)
    return out


def _state(tmp_path_factory, name):
    return str(tmp_path_factory.mktemp(name))


def test_out_of_order_counts_match_brute_force(spark):
    folder = sf_dir("sf0.001")
    bids = spark.read.parquet(os.path.join(folder, "bids.parquet"))
    expect = sql_frame(folder, S.STREAM_OUT_OF_ORDER_BIDS_SQL)
    assert_same(displaced_bids(bids), expect, ["bid_id"])
    assert_same(displaced_bids(bids, max_group_rows=5), expect, ["bid_id"])

