"""CSV tables, and arrival times in sessions whose clocks change."""

import datetime

import pytest
from pyspark.sql import functions as F
from gavel.plans.profiles import labelled_profiles
from gavel.sources.tables import read_bidders, read_bids
from tests.conftest import sf_dir
from tests.helpers import assert_same


def test_headed_csv_gives_the_profiles_of_parquet(spark, tmp_path):
    folder = sf_dir("sf0.001")
    bids = read_bids(spark, folder).drop("received_at")
    (bids.select(F.lit("x").alias("extra"), *reversed(bids.columns))
     .write.option("header", True).option("escape", '"').csv(f"{tmp_path}/bids.csv"))
    read_bidders(spark, folder).select("outcome", "address", "bidder_id", "payment_account") \
        .write.option("header", True).csv(f"{tmp_path}/bidders.csv")
    assert_same(labelled_profiles(spark, str(tmp_path)), labelled_profiles(spark, folder).toPandas(), ["bidder_id"])


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)
