"""CSV folders whose files differ in their columns. All rows are made up for the tests."""

import csv
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gavel.sources.headed_csv import read_headed_csv
from gavel.sources.tables import read_bidders, read_bids, read_rosters
from tests.conftest import sf_dir

TEXTS = [' led and trail\t', 'a,b', 'say "hi"', '"', 'back\\slash\\', 'back\\"both', 'null', 'NA', 'two\nlines', 'two\r\nlines',
         'é é 漢', "'", '#note', '007', '-', None]


def write(path, columns, rows, quoting=csv.QUOTE_MINIMAL):
    with open(path, "w", newline="", encoding="utf-8") as f:
        out = csv.writer(f, quoting=quoting, lineterminator="\n")
        out.writerow(columns)
        out.writerows([["" if row[c] is None else row[c] for c in columns] for row in rows])


@pytest.fixture()
def mixed(tmp_path):
    """Three files of one table in different column orders, in a folder whose name needs care in a path."""
    folder = tmp_path / "auction 1%20"
    (folder / "bids.csv").mkdir(parents=True)
    rows = [{"bid_id": 2**60 + i, "bidder_id": t or f"b{i}", "auction": f"a{i}", "merchandise": t, "device": t, "time": 2**55 + i,
             "country": None, "ip": t, "url": t, "received_at": f"2024-03-31 02:30:00.{i:06d}", "batch": "x"}
            for i, t in enumerate(TEXTS * 3)]
    names = list(rows[0])
    write(folder / "bids.csv" / "part one.csv", names[:-1], rows[:16])
    write(folder / "bids.csv" / "p%2.csv", names[::-1], rows[16:32], csv.QUOTE_ALL)
    write(folder / "bids.csv" / "c[1]{2}.csv", names[5:-1] + names[:5], rows[32:])
    (folder / "bids.csv" / "d.csv").write_text(",".join(names) + "\n")
    return folder, rows


def test_columns_follow_each_header(spark, mixed):
    folder, rows = mixed
    got = {r["bid_id"]: r for r in read_bids(spark, str(folder)).collect()}
    assert len(got) == len(rows)
    for row in rows:
        own = got[row["bid_id"]]
        assert own["received_at"] == datetime.fromisoformat(row["received_at"])
        assert all(own[c] == row[c] for c in row if c not in ("received_at", "batch"))


def test_missing_columns_are_null(spark, tmp_path):
    write(tmp_path / "a.csv", ["x", "y"], [{"x": "1", "y": "2"}])
    write(tmp_path / "b.csv", ["y", "z"], [{"y": "3", "z": "4"}])
    got = read_headed_csv(spark, str(tmp_path)).select("x", "y", "z").collect()
    assert sorted(map(tuple, got), key=str) == [("1", "2", None), (None, "3", "4")]


def test_rosters_keep_ids_and_never_round_labels(spark, tmp_path):
    labels = {"1": 1, "1.0": 1, "0": 0, "0.00": 0, "01": 1, "0.9999999999999999999": None, "2": None, "yes": None, "": None}
    (tmp_path / "bidders.csv").mkdir()
    rows = [{"bidder_id": f"00{i}", "payment_account": " p", "address": "q", "outcome": o} for i, o in enumerate(labels)]
    write(tmp_path / "bidders.csv" / "a.csv", list(rows[0]), rows[:4])
    write(tmp_path / "bidders.csv" / "b.csv", list(rows[0])[::-1], rows[4:])
    write(tmp_path / "candidates.csv", ["address", "bidder_id", "payment_account"], [{"address": "", "bidder_id": " 007\t", "payment_account": "p"}])
    got = {r["bidder_id"]: tuple(r) for r in read_rosters(spark, str(tmp_path)).collect()}
    assert [got[f"00{i}"][4] for i in range(len(labels))] == list(labels.values())
    assert got["000"] == ("labelled", "000", " p", "q", 1)
    assert got[" 007\t"] == ("candidates", " 007\t", "p", None, None)


def test_stored_log_survives_csv(spark, tmp_path):
    bids = read_bids(spark, sf_dir("odd"))
    for order in (bids.columns, bids.columns[::-1]):
        half = F.pmod("bid_id", F.lit(2)) == int(order == bids.columns)
        (bids.where(half).select(*order).write.mode("append").option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(str(tmp_path / "bids.csv")))
    back = read_bids(spark, str(tmp_path))
    text = [c for c, t in bids.dtypes if t == "string"]
    bids = bids.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in text})
    assert back.count() == bids.count() and back.exceptAll(bids).count() == 0
