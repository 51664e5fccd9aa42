"""Reference SQL for the streaming jobs' final tables, written for DuckDB over views named after the tables.

A streaming job's final table must equal the batch answer over all rows, so
these are batch statements.
"""

from __future__ import annotations

STREAM_BID_DEDUPE_SQL = "SELECT DISTINCT ON (bid_id) * FROM bids"

STREAM_BIDDER_ACTIVITY_SQL = """
WITH d AS (SELECT DISTINCT ON (bid_id) * FROM bids)
SELECT bidder_id, COUNT(*) AS bids, COUNT(DISTINCT auction) AS auctions, COUNT(DISTINCT device) AS devices,
       COUNT(DISTINCT country) AS countries, COUNT(DISTINCT ip) AS ips, MIN(time) AS first_time,
       MAX(time) AS last_time
FROM d GROUP BY bidder_id
"""

STREAM_HOURLY_BID_RATES_SQL = """
WITH d AS (SELECT DISTINCT ON (bid_id) * FROM bids)
SELECT auction, date_trunc('hour', received_at) AS window_start, COUNT(*) AS bids,
       COUNT(DISTINCT bidder_id) AS bidders
FROM d GROUP BY 1, 2
"""

STREAM_OUT_OF_ORDER_BIDS_SQL = """
WITH d AS (SELECT DISTINCT ON (bid_id) bid_id, auction, time, received_at FROM bids)
SELECT b.bid_id, b.auction, COUNT(*) AS displaced
FROM d b JOIN d c ON b.auction = c.auction
 AND (c.time > b.time OR (c.time = b.time AND c.bid_id > b.bid_id))
 AND (c.received_at < b.received_at OR (c.received_at = b.received_at AND c.bid_id < b.bid_id))
GROUP BY b.bid_id, b.auction
"""
