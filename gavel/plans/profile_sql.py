"""Reference SQL for the profile jobs, written for DuckDB over views named after the tables.

Each constant states in plain SQL what the matching job in :mod:`gavel.plans.profiles`
returns; the test suite runs both and compares the results. The statements use
windows and exact aggregates directly, which is fine for test-sized tables.
"""

from __future__ import annotations

LABELLED_ROSTER = "SELECT DISTINCT bidder_id FROM bidders WHERE bidder_id IS NOT NULL"

CANDIDATE_ROSTER = r"""
SELECT DISTINCT translate(regexp_replace(bidder_id, '^\s+|\s+$', '', 'g'),
                          'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS bidder_id
FROM candidates
WHERE bidder_id IS NOT NULL
  AND length(regexp_replace(bidder_id, '^\s+|\s+$', '', 'g')) > 0
"""


def profile_ctes(roster_sql: str = LABELLED_ROSTER, log_table: str = "bids") -> str:
    """The common table expressions of a profile build for the given roster and bid log."""
    return f"""
roster AS ({roster_sql}),
cohort AS (
  SELECT DISTINCT bid_id, bidder_id, auction, device, time, country, ip, url
  FROM {log_table} WHERE bidder_id IN (SELECT bidder_id FROM roster)),
bseq0 AS (
  SELECT *, ROW_NUMBER() OVER wb = 1 AS is_first,
         time - LAG(time) OVER wb AS tdiff, LAG(ip) OVER wb AS prev_ip
  FROM cohort WINDOW wb AS (PARTITION BY bidder_id ORDER BY time, bid_id)),
bseq AS (
  SELECT *, CASE WHEN ip_changed AND NOT is_first THEN tdiff END AS tdiff_ip
  FROM (SELECT *, (is_first OR ip IS NULL OR prev_ip IS NULL OR ip <> prev_ip) AS ip_changed FROM bseq0) x),
aseq AS (
  SELECT *, ROW_NUMBER() OVER wa AS price_level, time - LAG(time) OVER wa AS response
  FROM cohort WINDOW wa AS (PARTITION BY auction ORDER BY time, bid_id)),
rhythm AS (
  SELECT bidder_id, COUNT(*) AS bids_count,
         MAX(tdiff)::DOUBLE AS tdiff_max, MIN(tdiff)::DOUBLE AS tdiff_min,
         AVG(tdiff::DOUBLE) AS tdiff_mean, MEDIAN(tdiff::DOUBLE) AS tdiff_median,
         COALESCE(STDDEV_SAMP(tdiff::DOUBLE), 0) AS tdiff_std,
         COUNT(CASE WHEN tdiff = 0 THEN 1 END) AS tdiff_zeros,
         AVG(tdiff_ip::DOUBLE) AS tdiff_ip
  FROM bseq GROUP BY bidder_id),
counts AS (
  SELECT bidder_id, COUNT(DISTINCT auction) AS auction_count, COUNT(DISTINCT country) AS country_cnt,
         COUNT(DISTINCT device) AS device_cnt
  FROM cohort GROUP BY bidder_id),
ip_n AS (SELECT bidder_id, ip AS v, COUNT(*)::DOUBLE AS n FROM cohort WHERE ip IS NOT NULL GROUP BY 1, 2),
url_n AS (SELECT bidder_id, url AS v, COUNT(*)::DOUBLE AS n FROM cohort WHERE url IS NOT NULL GROUP BY 1, 2),
ip_e AS (
  SELECT bidder_id, SUM(n / t * LN(t / n)) AS ip_entropy
  FROM (SELECT *, SUM(n) OVER (PARTITION BY bidder_id) AS t FROM ip_n) x GROUP BY bidder_id),
url_e AS (
  SELECT bidder_id, SUM(n / t * LN(t / n)) AS url_entropy
  FROM (SELECT *, SUM(n) OVER (PARTITION BY bidder_id) AS t FROM url_n) x GROUP BY bidder_id),
spread AS (
  SELECT c.bidder_id, c.auction_count, c.country_cnt, c.device_cnt,
         COALESCE(i.ip_entropy, 0) AS ip_entropy, COALESCE(u.url_entropy, 0) AS url_entropy
  FROM counts c LEFT JOIN ip_e i USING (bidder_id) LEFT JOIN url_e u USING (bidder_id)),
positions AS (
  SELECT bidder_id,
         MAX(price_level)::DOUBLE AS price_max, MIN(price_level)::DOUBLE AS price_min,
         AVG(price_level::DOUBLE) AS price_mean, MEDIAN(price_level::DOUBLE) AS price_median,
         COALESCE(STDDEV_SAMP(price_level::DOUBLE), 0) AS price_std,
         MAX(response)::DOUBLE AS response_max, MIN(response)::DOUBLE AS response_min,
         AVG(response::DOUBLE) AS response_mean, MEDIAN(response::DOUBLE) AS response_median,
         COALESCE(STDDEV_SAMP(response::DOUBLE), 0) AS response_std
  FROM aseq GROUP BY bidder_id),
active AS (SELECT * FROM rhythm JOIN spread USING (bidder_id) JOIN positions USING (bidder_id)),
med AS (
  SELECT MEDIAN(tdiff_max) AS m_tdiff_max, MEDIAN(tdiff_min) AS m_tdiff_min, MEDIAN(tdiff_mean) AS m_tdiff_mean,
         MEDIAN(tdiff_median) AS m_tdiff_median, MEDIAN(tdiff_ip) AS m_tdiff_ip,
         MEDIAN(price_max) AS m_price_max, MEDIAN(price_min) AS m_price_min, MEDIAN(price_mean) AS m_price_mean,
         MEDIAN(price_median) AS m_price_median,
         MEDIAN(response_max) AS m_response_max, MEDIAN(response_min) AS m_response_min,
         MEDIAN(response_mean) AS m_response_mean, MEDIAN(response_median) AS m_response_median
  FROM active),
filled AS (
  SELECT bidder_id, bids_count, auction_count, bids_count::DOUBLE / auction_count AS mean_bids_per_auction,
         COALESCE(tdiff_max, m_tdiff_max) AS tdiff_max, COALESCE(tdiff_min, m_tdiff_min) AS tdiff_min,
         COALESCE(tdiff_mean, m_tdiff_mean) AS tdiff_mean, COALESCE(tdiff_median, m_tdiff_median) AS tdiff_median,
         tdiff_std, tdiff_zeros, COALESCE(tdiff_ip, m_tdiff_ip) AS tdiff_ip,
         country_cnt, ip_entropy, url_entropy,
         COALESCE(price_max, m_price_max) AS price_max, COALESCE(price_min, m_price_min) AS price_min,
         COALESCE(price_mean, m_price_mean) AS price_mean, COALESCE(price_median, m_price_median) AS price_median,
         price_std,
         COALESCE(response_max, m_response_max) AS response_max, COALESCE(response_min, m_response_min) AS response_min,
         COALESCE(response_mean, m_response_mean) AS response_mean,
         COALESCE(response_median, m_response_median) AS response_median,
         response_std, device_cnt
  FROM active, med),
zeros AS (
  SELECT bidder_id, 0 AS bids_count, 0 AS auction_count, 0.0 AS mean_bids_per_auction,
         0.0 AS tdiff_max, 0.0 AS tdiff_min, 0.0 AS tdiff_mean, 0.0 AS tdiff_median, 0.0 AS tdiff_std,
         0 AS tdiff_zeros, 0.0 AS tdiff_ip, 0 AS country_cnt, 0.0 AS ip_entropy, 0.0 AS url_entropy,
         0.0 AS price_max, 0.0 AS price_min, 0.0 AS price_mean, 0.0 AS price_median, 0.0 AS price_std,
         0.0 AS response_max, 0.0 AS response_min, 0.0 AS response_mean, 0.0 AS response_median,
         0.0 AS response_std, 0 AS device_cnt
  FROM roster WHERE bidder_id NOT IN (SELECT bidder_id FROM active)),
profiles AS (SELECT * FROM filled UNION ALL SELECT * FROM zeros)
"""


_CTES = profile_ctes()

COHORT_BIDS_SQL = f"""
WITH roster AS ({LABELLED_ROSTER})
SELECT DISTINCT * FROM bids WHERE bidder_id IN (SELECT bidder_id FROM roster)
"""

INACTIVE_BIDDERS_SQL = f"WITH {_CTES} SELECT * FROM zeros WHERE bidder_id NOT IN (SELECT bidder_id FROM bids)"

REBASED_BIDS_SQL = """
WITH d AS (SELECT DISTINCT bid_id, bidder_id, auction, device, time, country, ip, url FROM bids)
SELECT bid_id, ROW_NUMBER() OVER (ORDER BY time, bid_id) AS seq, time - MIN(time) OVER () AS rel_time,
       bidder_id, auction, device, country, ip, url
FROM d
"""

BIDDER_SEQUENCE_SQL = f"WITH {_CTES} SELECT bid_id, bidder_id, time, is_first, tdiff, ip_changed, tdiff_ip FROM bseq"

AUCTION_SEQUENCE_SQL = f"WITH {_CTES} SELECT bid_id, auction, bidder_id, time, price_level, response FROM aseq"

ACTIVITY_FEATURES_SQL = f"""
WITH {_CTES}
SELECT bidder_id, bids_count, auction_count, mean_bids_per_auction FROM filled
"""

DEVICE_FEATURES_SQL = f"WITH {_CTES} SELECT bidder_id, device_cnt FROM filled"

DIVERSITY_FEATURES_SQL = f"WITH {_CTES} SELECT bidder_id, country_cnt, ip_entropy, url_entropy FROM filled"

TIME_FEATURES_SQL = f"""
WITH {_CTES}
SELECT bidder_id, tdiff_max, tdiff_min, tdiff_mean, tdiff_median, tdiff_std, tdiff_zeros, tdiff_ip FROM filled
"""

PRICE_FEATURES_SQL = f"""
WITH {_CTES}
SELECT bidder_id, price_max, price_min, price_mean, price_median, price_std FROM filled
"""

RESPONSE_FEATURES_SQL = f"""
WITH {_CTES}
SELECT bidder_id, response_max, response_min, response_mean, response_median, response_std FROM filled
"""

_FILLED_COLUMNS = ("tdiff_max", "tdiff_min", "tdiff_mean", "tdiff_median", "tdiff_ip",
                   "price_max", "price_min", "price_mean", "price_median",
                   "response_max", "response_min", "response_mean", "response_median")

MEDIAN_FILL_VALUES_SQL = f"WITH {_CTES} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (SELECT m_{c} FROM med) AS median_value, "
    f"COUNT(CASE WHEN {c} IS NULL THEN 1 END) AS undefined FROM active"
    for c in _FILLED_COLUMNS)

BIDDER_PROFILES_SQL = f"WITH {_CTES} SELECT * FROM profiles"

CANDIDATE_PROFILES_SQL = f"WITH {profile_ctes(CANDIDATE_ROSTER)} SELECT * FROM profiles"

LABELLED_PROFILES_SQL = f"""
WITH {_CTES}
SELECT p.*, CAST(b.outcome AS INTEGER) AS outcome FROM profiles p JOIN bidders b USING (bidder_id)
"""

PROFILE_COVERAGE_SQL = f"""
WITH {_CTES}
SELECT (SELECT COUNT(*) FROM bidders) AS roster_rows,
       (SELECT COUNT(*) FROM roster) AS roster_members,
       (SELECT COUNT(*) FROM profiles) AS profiles,
       (SELECT COUNT(*) FROM active) AS active,
       (SELECT COUNT(*) FROM zeros) AS inactive,
       (SELECT COUNT(DISTINCT bid_id) FROM cohort) AS cohort_bids,
       (SELECT COUNT(DISTINCT bid_id) FROM bids WHERE bidder_id NOT IN (SELECT bidder_id FROM roster)) AS outside_bids
"""

GROUPED_ENTROPY_SQL = """
WITH d AS (SELECT DISTINCT bid_id, bidder_id, auction, merchandise, device, country, ip, url FROM bids),
long AS (
  SELECT bidder_id, 'auction' AS column_name, auction AS value FROM d
  UNION ALL SELECT bidder_id, 'merchandise', merchandise FROM d
  UNION ALL SELECT bidder_id, 'device', device FROM d
  UNION ALL SELECT bidder_id, 'country', country FROM d
  UNION ALL SELECT bidder_id, 'ip', ip FROM d
  UNION ALL SELECT bidder_id, 'url', url FROM d),
vc AS (SELECT bidder_id, column_name, value, COUNT(*)::DOUBLE AS n FROM long GROUP BY ALL),
tot AS (SELECT bidder_id, column_name, SUM(CASE WHEN value IS NOT NULL THEN n END) AS t FROM vc GROUP BY ALL)
SELECT vc.bidder_id, vc.column_name,
       CAST(COALESCE(MAX(t), 0) AS BIGINT) AS non_null,
       COUNT(value) AS distinct_values,
       COALESCE(SUM(CASE WHEN value IS NOT NULL THEN n / t * LN(t / n) END), 0) AS entropy
FROM vc JOIN tot USING (bidder_id, column_name)
GROUP BY vc.bidder_id, vc.column_name
"""
