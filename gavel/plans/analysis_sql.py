"""Reference SQL for the exact analysis jobs, written for DuckDB over views named after the tables."""

from __future__ import annotations

from gavel.plans.profile_sql import CANDIDATE_ROSTER, profile_ctes
from gavel.schema import FEATURE_NAMES


def _long(source: str, keep: str) -> str:
    return " UNION ALL ".join(
        f"SELECT {keep}'{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM {source}" for c in FEATURE_NAMES)


FEATURE_CLASS_SUMMARY_SQL = f"""
WITH {profile_ctes()},
lab AS (SELECT p.*, CAST(b.outcome AS INTEGER) AS outcome FROM profiles p JOIN bidders b USING (bidder_id)),
long AS ({_long("lab", "outcome, ")})
SELECT feature, outcome, COUNT(value) AS n, AVG(value) AS mean, MEDIAN(value) AS median,
       STDDEV_SAMP(value) AS stddev
FROM long GROUP BY feature, outcome
"""

ROSTER_FEATURE_SKEW_SQL = f"""
SELECT feature, labelled_median, labelled_mean, candidate_median, candidate_mean
FROM (WITH {profile_ctes()}, long AS ({_long("profiles", "")})
      SELECT feature, MEDIAN(value) AS labelled_median, AVG(value) AS labelled_mean FROM long GROUP BY feature) l
JOIN (WITH {profile_ctes(CANDIDATE_ROSTER)}, long AS ({_long("profiles", "")})
      SELECT feature, MEDIAN(value) AS candidate_median, AVG(value) AS candidate_mean FROM long GROUP BY feature) c
USING (feature)
"""

BOT_BID_SHARE_BY_AUCTION_SQL = """
WITH d AS (SELECT DISTINCT ON (bid_id) bid_id, bidder_id, auction FROM bids),
t AS (SELECT d.*, b.bidder_id IS NOT NULL AS lab, b.outcome FROM d LEFT JOIN bidders b USING (bidder_id))
SELECT auction, COUNT(*) AS bids, COUNT(DISTINCT bidder_id) AS bidders,
       COUNT(CASE WHEN lab THEN 1 END) AS labelled_bids, COUNT(CASE WHEN outcome = 1.0 THEN 1 END) AS bot_bids,
       COUNT(CASE WHEN outcome = 1.0 THEN 1 END)::DOUBLE / NULLIF(COUNT(CASE WHEN lab THEN 1 END), 0) AS bot_share
FROM t GROUP BY auction
"""

AUCTION_BOT_PRESSURE_BY_HOUR_SQL = """
WITH d AS (SELECT DISTINCT ON (bid_id) bid_id, bidder_id, auction, received_at FROM bids)
SELECT auction, DATE_TRUNC('hour', received_at) AS hour_start, COUNT(CASE WHEN outcome = 1 THEN 1 END) AS bot_bids,
       COUNT(CASE WHEN outcome = 0 THEN 1 END) AS human_bids
FROM d LEFT JOIN bidders b USING (bidder_id) GROUP BY ALL
"""

AUCTION_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT ON (bid_id) bid_id, bidder_id, auction, time FROM bids),
s AS (SELECT *, time - LAG(time) OVER (PARTITION BY auction ORDER BY time, bid_id) AS response FROM d)
SELECT auction, COUNT(*) AS bids, COUNT(DISTINCT bidder_id) AS bidders, MIN(time) AS first_time,
       MAX(time) AS last_time, MAX(time) - MIN(time) AS span,
       COUNT(CASE WHEN response = 0 THEN 1 END) AS zero_responses, MEDIAN(response::DOUBLE) AS median_response
FROM s GROUP BY auction
"""

SHARED_ACCOUNT_RINGS_SQL = """
WITH held AS (
  SELECT DISTINCT 'payment_account' AS kind, payment_account AS value, bidder_id, outcome FROM bidders
  WHERE payment_account IS NOT NULL
  UNION
  SELECT DISTINCT 'address', address, bidder_id, outcome FROM bidders WHERE address IS NOT NULL),
per_bidder AS (SELECT bidder_id, COUNT(DISTINCT bid_id) AS n FROM bids GROUP BY bidder_id)
SELECT kind, value, COUNT(*) AS members, COUNT(CASE WHEN outcome = 1.0 THEN 1 END) AS bots,
       COUNT(CASE WHEN outcome = 1.0 THEN 1 END)::DOUBLE / COUNT(*) AS bot_share,
       COUNT(n) AS active_members, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS bids
FROM held LEFT JOIN per_bidder USING (bidder_id)
GROUP BY kind, value HAVING COUNT(*) >= 2
"""

CANDIDATE_ACCOUNT_LINKS_SQL = r"""
WITH norm_b AS (
  SELECT translate(regexp_replace(bidder_id, '^\s+|\s+$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                   'abcdefghijklmnopqrstuvwxyz') AS bidder_id, payment_account, address,
         CASE WHEN outcome = 1.0 THEN 1 WHEN outcome = 0.0 THEN 0 END AS y
  FROM bidders),
norm_c AS (
  SELECT translate(regexp_replace(bidder_id, '^\s+|\s+$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                   'abcdefghijklmnopqrstuvwxyz') AS bidder_id, payment_account, address
  FROM candidates),
lab AS (
  SELECT kind, value, bidder_id, MAX(y) AS y FROM (
    SELECT 'payment_account' AS kind, payment_account AS value, bidder_id, y FROM norm_b
    UNION ALL SELECT 'address', address, bidder_id, y FROM norm_b) t
  WHERE value IS NOT NULL AND bidder_id IS NOT NULL AND length(bidder_id) > 0 AND y IS NOT NULL
  GROUP BY kind, value, bidder_id),
cand AS (
  SELECT DISTINCT * FROM (
    SELECT bidder_id, 'payment_account' AS kind, payment_account AS value FROM norm_c
    UNION ALL SELECT bidder_id, 'address', address FROM norm_c) t
  WHERE value IS NOT NULL AND bidder_id IS NOT NULL AND length(bidder_id) > 0),
links AS (
  SELECT c.bidder_id, c.kind, c.value, COUNT(*) AS labelled_holders, SUM(l.y) AS bot_holders
  FROM cand c JOIN lab l ON l.kind = c.kind AND l.value = c.value AND l.bidder_id <> c.bidder_id
  GROUP BY c.bidder_id, c.kind, c.value)
SELECT bidder_id, kind, value, labelled_holders, CAST(bot_holders AS BIGINT) AS bot_holders,
       bot_holders::DOUBLE / labelled_holders AS bot_share
FROM links WHERE bot_holders >= 1
"""

BIDDER_HOURLY_RHYTHM_SQL = """
WITH d AS (SELECT DISTINCT ON (bid_id) bid_id, bidder_id, time, received_at FROM bids),
h AS (SELECT bidder_id, ((epoch_us(received_at) // 3600000000) % 24 + 24) % 24 AS hour, COUNT(*) AS n
      FROM d WHERE received_at IS NOT NULL GROUP BY ALL),
hs AS (SELECT bidder_id, COUNT(*) AS active_hours, SUM(n) AS timed, MAX(n) AS peak,
              -SUM((n::DOUBLE / t) * ln(n::DOUBLE / t)) AS ent
       FROM (SELECT h.*, SUM(n) OVER (PARTITION BY bidder_id) AS t FROM h) GROUP BY bidder_id),
r AS (SELECT bidder_id, SUM(n) AS bids, MAX(n) AS longest_zero_gap_run
      FROM (SELECT bidder_id, time, COUNT(*) AS n FROM d GROUP BY ALL) GROUP BY bidder_id)
SELECT r.bidder_id, r.bids, COALESCE(hs.active_hours, 0) AS active_hours,
       hs.peak::DOUBLE / hs.timed AS peak_hour_share,
       CASE WHEN COALESCE(hs.active_hours, 0) <= 1 THEN 0.0 ELSE GREATEST(hs.ent, 0.0) END AS hour_entropy,
       r.longest_zero_gap_run
FROM r LEFT JOIN hs USING (bidder_id)
"""

SHARED_IP_BIDDERS_SQL = """
WITH d AS (SELECT DISTINCT ON (bid_id) bid_id, bidder_id, ip FROM bids),
pairs AS (SELECT ip, bidder_id, COUNT(*) AS n FROM d WHERE ip IS NOT NULL GROUP BY ip, bidder_id),
lab AS (SELECT bidder_id, MAX(CASE WHEN outcome = 1.0 THEN 1 WHEN outcome = 0.0 THEN 0 END) AS y
        FROM bidders WHERE outcome IN (0.0, 1.0) GROUP BY bidder_id)
SELECT ip, COUNT(*) AS bidders, COUNT(y) AS labelled_bidders, COUNT(CASE WHEN y = 1 THEN 1 END) AS bots,
       COUNT(CASE WHEN y = 1 THEN 1 END)::DOUBLE / NULLIF(COUNT(y), 0) AS bot_share, CAST(SUM(n) AS BIGINT) AS bids
FROM pairs LEFT JOIN lab USING (bidder_id)
GROUP BY ip HAVING COUNT(*) >= 2
"""

BOT_BID_SHARE_BY_MERCHANDISE_SQL = """
WITH d AS (SELECT DISTINCT ON (bid_id) bid_id, bidder_id, merchandise FROM bids),
t AS (SELECT d.*, b.bidder_id IS NOT NULL AS lab, b.outcome FROM d LEFT JOIN bidders b USING (bidder_id))
SELECT merchandise, COUNT(*) AS bids, COUNT(DISTINCT bidder_id) AS bidders,
       COUNT(CASE WHEN lab THEN 1 END) AS labelled_bids, COUNT(CASE WHEN outcome = 1.0 THEN 1 END) AS bot_bids,
       COUNT(CASE WHEN outcome = 1.0 THEN 1 END)::DOUBLE / NULLIF(COUNT(CASE WHEN lab THEN 1 END), 0) AS bot_share
FROM t GROUP BY merchandise
"""

_TRIMMED = r"translate(regexp_replace(bidder_id, '^\s+|\s+$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

LINKED_BIDDER_CLUSTERS_SQL = f"""
WITH RECURSIVE entries AS (
  SELECT {_TRIMMED} AS bidder_id, CAST(outcome AS INTEGER) AS outcome, 1 AS labelled, payment_account, address
  FROM bidders WHERE outcome IN (0, 1)
  UNION ALL SELECT {_TRIMMED}, NULL, 0, payment_account, address FROM candidates),
valid AS (SELECT * FROM entries WHERE bidder_id <> ''),
roster AS (SELECT bidder_id, MAX(labelled) AS labelled, MAX(outcome) AS outcome FROM valid GROUP BY bidder_id),
held AS (
  SELECT bidder_id, 'p' || payment_account AS identity FROM valid WHERE payment_account <> ''
  UNION SELECT bidder_id, 'a' || address FROM valid WHERE address <> ''),
reached AS (
  SELECT bidder_id AS a, bidder_id AS b FROM roster
  UNION SELECT r.a, h2.bidder_id FROM reached r JOIN held h1 ON h1.bidder_id = r.b JOIN held h2 USING (identity)),
named AS (SELECT a AS bidder_id, MIN(b) AS cluster_id FROM reached GROUP BY a)
SELECT bidder_id, CASE labelled WHEN 1 THEN 'labelled' ELSE 'candidate' END AS role, outcome, cluster_id,
       COUNT(*) OVER c AS cluster_size, COUNT(CASE WHEN outcome = 1 THEN 1 END) OVER c AS cluster_bots,
       COUNT(CASE WHEN labelled = 0 THEN 1 END) OVER c AS cluster_candidates
FROM roster JOIN named USING (bidder_id) WINDOW c AS (PARTITION BY cluster_id)
"""
