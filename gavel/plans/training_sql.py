"""Reference SQL for the preparation jobs whose results follow from the data alone.

Which bidders land in which split depends on a seeded hash, but the split sizes,
and so the summary and the class weights, follow from the size rule; the vectors
are the labelled profiles as arrays. Written for DuckDB over views named after
the tables.
"""

from __future__ import annotations

from gavel.plans.profile_sql import profile_ctes
from gavel.schema import FEATURE_NAMES

_LABELLED = f"""
{profile_ctes()},
lab AS (SELECT p.*, CAST(b.outcome AS INTEGER) AS outcome FROM profiles p JOIN bidders b USING (bidder_id)),
pc AS (SELECT outcome, COUNT(*) AS n FROM lab GROUP BY outcome),
tot AS (SELECT SUM(n) AS big_n, SUM(n) - (SUM(n) * 20 + 99) // 100 AS t FROM pc),
base AS (SELECT outcome, n, t, (n * t) // big_n AS b, (n * t) % big_n AS r FROM pc, tot),
ranked AS (SELECT *, ROW_NUMBER() OVER (ORDER BY r DESC, outcome) AS rn, t - SUM(b) OVER () AS missing FROM base),
quota AS (SELECT outcome, n, b + CASE WHEN rn <= missing THEN 1 ELSE 0 END AS train_n FROM ranked)
"""

FEATURE_VECTORS_SQL = f"""
WITH {_LABELLED}
SELECT bidder_id, outcome, [{", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURE_NAMES)}] AS features FROM lab
"""

SPLIT_SUMMARY_SQL = f"""
WITH {_LABELLED}
SELECT 'train' AS split, outcome, CAST(train_n AS BIGINT) AS n, train_n / SUM(train_n) OVER () AS share FROM quota
UNION ALL
SELECT 'validation', outcome, CAST(n - train_n AS BIGINT), (n - train_n) / SUM(n - train_n) OVER () FROM quota
"""

CLASS_WEIGHTS_SQL = f"""
WITH {_LABELLED}
SELECT outcome, CAST(train_n AS BIGINT) AS n,
       SUM(train_n) OVER () / (COUNT(*) OVER () * train_n::DOUBLE) AS weight
FROM quota WHERE train_n > 0
"""
