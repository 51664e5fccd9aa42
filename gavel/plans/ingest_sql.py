"""Reference SQL for the loading jobs, written for DuckDB over views named after the tables.

The upload parser is restated with DuckDB's own regular expressions: a field and
its closing comma are matched after appending a comma to the line, and the
quoting is sound when the matches cover the whole line.
"""

from __future__ import annotations

from gavel.plans.profile_sql import profile_ctes

_NORM = r"translate(regexp_replace({c}, '^\s+|\s+$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

_UNQUOTE = "lambda f: CASE WHEN starts_with(f, '\"') THEN replace(substring(f, 2, length(f) - 2), '\"\"', '\"') ELSE f END"

_FIELDS = "regexp_extract_all({c} || ',', '(\"(?:[^\"]|\"\")*\"|[^,\"]*),', 1)"

_COLUMNS = ("bid_id", "bidder_id", "auction", "merchandise", "device", "time", "country", "ip", "url")
_REQUIRED = ("bid_id", "bidder_id", "auction", "time")


def _field(c: str) -> str:
    pos = f"COALESCE(list_position(hf, '{c}'), 0)"
    return f"NULLIF(CASE WHEN {pos} > 0 THEN fields[{pos}] END, '')"


def _int(c: str) -> str:
    v = _field(c)
    return f"CASE WHEN regexp_matches({v}, '^-?[0-9]+$') THEN TRY_CAST({v} AS BIGINT) END"


UPLOAD_CTES = f"""
lines AS (SELECT file_name, CAST(line_no AS INTEGER) AS line_no, line FROM bid_uploads),
hdr AS (
  SELECT file_name, line AS header, list_transform({_FIELDS.format(c='line')}, {_UNQUOTE}) AS hf
  FROM lines WHERE line_no = 1),
parsed0 AS (
  SELECT l.file_name, l.line_no, l.line, h.header, h.hf, {_FIELDS.format(c='l.line')} AS raw
  FROM lines l LEFT JOIN hdr h USING (file_name) WHERE l.line_no <> 1),
parsed1 AS (SELECT *, list_transform(raw, {_UNQUOTE}) AS fields FROM parsed0),
parsed AS (
  SELECT file_name, line_no, line, header, hf, raw, fields,
         {_int('bid_id')} AS bid_id, {_field('bidder_id')} AS bidder_id, {_field('auction')} AS auction,
         {_field('merchandise')} AS merchandise, {_field('device')} AS device, {_int('time')} AS time,
         {_field('country')} AS country, {_field('ip')} AS ip, {_field('url')} AS url
  FROM parsed1),
checked AS (
  SELECT *, CASE
      WHEN line = '' OR line = header THEN 'skipped'
      WHEN header IS NULL THEN 'no_header'
      WHEN {" OR ".join(f"COALESCE(list_position(hf, '{c}'), 0) = 0" for c in _REQUIRED)} THEN 'header_lacks_columns'
      WHEN COALESCE(list_sum(list_transform(raw, lambda f: length(f) + 1)), 0) <> length(line) + 1 THEN 'bad_quoting'
      WHEN len(fields) <> len(hf) THEN 'field_count'
      WHEN bid_id IS NULL THEN 'bad_bid_id'
      WHEN time IS NULL THEN 'bad_time'
      WHEN bidder_id IS NULL THEN 'missing_bidder_id'
      WHEN auction IS NULL THEN 'missing_auction'
      ELSE 'valid' END AS check_result
  FROM parsed),
valid AS (SELECT file_name, line_no, {", ".join(_COLUMNS)} FROM checked WHERE check_result = 'valid')
"""

BID_FILE_INGEST_SQL = f"WITH {UPLOAD_CTES} SELECT * FROM valid"

UPLOAD_QUARANTINE_SQL = f"""
WITH {UPLOAD_CTES}
SELECT file_name, line_no, line, check_result AS reason FROM checked WHERE check_result NOT IN ('valid', 'skipped')
"""

_MERGED = f"""
{UPLOAD_CTES},
logd AS (SELECT DISTINCT ON (bid_id) * FROM bids),
fresh AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY bid_id ORDER BY file_name, line_no) AS rn FROM valid) x
  WHERE rn = 1 AND bid_id NOT IN (SELECT bid_id FROM bids)),
merged AS (
  SELECT bid_id, bidder_id, auction, merchandise, device, time, country, ip, url, received_at, 'log' AS source
  FROM logd
  UNION ALL
  SELECT bid_id, bidder_id, auction, merchandise, device, time, country, ip, url,
         CAST(NULL AS TIMESTAMP) AS received_at, 'upload' AS source
  FROM fresh)
"""

BID_LOG_MERGE_SQL = f"WITH {_MERGED} SELECT * FROM merged"

INCREMENTAL_PROFILE_REFRESH_SQL = f"""
WITH {_MERGED}, {profile_ctes(log_table="merged")}
SELECT * FROM profiles
"""

ROSTER_INGEST_SQL = f"""
WITH entries AS (
  SELECT {_NORM.format(c='bidder_id')} AS bidder_id, 'labelled' AS role,
         CASE WHEN outcome = 1.0 THEN 1 WHEN outcome = 0.0 THEN 0 END AS outcome FROM bidders
  UNION ALL
  SELECT {_NORM.format(c='bidder_id')}, 'candidate', NULL FROM candidates),
ok AS (
  SELECT * FROM entries
  WHERE bidder_id IS NOT NULL AND bidder_id <> '' AND NOT (role = 'labelled' AND outcome IS NULL))
SELECT bidder_id,
       CASE WHEN MAX(CASE WHEN role = 'labelled' THEN 1 ELSE 0 END) = 1 THEN 'labelled' ELSE 'candidate' END AS role,
       CAST(MAX(CASE WHEN role = 'labelled' THEN outcome END) AS INTEGER) AS outcome
FROM ok GROUP BY bidder_id
"""

BID_LOG_VALIDATION_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM bids),
roster AS (
  SELECT bidder_id FROM bidders WHERE bidder_id IS NOT NULL
  UNION SELECT {_NORM.format(c='bidder_id')} FROM candidates WHERE bidder_id IS NOT NULL)
SELECT CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(DISTINCT bid_id) AS BIGINT) AS distinct_bids,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM d) AS BIGINT) AS repeated_rows,
       CAST((SELECT COUNT(*) FROM (SELECT bid_id FROM d GROUP BY bid_id HAVING COUNT(*) > 1) x) AS BIGINT)
         AS conflicting_ids,
       CAST(COUNT(*) FILTER (WHERE device IS NULL) AS BIGINT) AS null_device,
       CAST(COUNT(*) FILTER (WHERE country IS NULL) AS BIGINT) AS null_country,
       CAST(COUNT(*) FILTER (WHERE ip IS NULL) AS BIGINT) AS null_ip,
       CAST(COUNT(*) FILTER (WHERE url IS NULL) AS BIGINT) AS null_url,
       CAST((SELECT COUNT(DISTINCT bid_id) FROM bids WHERE bidder_id NOT IN (SELECT bidder_id FROM roster))
         AS BIGINT) AS off_roster_bids,
       MIN(time) AS min_time, MAX(time) AS max_time
FROM bids
"""
