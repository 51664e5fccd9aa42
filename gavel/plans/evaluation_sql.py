"""Reference SQL for the evaluation jobs, written for DuckDB over views named after the tables.

Each constant states in plain SQL what the matching job in :mod:`gavel.plans.evaluation`
returns; the test suite runs both and compares the results.
"""

from __future__ import annotations

EVALUATION_CTES = """
s AS (SELECT DISTINCT run_id, bidder_id, score FROM bot_scores WHERE score IS NOT NULL),
ev AS (SELECT s.run_id, s.bidder_id, s.score, CAST(b.outcome AS INTEGER) AS outcome
       FROM s JOIN bidders b USING (bidder_id)),
per AS (SELECT run_id, score, CAST(SUM(outcome) AS BIGINT) AS pos, CAST(SUM(1 - outcome) AS BIGINT) AS neg
        FROM ev GROUP BY run_id, score),
counts AS (
  SELECT run_id, score, pos, neg,
         CAST(SUM(pos) OVER w AS BIGINT) AS tp, CAST(SUM(neg) OVER w AS BIGINT) AS fp
  FROM per WINDOW w AS (PARTITION BY run_id ORDER BY score DESC ROWS UNBOUNDED PRECEDING)),
totals AS (SELECT run_id, COUNT(*) AS n, CAST(SUM(outcome) AS BIGINT) AS p,
                  CAST(SUM(1 - outcome) AS BIGINT) AS nn FROM ev GROUP BY run_id),
grid AS (SELECT CAST(k AS DOUBLE) / 100 AS threshold FROM range(10, 90, 5) t(k)),
sweep AS (
  SELECT run_id, threshold,
         COUNT(CASE WHEN score > threshold AND outcome = 1 THEN 1 END) AS tp,
         COUNT(CASE WHEN score > threshold AND outcome = 0 THEN 1 END) AS fp,
         COUNT(CASE WHEN score <= threshold AND outcome = 1 THEN 1 END) AS fn
  FROM ev, grid GROUP BY run_id, threshold),
f1s AS (SELECT *, CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1 FROM sweep),
best AS (
  SELECT r.run_id, COALESCE(b.threshold, 0.5) AS best_threshold, COALESCE(b.f1, 0.0) AS best_f1
  FROM (SELECT DISTINCT run_id FROM ev) r
  LEFT JOIN (SELECT run_id, threshold, f1 FROM (
      SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY f1 DESC, threshold) AS rn
      FROM f1s WHERE f1 > 0) x WHERE rn = 1) b USING (run_id)),
pred AS (SELECT ev.*, CAST(ev.score > best.best_threshold AS INTEGER) AS predicted FROM ev JOIN best USING (run_id)),
cells AS (SELECT run_id, a AS actual, p AS predicted FROM best, (VALUES (0), (1)) x(a), (VALUES (0), (1)) y(p)),
confusion AS (
  SELECT c.run_id, c.actual, c.predicted, CAST(COUNT(pr.bidder_id) AS BIGINT) AS n
  FROM cells c LEFT JOIN pred pr
    ON pr.run_id = c.run_id AND pr.outcome = c.actual AND pr.predicted = c.predicted
  GROUP BY c.run_id, c.actual, c.predicted)
"""


def _with(select: str) -> str:
    return f"WITH {EVALUATION_CTES} {select}"


SCORE_COUNTS_SQL = _with("SELECT * FROM counts")

ROC_AUC_SQL = _with("""
SELECT run_id, CAST(SUM(pos) AS BIGINT) AS n_pos, CAST(SUM(neg) AS BIGINT) AS n_neg,
       CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0
            THEN SUM(neg * (tp - pos / 2.0)) / (SUM(pos) * SUM(neg)::DOUBLE) END AS auc
FROM counts GROUP BY run_id
""")

AVERAGE_PRECISION_SQL = _with("""
SELECT run_id, CASE WHEN SUM(pos) > 0 THEN SUM(pos * tp::DOUBLE / (tp + fp)) / SUM(pos) END AS average_precision
FROM counts GROUP BY run_id
""")

ROC_CURVE_SQL = _with("""
SELECT run_id, score AS threshold,
       CASE WHEN big_n > 0 THEN fp::DOUBLE / big_n END AS fpr,
       CASE WHEN big_p > 0 THEN tp::DOUBLE / big_p END AS tpr
FROM (SELECT c.*, LEAD(pos) OVER w AS lower_pos, LEAD(neg) OVER w AS lower_neg,
             ROW_NUMBER() OVER w AS rn,
             SUM(pos) OVER (PARTITION BY run_id) AS big_p, SUM(neg) OVER (PARTITION BY run_id) AS big_n
      FROM counts c WINDOW w AS (PARTITION BY run_id ORDER BY score DESC)) x
WHERE rn = 1 OR lower_pos IS NULL OR lower_pos <> pos OR lower_neg <> neg
UNION ALL
SELECT run_id, NULL, 0.0, 0.0 FROM totals
""")

PR_CURVE_SQL = _with("""
SELECT c.run_id, c.score AS threshold, c.tp::DOUBLE / (c.tp + c.fp) AS precision,
       CASE WHEN t.p > 0 THEN c.tp::DOUBLE / t.p END AS recall
FROM counts c JOIN totals t USING (run_id)
UNION ALL
SELECT run_id, NULL, 1.0, 0.0 FROM totals
""")

PREVALENCE_SQL = _with("SELECT run_id, n, p AS positives, p::DOUBLE / n AS prevalence FROM totals")

LOG_LOSS_SQL = _with("""
SELECT run_id, AVG(l) AS log_loss,
       CASE WHEN COUNT(DISTINCT outcome) = 2 THEN SUM(w * l) / COUNT(*) END AS weighted_log_loss
FROM (SELECT run_id, outcome,
             COUNT(*) OVER (PARTITION BY run_id) / (2.0 * COUNT(*) OVER (PARTITION BY run_id, outcome)) AS w,
             -(outcome * LN(p) + (1 - outcome) * LN(1 - p)) AS l
      FROM (SELECT *, LEAST(GREATEST(score, 1e-7), 1 - 1e-7) AS p FROM ev) a) b
GROUP BY run_id
""")

THRESHOLD_SWEEP_SQL = _with("SELECT run_id, threshold, tp, fp, fn, f1 FROM f1s")

BEST_THRESHOLD_SQL = _with("SELECT * FROM best")

FLAGGED_BIDDERS_SQL = _with("SELECT run_id, bidder_id, score, outcome FROM pred WHERE predicted = 1")

CONFUSION_MATRIX_SQL = _with("SELECT * FROM confusion")

CLASSIFICATION_REPORT_SQL = _with("""
, cm AS (
  SELECT run_id,
         SUM(CASE WHEN actual = 0 AND predicted = 0 THEN n END) AS tn,
         SUM(CASE WHEN actual = 0 AND predicted = 1 THEN n END) AS fp,
         SUM(CASE WHEN actual = 1 AND predicted = 0 THEN n END) AS fn,
         SUM(CASE WHEN actual = 1 AND predicted = 1 THEN n END) AS tp
  FROM confusion GROUP BY run_id),
pr AS (
  SELECT run_id, tn + fp AS s0, tp + fn AS s1, tn + fp + fn + tp AS n,
         COALESCE(tn::DOUBLE / NULLIF(tn + fn, 0), 0) AS p0, COALESCE(tn::DOUBLE / NULLIF(tn + fp, 0), 0) AS r0,
         COALESCE(tp::DOUBLE / NULLIF(tp + fp, 0), 0) AS p1, COALESCE(tp::DOUBLE / NULLIF(tp + fn, 0), 0) AS r1,
         COALESCE((tp + tn)::DOUBLE / NULLIF(tn + fp + fn + tp, 0), 0) AS acc
  FROM cm),
f AS (SELECT *, COALESCE(2 * p0 * r0 / NULLIF(p0 + r0, 0), 0) AS f0,
                COALESCE(2 * p1 * r1 / NULLIF(p1 + r1, 0), 0) AS f1 FROM pr)
SELECT run_id, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT run_id, '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT run_id, 'accuracy', NULL, NULL, acc, CAST(n AS BIGINT) FROM f
UNION ALL SELECT run_id, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT run_id, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n,
                 (f0 * s0 + f1 * s1) / n, CAST(n AS BIGINT) FROM f
""")

EVALUATION_SUMMARY_SQL = _with("""
, auc AS (
  SELECT run_id, CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0
                      THEN SUM(neg * (tp - pos / 2.0)) / (SUM(pos) * SUM(neg)::DOUBLE) END AS auc,
         CASE WHEN SUM(pos) > 0 THEN SUM(pos * tp::DOUBLE / (tp + fp)) / SUM(pos) END AS average_precision
  FROM counts GROUP BY run_id)
SELECT t.run_id, t.n, a.auc, a.average_precision, t.p::DOUBLE / t.n AS prevalence, b.best_threshold, b.best_f1
FROM totals t JOIN auc a USING (run_id) JOIN best b USING (run_id)
""")

REVIEW_QUEUE_TOPK_SQL = _with("""
SELECT run_id, CAST(rank AS INTEGER) AS rank, bidder_id, score, outcome FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY score DESC, bidder_id) AS rank FROM ev) x
WHERE rank <= 100
""")

RUN_FLAG_AGREEMENT_SQL = _with("""
, pairs AS (SELECT run_id, LEAD(run_id) OVER (ORDER BY run_id) AS next_run_id FROM best)
SELECT p.run_id, p.next_run_id,
       COUNT(b.bidder_id) AS common,
       COUNT(CASE WHEN a.predicted = 1 AND b.predicted = 1 THEN 1 END) AS both,
       COUNT(CASE WHEN a.predicted = 1 AND b.predicted = 0 THEN 1 END) AS only_first,
       COUNT(CASE WHEN a.predicted = 0 AND b.predicted = 1 THEN 1 END) AS only_next
FROM pairs p
LEFT JOIN pred a ON a.run_id = p.run_id
LEFT JOIN pred b ON b.run_id = p.next_run_id AND b.bidder_id = a.bidder_id
WHERE p.next_run_id IS NOT NULL
GROUP BY p.run_id, p.next_run_id
""")

# The probability at a score is the largest, over ranges that start at or below it, of the smallest bot share
# over ranges that end at or above it.
SCORE_CALIBRATION_SQL = f"""
WITH {EVALUATION_CTES.strip()},
shares AS (
  SELECT a.run_id, a.score AS low, b.score AS high,
         SUM(b.pos) OVER w * 1.0 / SUM(b.pos + b.neg) OVER w AS share
  FROM per a JOIN per b ON a.run_id = b.run_id AND b.score >= a.score
  WINDOW w AS (PARTITION BY a.run_id, a.score ORDER BY b.score)),
least AS (
  SELECT run_id, low, high AS score, MIN(share) OVER (PARTITION BY run_id, low ORDER BY high DESC) AS share FROM shares)
SELECT run_id, score, pos + neg AS n, pos AS bots, MAX(share) AS calibrated
FROM least JOIN per USING (run_id, score) GROUP BY run_id, score, pos, neg
"""

RUN_AUC_COMPARISON_SQL = f"""
WITH {EVALUATION_CTES.strip()},
runs AS (SELECT run_id, LEAD(run_id) OVER (ORDER BY run_id) AS next_run_id FROM (SELECT DISTINCT run_id FROM ev) x),
shared AS (
  SELECT a.run_id, a.bidder_id, a.outcome, a.score AS s0, b.score AS s1
  FROM ev a JOIN runs USING (run_id) JOIN ev b ON b.run_id = next_run_id AND b.bidder_id = a.bidder_id),
pairs AS (
  SELECT p.run_id, p.bidder_id AS bot, n.bidder_id AS human,
         (p.s0 > n.s0)::INT + (p.s0 = n.s0)::INT / 2.0 AS w0, (p.s1 > n.s1)::INT + (p.s1 = n.s1)::INT / 2.0 AS w1
  FROM shared p JOIN shared n ON p.run_id = n.run_id AND p.outcome = 1 AND n.outcome = 0),
spread1 AS (SELECT run_id, VAR_SAMP(d) AS v1 FROM (SELECT run_id, AVG(w1) - AVG(w0) AS d FROM pairs GROUP BY run_id, bot) x GROUP BY run_id),
spread0 AS (SELECT run_id, VAR_SAMP(d) AS v0 FROM (SELECT run_id, AVG(w1) - AVG(w0) AS d FROM pairs GROUP BY run_id, human) x GROUP BY run_id),
size AS (SELECT run_id, SUM(outcome) AS p, SUM(1 - outcome) AS n FROM shared GROUP BY run_id),
auc AS (SELECT run_id, AVG(w0) AS auc, AVG(w1) AS next_auc FROM pairs GROUP BY run_id),
joined AS (
  SELECT run_id, next_run_id, CAST(COALESCE(p, 0) AS BIGINT) AS n_pos, CAST(COALESCE(n, 0) AS BIGINT) AS n_neg, auc, next_auc,
         next_auc - auc AS difference, SQRT(v1 / p + v0 / n) AS std_error
  FROM runs LEFT JOIN size USING (run_id) LEFT JOIN auc USING (run_id)
  LEFT JOIN spread1 USING (run_id) LEFT JOIN spread0 USING (run_id) WHERE next_run_id IS NOT NULL)
SELECT *, CASE WHEN std_error > 0 THEN difference / std_error END AS z FROM joined
"""
