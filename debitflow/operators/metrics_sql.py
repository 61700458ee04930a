"""Reference SQL (DuckDB) for model evaluation over externally scored payments."""

from debitflow.operators.analytics_sql import CLEANED_PAYMENTS
from debitflow.operators.scoring_sql import SCORED_NORMALISED_CTE


def _rows(version_filter: str) -> str:
    return "WITH " + CLEANED_PAYMENTS + ", " + SCORED_NORMALISED_CTE + """,
ev AS (
  SELECT su.model_version, su.payment_id, su.risk_probability AS p,
         CASE WHEN p.payment_status = 'failed' THEN 1 ELSE 0 END AS y, p.payment_amount AS amount,
         p.bank_country, p.mandate_age_days
  FROM su JOIN p ON p.payment_id = su.payment_id
  WHERE su.risk_probability IS NOT NULL """ + version_filter + """
)"""


EVAL = _rows("AND su.model_version = 'gbt-2025.11'")
EVAL_ALL = _rows("")

SCORES = """, st AS (
  SELECT model_version, p, sum(y) AS pos, sum(1 - y) AS neg FROM ev GROUP BY 1, 2
), sc AS (
  SELECT *, sum(pos) OVER (PARTITION BY model_version ORDER BY p DESC) AS tp,
            sum(neg) OVER (PARTITION BY model_version ORDER BY p DESC) AS fp,
            sum(pos) OVER (PARTITION BY model_version) AS np_, sum(neg) OVER (PARTITION BY model_version) AS nn_
  FROM st
)"""

AUC_AP = """, auc AS (
  SELECT model_version, CAST(any_value(np_) AS BIGINT) AS positives, CAST(any_value(nn_) AS BIGINT) AS negatives,
         CASE WHEN any_value(np_) * any_value(nn_) > 0
              THEN sum(pos * (nn_ - fp + 0.5 * neg)) / (any_value(np_) * any_value(nn_)) END AS roc_auc,
         CASE WHEN any_value(np_) > 0 THEN sum(pos / np_ * (tp / (tp + fp))) END AS average_precision
  FROM sc GROUP BY 1
)"""

THRESH = """, tm AS (
  SELECT model_version, 0.3 AS threshold,
         count(*) FILTER (WHERE y = 1 AND p >= 0.3) AS tp, count(*) FILTER (WHERE y = 0 AND p >= 0.3) AS fp,
         count(*) FILTER (WHERE y = 1 AND p < 0.3) AS fn, count(*) FILTER (WHERE y = 0 AND p < 0.3) AS tn
  FROM ev GROUP BY 1
), tm2 AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN CAST(tp AS DOUBLE) / (tp + fp) ELSE 0.0 END AS precision,
            CASE WHEN tp + fn > 0 THEN CAST(tp AS DOUBLE) / (tp + fn) ELSE 0.0 END AS recall
  FROM tm
), tm3 AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
            CASE WHEN tp + fp + fn + tn > 0 THEN CAST(tp + tn AS DOUBLE) / (tp + fp + fn + tn) ELSE 0.0 END AS accuracy
  FROM tm2
)"""

ROC_AUC = EVAL + SCORES + AUC_AP + "\nSELECT model_version, positives, negatives, roc_auc FROM auc"
AVERAGE_PRECISION = EVAL + SCORES + AUC_AP + "\nSELECT model_version, average_precision FROM auc"
THRESHOLD_METRICS = EVAL + THRESH + "\nSELECT * FROM tm3"

ROC_CURVE = EVAL + SCORES + """
SELECT CAST(NULL AS DOUBLE) AS threshold, CASE WHEN count(*) FILTER (WHERE y = 0) > 0 THEN 0.0 END AS fpr,
       CASE WHEN count(*) FILTER (WHERE y = 1) > 0 THEN 0.0 END AS tpr FROM ev
UNION ALL
SELECT p, CASE WHEN nn_ > 0 THEN fp / nn_ END, CASE WHEN np_ > 0 THEN tp / np_ END FROM sc"""

PR_CURVE = EVAL + SCORES + """
SELECT p AS threshold, tp / (tp + fp) AS precision, CASE WHEN np_ > 0 THEN tp / np_ END AS recall FROM sc"""

CONFUSION = EVAL + """, spine AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(actual, predicted))
SELECT s.actual, s.predicted, count(ev.y) AS count
FROM spine s LEFT JOIN ev ON ev.y = s.actual AND (CASE WHEN ev.p >= 0.3 THEN 1 ELSE 0 END) = s.predicted
GROUP BY 1, 2"""

REVENUE_AT_RISK = EVAL + """
SELECT model_version, count(*) AS n,
       coalesce(sum(amount) FILTER (WHERE y = 1 AND p >= 0.3), 0.0) AS caught_value,
       coalesce(coalesce(sum(amount) FILTER (WHERE y = 1 AND p >= 0.3), 0.0) * 3 / nullif(count(*), 0) * 1000, 0.0)
         AS revenue_at_risk_per_1000
FROM ev GROUP BY 1"""

MODEL_COMPARISON = EVAL_ALL + SCORES + AUC_AP + THRESH + """
SELECT t.model_version, t.tp + t.fp + t.fn + t.tn AS n, a.roc_auc, a.average_precision, t.precision, t.recall, t.f1
FROM tm3 t JOIN auc a USING (model_version)"""

SCORE_DECILES = EVAL + """, r AS (
  SELECT *, CAST(ceil(10.0 * row_number() OVER (ORDER BY p DESC, payment_id) / count(*) OVER ()) AS INTEGER) AS decile,
         sum(y) OVER () AS allpos
  FROM ev
), g AS (
  SELECT decile, count(*) AS n, min(p) AS min_probability, max(p) AS max_probability,
         CAST(sum(y) AS BIGINT) AS positives, any_value(allpos) AS allpos
  FROM r GROUP BY 1
)
SELECT decile, n, min_probability, max_probability, positives, CAST(positives AS DOUBLE) / n AS failure_rate,
       sum(positives) OVER (ORDER BY decile) / nullif(allpos, 0) AS cumulative_recall
FROM g"""

BY_SEGMENT = EVAL + """, s AS (
  SELECT 'bank_country' AS segment_type, bank_country AS segment_value, y, p FROM ev
  UNION ALL
  SELECT 'amount_band', CASE WHEN amount < 50 THEN '<50' WHEN amount < 200 THEN '50-200'
                             WHEN amount < 500 THEN '200-500' ELSE '>500' END, y, p FROM ev
  UNION ALL
  SELECT 'mandate_band', CASE WHEN mandate_age_days BETWEEN 0 AND 30 THEN 'new'
         WHEN mandate_age_days BETWEEN 31 AND 90 THEN 'young' WHEN mandate_age_days BETWEEN 91 AND 365 THEN 'mature'
         WHEN mandate_age_days > 365 THEN 'established' END, y, p FROM ev
)
SELECT segment_type, segment_value, count(*) AS n, CAST(sum(y) AS BIGINT) AS positives,
       CAST(sum(y) AS DOUBLE) / count(*) AS failure_rate, avg(p) AS mean_probability,
       coalesce(CAST(count(*) FILTER (WHERE y = 1 AND p >= 0.3) AS DOUBLE) / nullif(count(*) FILTER (WHERE p >= 0.3), 0), 0.0) AS precision,
       coalesce(CAST(count(*) FILTER (WHERE y = 1 AND p >= 0.3) AS DOUBLE) / nullif(sum(y), 0), 0.0) AS recall
FROM s GROUP BY 1, 2"""
