"""DuckDB SQL that states the results of the performance jobs over the raw tables."""

from covera.plans.marts_sql import LAPSE_LIFE_MART_SQL
from covera.plans.premium_series_sql import MONTHLY_PREMIUM_SERIES_SQL
from covera.plans.sql_common import CURRENT_POLICIES, sql_date

LEDGER = f"""
led AS (SELECT DISTINCT ON (txn_id) txn_id, trim(policy_id) AS policy_id, {sql_date('effective')} AS effective,
               amount, posted,
               trim(account_code) = 'LP' AND account_type = 'S' AND txn_code = 'B522' AS is_premium
        FROM payments WHERE amount IS NOT NULL AND {sql_date('effective')} IS NOT NULL
             AND coalesce(trim(policy_id), '') <> '')
"""

AGENT_ATTRITION_PANEL_SQL = f"""
WITH {CURRENT_POLICIES},
a AS (SELECT DISTINCT trim(agent_id) AS agent_id, {sql_date('appointed')} AS s, {sql_date('terminated')} AS e FROM agents),
m AS (SELECT unnest(generate_series(DATE '2015-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month),
c AS (SELECT trim(agent_id) AS agent_id, date_trunc('month', {sql_date('effective')})::DATE AS month, sum(amount) AS v
      FROM commissions GROUP BY ALL),
p AS (SELECT a.*, m.month FROM a JOIN m ON a.s <= last_day(m.month) AND (a.e IS NULL OR a.e > last_day(m.month)))
SELECT p.agent_id, p.month, CAST(date_diff('month', date_trunc('month', s), p.month) AS INTEGER),
       (SELECT count(DISTINCT policy_id) FROM cur WHERE cur.agent_id = p.agent_id
          AND date_trunc('month', cur.start_date) = p.month),
       coalesce((SELECT sum(v) FROM c WHERE c.agent_id = p.agent_id AND c.month = p.month), 0),
       coalesce((SELECT sum(v) FROM c WHERE c.agent_id = p.agent_id
          AND c.month BETWEEN p.month - INTERVAL 2 MONTH AND p.month), 0),
       CASE WHEN e < p.month + INTERVAL 7 MONTH THEN 1 WHEN p.month <= DATE '2024-06-01' THEN 0 END
FROM p
"""

PERSISTENCY_REPORT_SQL = f"""
WITH {CURRENT_POLICIES},
pr AS (SELECT trim(policy_id) AS policy_id, sum(premium) AS v FROM (SELECT DISTINCT * FROM covers WHERE valid = 1)
       GROUP BY 1),
x AS (SELECT product, year(start_date) AS y, k, coalesce(v, 0) AS v,
             NOT coalesce(status IN ('LA', 'CF') AND (status_date IS NULL OR status_date <= start_date + to_months(k)),
                          false) AS kept
      FROM cur1 LEFT JOIN pr USING (policy_id), (SELECT unnest([13, 25, 37, 49, 61]) AS k)
      WHERE start_date + to_months(k) <= DATE '2025-01-01')
SELECT product, y, k, count(*), count(*) FILTER (kept), count(*) FILTER (kept) / count(*),
       CAST(coalesce(sum(v) FILTER (kept), 0) AS DOUBLE) / nullif(CAST(sum(v) AS DOUBLE), 0)
FROM x GROUP BY product, y, k
"""

LOSS_RATIO_REPORT_SQL = f"""
WITH {CURRENT_POLICIES}, {LEDGER},
f AS (SELECT policy_id, year(effective) AS y, amount AS p, 0 AS n, 0 AS c FROM led WHERE is_premium
      UNION ALL
      SELECT trim(policy_id), year({sql_date('effective')}), 0, 1, coalesce(amount, 0)
      FROM (SELECT DISTINCT ON (claim_id) * FROM claims)
      WHERE upper(trim(status)) = 'AL' AND {sql_date('effective')} IS NOT NULL),
g AS (SELECT coalesce(product, 'UNKNOWN') AS product, y, p, n, c FROM f LEFT JOIN cur1 USING (policy_id)),
u AS (SELECT * FROM g UNION ALL SELECT product, 0, p, n, c FROM g UNION ALL SELECT 'ALL', y, p, n, c FROM g
      UNION ALL SELECT 'ALL', 0, p, n, c FROM g)
SELECT product, y, sum(p), CAST(sum(n) AS BIGINT), sum(c),
       CASE WHEN sum(p) > 0 THEN CAST(sum(c) AS DOUBLE) / CAST(sum(p) AS DOUBLE) END
FROM u GROUP BY product, y
"""

POSTING_DELAY_REPORT_SQL = f"""
WITH {LEDGER},
d AS (SELECT CAST(posted AT TIME ZONE 'UTC' AS DATE) AS day,
             (epoch_us(posted) - epoch_us(CAST(effective AS TIMESTAMP))) / 86400000000 AS delay
      FROM led WHERE posted IS NOT NULL),
n AS (SELECT isoyear(day) AS y, week(day) AS w, day, count(*) AS c FROM d GROUP BY ALL),
top AS (SELECT DISTINCT ON (y, w) y, w, day(day) AS busiest FROM n ORDER BY y, w, c DESC, day)
SELECT isoyear(day), week(day), count(*), avg(delay), quantile_cont(delay, 0.5), max(delay), avg(delay) / 7,
       avg(delay) / 30.436875, count(*) FILTER (delay > 30), any_value(busiest)
FROM d JOIN top ON y = isoyear(day) AND w = week(day) GROUP BY 1, 2
"""

DETREND_SERIES_SQL = f"""
WITH s AS ({MONTHLY_PREMIUM_SERIES_SQL}),
l AS (SELECT product, month, CASE WHEN value > 0 THEN ln(value) END AS x FROM s)
SELECT a.product, a.month, a.x,
       CASE WHEN count(b.x) FILTER (b.month > a.month - INTERVAL 12 MONTH) = 12
            THEN a.x - avg(b.x) FILTER (b.month > a.month - INTERVAL 12 MONTH) END,
       a.x - sum(b.x * pow(0.5, date_diff('month', b.month, a.month) / 12))
             / sum(pow(0.5, date_diff('month', b.month, a.month) / 12)) FILTER (b.x IS NOT NULL),
       a.x - max(b.x) FILTER (b.month = a.month - INTERVAL 1 MONTH)
FROM l a JOIN l b ON a.product = b.product AND b.month <= a.month GROUP BY a.product, a.month, a.x
"""

_DRIFT_FEATURES = ["product", "frequency", "entry_age // 10", "smoker", "bmi_band", "sex", "marital", "life_stage",
                   "q1", "q2", "q3", "q4"]
_LEVELS = " UNION ALL ".join(f"SELECT '{c.split()[0]}' AS f, CAST({c} AS VARCHAR) AS v, recent FROM m"
                             for c in _DRIFT_FEATURES)
LAPSE_FEATURE_DRIFT_SQL = f"""
WITH {CURRENT_POLICIES},
m AS (SELECT l.*, start_date >= DATE '2023-01-01' AS recent FROM ({LAPSE_LIFE_MART_SQL}) l
      JOIN cur1 USING (policy_id) WHERE start_date IS NOT NULL),
s AS (SELECT f, v, greatest(0.0001, count(*) FILTER (NOT recent) / (SELECT count(*) FROM m WHERE NOT recent)) AS p,
             greatest(0.0001, count(*) FILTER (recent) / (SELECT count(*) FROM m WHERE recent)) AS q
      FROM ({_LEVELS}) GROUP BY f, v)
SELECT f, count(*), sum((q - p) * ln(q / p)), CAST(sum((q - p) * ln(q / p)) > 0.2 AS INTEGER) FROM s GROUP BY f
"""
