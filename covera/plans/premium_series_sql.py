"""DuckDB SQL for the monthly premium series views."""

from covera.plans.sql_common import CURRENT_POLICIES, sql_date

_SERIES = f"""
{CURRENT_POLICIES},
ledger AS (SELECT DISTINCT ON (txn_id) trim(policy_id) AS policy_id, {sql_date('effective')} AS eff,
                  CAST(amount AS DOUBLE) AS amount
           FROM payments WHERE amount IS NOT NULL AND {sql_date('effective')} IS NOT NULL
             AND coalesce(trim(policy_id), '') <> '' AND trim(account_code) = 'LP'
             AND account_type = 'S' AND txn_code = 'B522'),
prod AS (SELECT policy_id, min(product) AS product FROM cur GROUP BY 1),
sums AS (SELECT p.product, CAST(date_trunc('month', l.eff) AS DATE) AS month, sum(l.amount) AS value
         FROM ledger l JOIN prod p USING (policy_id) GROUP BY 1, 2),
span AS (SELECT product, min(month) AS lo, max(month) AS hi FROM sums GROUP BY 1),
grid AS (SELECT product, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM span),
series AS (SELECT g.product, g.month, coalesce(s.value, 0.0) AS value
           FROM grid g LEFT JOIN sums s USING (product, month)),
idx AS (SELECT *, row_number() OVER (PARTITION BY product ORDER BY month) - 1 AS i,
               count(*) OVER (PARTITION BY product) AS n FROM series)
"""

MONTHLY_PREMIUM_SERIES_SQL = f"""WITH {_SERIES}
SELECT product, month, value,
  CASE WHEN count(value) OVER r >= 12 THEN avg(value) OVER r END AS roll_mean,
  CASE WHEN count(value) OVER r >= 12 THEN stddev_samp(value) OVER r END AS roll_std,
  sum(value * power(2.0, i / 6.0)) OVER u / sum(power(2.0, i / 6.0)) OVER u AS ewm,
  value - lag(value) OVER o AS diff1,
  sum(value) OVER u AS cum
FROM idx
WINDOW o AS (PARTITION BY product ORDER BY month),
       r AS (PARTITION BY product ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW),
       u AS (PARTITION BY product ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

DECOMPOSE_SERIES_SQL = f"""WITH {_SERIES},
t AS (SELECT *, CASE WHEN i >= 6 AND i < n - 6 THEN
        (sum(value) OVER (PARTITION BY product ORDER BY month ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
         + 0.5 * (lag(value, 6) OVER (PARTITION BY product ORDER BY month)
                  + lead(value, 6) OVER (PARTITION BY product ORDER BY month))) / 12 END AS trend
      FROM idx),
sm AS (SELECT product, month(month) AS pos, avg(value - trend) AS m FROM t WHERE trend IS NOT NULL GROUP BY 1, 2),
sc AS (SELECT product, pos, m - avg(m) OVER (PARTITION BY product) AS seasonal FROM sm)
SELECT t.product, t.month, t.trend, sc.seasonal, t.value - t.trend - sc.seasonal AS residual
FROM t LEFT JOIN sc ON sc.product = t.product AND sc.pos = month(t.month)
"""

ACF_VALUES_SQL = f"""WITH {_SERIES},
d AS (SELECT product, i, n, value - avg(value) OVER (PARTITION BY product) AS d FROM idx),
den AS (SELECT product, sum(d * d) AS den FROM d GROUP BY 1),
lags AS (SELECT DISTINCT product, CAST(l.range AS INTEGER) AS lag FROM d, range(0, 21) l WHERE l.range <= n - 1),
num AS (SELECT lags.product, lags.lag, sum(a.d * b.d) AS num
        FROM lags JOIN d a ON a.product = lags.product
        JOIN d b ON b.product = a.product AND b.i = a.i - lags.lag GROUP BY 1, 2)
SELECT lags.product, lags.lag, CASE WHEN den > 0 THEN coalesce(num, 0) / den END AS acf
FROM lags JOIN den USING (product) LEFT JOIN num USING (product, lag)
"""
