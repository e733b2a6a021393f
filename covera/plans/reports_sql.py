"""DuckDB SQL for the reports."""

from covera.plans.marts_sql import LAPSE_LIFE_MART_SQL
from covera.plans.sql_common import CURRENT_POLICIES, sql_date


def _repeats(table, keys):
    k = ", ".join(keys)
    return (f"SELECT '{table}' AS table_name, count(*) AS n_rows, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS exact_repeats, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {k} FROM {table})) AS key_repeats "
            f"FROM {table}")


DUPLICATE_REPORT_SQL = " UNION ALL ".join([
    _repeats("payments", ["txn_id"]), _repeats("holders", ["client_id"]),
    _repeats("policies", ["policy_id", "version"]), _repeats("feedback", ["feedback_id"]),
    _repeats("covers", ["policy_id", "cover_code"]),
    _repeats("codes", ["domain", "code", "language", "company"])])

_AMOUNTS = f"""
WITH {CURRENT_POLICIES},
ledger AS (SELECT DISTINCT ON (txn_id) txn_id, trim(policy_id) AS policy_id,
                  CAST(amount AS DOUBLE) AS amount
           FROM payments
           WHERE amount IS NOT NULL AND {sql_date('effective')} IS NOT NULL
             AND coalesce(trim(policy_id), '') <> ''
             AND trim(account_code) = 'LP' AND account_type = 'S' AND txn_code = 'B522'),
r AS (SELECT c.product, l.amount FROM ledger l JOIN cur1 c USING (policy_id))
"""

AMOUNT_QUANTILES_SQL = _AMOUNTS + """,
md AS (SELECT product, amount AS mode FROM (SELECT product, amount, row_number() OVER
         (PARTITION BY product ORDER BY count(*) DESC, amount) AS rn FROM r GROUP BY 1, 2)
       WHERE rn = 1)
SELECT product, quantile_cont(amount, 0.01) AS p01, quantile_cont(amount, 0.25) AS p25,
       quantile_cont(amount, 0.5) AS p50, quantile_cont(amount, 0.75) AS p75,
       quantile_cont(amount, 0.99) AS p99, any_value(md.mode) AS mode
FROM r JOIN md USING (product) GROUP BY product
"""


def _skew(name, source, col):
    x = f"CAST({col} AS DOUBLE)"
    return f"""SELECT '{name}' AS column_name, count({x}) AS n,
  CASE WHEN count({x}) >= 3 AND stddev_pop({x}) > 0 THEN
    (avg(power({x} - m, 3)) / power(stddev_pop({x}), 3))
      * sqrt(count({x}) * (count({x}) - 1)) / (count({x}) - 2) END AS skew
FROM {source}, (SELECT avg({x}) AS m FROM {source})"""


SKEW_REPORT_SQL = " UNION ALL ".join([
    _skew("covers.sum_insured", "covers", "sum_insured"),
    _skew("covers.premium", "covers", "premium"),
    _skew("claims.amount", "(SELECT DISTINCT ON (claim_id) * FROM claims)", "amount"),
    _skew("payments.amount", "(SELECT DISTINCT ON (txn_id) * FROM payments WHERE trim(account_code) = 'LP'"
          " AND account_type = 'S' AND txn_code = 'B522')", "amount")])

_CORR_COLS = ["entry_age", "smoker", "q1", "q2", "q3", "q4", "lapsed"]
CORRELATION_MATRIX_SQL = f"WITH m AS ({LAPSE_LIFE_MART_SQL}) " + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
    f"CASE WHEN stddev_pop(CAST({a} AS DOUBLE)) FILTER (WHERE {b} IS NOT NULL) > 0 "
    f"AND stddev_pop(CAST({b} AS DOUBLE)) FILTER (WHERE {a} IS NOT NULL) > 0 "
    f"THEN corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) END AS r FROM m"
    for a in _CORR_COLS for b in _CORR_COLS)

AMOUNT_HISTOGRAM_SQL = """
WITH c AS (SELECT DISTINCT ON (claim_id) upper(trim(status)) AS status, ln(CAST(amount AS DOUBLE)) AS x
           FROM claims WHERE amount > 0),
rg AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 20 AS w FROM c),
b AS (SELECT c.status, CAST(least(20, CASE WHEN rg.w > 0 THEN floor((c.x - rg.lo) / rg.w) + 1
                                      ELSE 1 END) AS INTEGER) AS bin FROM c, rg),
grid AS (SELECT s.status, g.bin FROM (SELECT DISTINCT status FROM c) s,
         (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21)) g)
SELECT grid.status, grid.bin, rg.lo + (grid.bin - 1) * rg.w AS lo, rg.lo + grid.bin * rg.w AS hi,
       (SELECT count(*) FROM b WHERE b.status = grid.status AND b.bin = grid.bin) AS count
FROM grid, rg
"""

BMI_DENSITY_SQL = """
WITH l AS (SELECT upper(trim(smoking)) AS smoking, bmi FROM lives WHERE bmi IS NOT NULL AND bmi <> 0),
st AS (SELECT smoking, count(*) AS n, 1.06 * stddev_samp(bmi) * power(count(*), -0.2) AS h
       FROM l GROUP BY smoking),
g AS (SELECT 10.0 + 0.5 * range AS grid FROM range(0, 81))
SELECT st.smoking, g.grid,
       sum(exp(-0.5 * power((g.grid - l.bmi) / st.h, 2))) / (any_value(st.n) * any_value(st.h)
         * sqrt(2 * pi())) AS density
FROM st JOIN l ON l.smoking IS NOT DISTINCT FROM st.smoking, g
GROUP BY st.smoking, g.grid
"""

BOX_STATS_SQL = """
WITH c AS (SELECT trim(cover_code) AS cover_code, CAST(premium AS DOUBLE) AS v
           FROM covers WHERE premium IS NOT NULL),
q AS (SELECT cover_code, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM c GROUP BY 1)
SELECT q.cover_code, q.q1, q.median, q.q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM c JOIN q USING (cover_code) GROUP BY q.cover_code, q.q1, q.median, q.q3
"""

_DESC_NUM = """SELECT '{name}' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std,
  min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
  quantile_cont(x, 0.75) AS p75, max(x) AS max, NULL::BIGINT AS n_unique, NULL::VARCHAR AS top,
  NULL::BIGINT AS freq FROM (SELECT CAST({col} AS DOUBLE) AS x FROM {table})"""
_DESC_TXT = """SELECT '{name}' AS column_name, (SELECT count({col}) FROM {table}) AS count,
  NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE,
  (SELECT count(DISTINCT {col}) FROM {table}) AS n_unique, v AS top, n AS freq
  FROM (SELECT {col} AS v, count(*) AS n FROM {table} WHERE {col} IS NOT NULL GROUP BY 1
        ORDER BY n DESC, v LIMIT 1)"""
DESCRIBE_COLUMNS_SQL = " UNION ALL ".join([
    _DESC_NUM.format(name="covers.sum_insured", col="sum_insured", table="covers"),
    _DESC_NUM.format(name="covers.premium", col="premium", table="covers"),
    _DESC_NUM.format(name="lives.entry_age", col="entry_age", table="lives"),
    _DESC_NUM.format(name="lives.bmi", col="bmi", table="lives"),
    _DESC_TXT.format(name="covers.cover_code", col="cover_code", table="covers"),
    _DESC_TXT.format(name="lives.smoking", col="smoking", table="lives")])


def _missing(table, cols, extra=None):
    extra = extra or {}
    parts = []
    for c, is_text in cols:
        cond = f"{c} IS NULL" + (f" OR trim({c}) = ''" if is_text else "")
        if c in extra:
            cond += f" OR {extra[c]}"
        parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                     f"count(*) FILTER (WHERE {cond}) AS n_missing, "
                     f"count(*) FILTER (WHERE {cond}) / count(*) AS share FROM {table}")
    return " UNION ALL ".join(parts)


_LIVES = [("policy_id", 1), ("life_no", 1), ("client_id", 1), ("version", 0), ("entry_age", 0),
          ("occupation", 1), ("smoking", 1), ("bmi", 0)]
_COVERS = [("policy_id", 1), ("cover_code", 1), ("version", 0), ("valid", 0),
           ("sum_insured", 0), ("premium", 0)]
_HOLDERS = [("client_id", 1), ("valid", 0), ("client_type", 1), ("given_name", 1), ("surname", 1),
            ("sex", 1), ("marital", 1), ("occupation", 1), ("region", 1), ("birth", 0), ("death", 0)]
_FEEDBACK = [("feedback_id", 0), ("source", 1), ("client_app", 1), ("company", 1), ("location", 1),
             ("text", 1), ("date", 0), ("client_id", 1), ("category", 1)]
_AGENTS = [("agent_id", 1), ("client_id", 1), ("agent_type", 1), ("branch", 1), ("level", 1),
           ("commission_class", 1), ("pay_method", 1), ("pay_frequency", 1), ("appointed", 0),
           ("terminated", 0)]

MISSING_REPORT_SQL = " UNION ALL ".join([
    _missing("lives", _LIVES, {"bmi": "bmi = 0"}), _missing("covers", _COVERS),
    _missing("holders", _HOLDERS, {"birth": "birth IN (0, 99999999)"})])

DROP_SPARSE_COLUMNS_SQL = ("SELECT table_name, column_name, share FROM (" + " UNION ALL ".join([
    _missing("holders", _HOLDERS), _missing("feedback", _FEEDBACK), _missing("agents", _AGENTS)])
    + ") WHERE share > 0.1")
