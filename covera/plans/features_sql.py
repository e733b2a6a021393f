"""DuckDB SQL for the feature preparation jobs."""

from covera.plans.marts_sql import AGENT_CHURN_MART_SQL, LAPSE_LIFE_MART_SQL


def _h(expr: str, seed: str = "'42'") -> str:
    """First 8 hex digits of md5(seed || ':' || expr) as an unsigned integer."""
    return f"('0x' || substr(md5({seed} || ':' || {expr}), 1, 8))::UBIGINT"


IMPUTE_LIFE_FEATURES_SQL = """
WITH l AS (SELECT trim(policy_id) AS policy_id, trim(life_no) AS life_no,
                  CAST(entry_age AS DOUBLE) AS entry_age, CASE WHEN bmi <> 0 THEN bmi END AS bmi,
                  upper(nullif(trim(smoking), '')) AS smoking FROM lives),
f AS (SELECT avg(entry_age) AS a, quantile_cont(bmi, 0.5) AS b,
             (SELECT smoking FROM l WHERE smoking IS NOT NULL GROUP BY 1
              ORDER BY count(*) DESC, smoking LIMIT 1) AS s FROM l)
SELECT policy_id, life_no, coalesce(entry_age, a) AS entry_age, coalesce(bmi, b) AS bmi,
       coalesce(smoking, s) AS smoking FROM l, f
"""

IMPUTE_GROUP_MEDIAN_SQL = """
WITH l AS (SELECT trim(policy_id) AS policy_id, trim(life_no) AS life_no,
                  trim(occupation) AS occupation, CASE WHEN bmi <> 0 THEN bmi END AS bmi FROM lives),
m AS (SELECT occupation, quantile_cont(bmi, 0.5) AS med FROM l GROUP BY 1)
SELECT l.policy_id, l.life_no, l.occupation, coalesce(l.bmi, m.med) AS bmi
FROM l LEFT JOIN m ON m.occupation IS NOT DISTINCT FROM l.occupation
"""

OUTLIERS_SIGMA_SQL = """
WITH c AS (SELECT DISTINCT ON (claim_id) claim_id, CAST(amount AS DOUBLE) AS amount
           FROM claims WHERE amount IS NOT NULL),
s AS (SELECT avg(amount) AS m, stddev_pop(amount) AS sd FROM c)
SELECT claim_id, amount, (amount - m) / sd AS z FROM c, s
WHERE amount < m - 3 * sd OR amount > m + 3 * sd
"""

OUTLIERS_IQR_SQL = """
WITH c AS (SELECT trim(policy_id) AS policy_id, trim(cover_code) AS cover_code,
                  CAST(premium AS DOUBLE) AS premium FROM covers WHERE premium IS NOT NULL),
q AS (SELECT cover_code, quantile_cont(premium, 0.25) AS q1, quantile_cont(premium, 0.75) AS q3
      FROM c GROUP BY 1)
SELECT c.policy_id, c.cover_code, c.premium, q1 - 1.5 * (q3 - q1) AS lower_fence,
       q3 + 1.5 * (q3 - q1) AS upper_fence
FROM c JOIN q USING (cover_code)
WHERE c.premium < q1 - 1.5 * (q3 - q1) OR c.premium > q3 + 1.5 * (q3 - q1)
"""

OUTLIERS_SPREAD_SQL = """
WITH c AS (SELECT trim(policy_id) AS policy_id, trim(cover_code) AS cover_code,
                  CAST(sum_insured AS DOUBLE) AS sum_insured, CAST(premium AS DOUBLE) AS premium
           FROM covers WHERE sum_insured IS NOT NULL AND premium IS NOT NULL),
q AS (SELECT quantile_cont(sum_insured, 0.05) AS s5, quantile_cont(sum_insured, 0.95) AS s95,
             quantile_cont(premium, 0.05) AS p5, quantile_cont(premium, 0.95) AS p95 FROM c)
SELECT policy_id, cover_code, sum_insured, premium FROM c, q
WHERE NOT (sum_insured < s5 - (s95 - s5) OR sum_insured > s95 + (s95 - s5)
           OR premium < p5 - (p95 - p5) OR premium > p95 + (p95 - p5))
"""

LABEL_ENCODE_SQL = f"""
WITH m AS ({LAPSE_LIFE_MART_SQL}),
lp AS (SELECT product AS v, CAST(row_number() OVER (ORDER BY product) - 1 AS INTEGER) AS c
       FROM (SELECT DISTINCT product FROM m WHERE product IS NOT NULL)),
ls AS (SELECT sex AS v, CAST(row_number() OVER (ORDER BY sex) - 1 AS INTEGER) AS c
       FROM (SELECT DISTINCT sex FROM m WHERE sex IS NOT NULL)),
lb AS (SELECT bmi_band AS v, CAST(row_number() OVER (ORDER BY bmi_band) - 1 AS INTEGER) AS c
       FROM (SELECT DISTINCT bmi_band FROM m WHERE bmi_band IS NOT NULL))
SELECT m.policy_id, lp.c AS product_code, ls.c AS sex_code, lb.c AS bmi_band_code
FROM m LEFT JOIN lp ON lp.v = m.product LEFT JOIN ls ON ls.v = m.sex LEFT JOIN lb ON lb.v = m.bmi_band
"""

ONE_HOT_ENCODE_SQL = f"""
WITH m AS ({LAPSE_LIFE_MART_SQL}),
lv AS (SELECT 'product' AS col, v FROM (SELECT DISTINCT product AS v FROM m WHERE product IS NOT NULL)
       WHERE v > (SELECT min(product) FROM m)
       UNION ALL
       SELECT 'bmi_band', v FROM (SELECT DISTINCT bmi_band AS v FROM m WHERE bmi_band IS NOT NULL)
       WHERE v > (SELECT min(bmi_band) FROM m))
SELECT m.policy_id, lv.col || '_' || lv.v AS feature,
       CAST(CASE WHEN (lv.col = 'product' AND m.product = lv.v)
                   OR (lv.col = 'bmi_band' AND m.bmi_band = lv.v) THEN 1 ELSE 0 END AS INTEGER) AS value
FROM m, lv
"""

BINARY_ENCODE_SQL = """
WITH l AS (SELECT trim(policy_id) AS policy_id, trim(life_no) AS life_no,
                  trim(occupation) AS occupation FROM lives),
lv AS (SELECT occupation AS v, row_number() OVER (ORDER BY occupation) AS o
       FROM (SELECT DISTINCT occupation FROM l WHERE occupation IS NOT NULL)),
k AS (SELECT count(*) AS k, CAST(floor(log2(count(*))) + 1 AS INTEGER) AS b FROM lv),
x AS (SELECT l.policy_id, l.life_no, coalesce(lv.o, 0) AS o FROM l LEFT JOIN lv ON lv.v = l.occupation)
SELECT policy_id, life_no,
       list_transform(range(k.b - 1, -1, -1), lambda i: CAST((o >> i) & 1 AS INTEGER)) AS bits
FROM x, k
"""

SCALE_FEATURES_SQL = """
WITH c AS (SELECT trim(policy_id) AS policy_id, trim(cover_code) AS cover_code,
                  CAST(sum_insured AS DOUBLE) AS si, CAST(premium AS DOUBLE) AS pr
           FROM covers WHERE sum_insured IS NOT NULL AND premium IS NOT NULL),
s AS (SELECT avg(si) AS msi, stddev_pop(si) AS ssi, min(si) AS lsi, max(si) AS hsi,
             max(abs(si)) AS asi, quantile_cont(si, 0.5) AS dsi,
             quantile_cont(si, 0.75) - quantile_cont(si, 0.25) AS isi,
             avg(pr) AS mpr, stddev_pop(pr) AS spr, min(pr) AS lpr, max(pr) AS hpr,
             max(abs(pr)) AS apr, quantile_cont(pr, 0.5) AS dpr,
             quantile_cont(pr, 0.75) - quantile_cont(pr, 0.25) AS ipr FROM c)
SELECT policy_id, cover_code,
       CASE WHEN ssi > 0 THEN (si - msi) / ssi ELSE 0 END AS z_si,
       CASE WHEN spr > 0 THEN (pr - mpr) / spr ELSE 0 END AS z_pr,
       CASE WHEN hsi > lsi THEN (si - lsi) / (hsi - lsi) ELSE 0 END AS mm_si,
       CASE WHEN hpr > lpr THEN (pr - lpr) / (hpr - lpr) ELSE 0 END AS mm_pr,
       CASE WHEN isi <> 0 THEN (si - dsi) / isi ELSE 0 END AS rb_si,
       CASE WHEN ipr <> 0 THEN (pr - dpr) / ipr ELSE 0 END AS rb_pr,
       CASE WHEN asi > 0 THEN si / asi ELSE 0 END AS ma_si,
       CASE WHEN apr > 0 THEN pr / apr ELSE 0 END AS ma_pr,
       CASE WHEN si * si + pr * pr > 0 THEN si / sqrt(si * si + pr * pr) ELSE 0 END AS l2_si,
       CASE WHEN si * si + pr * pr > 0 THEN pr / sqrt(si * si + pr * pr) ELSE 0 END AS l2_pr
FROM c, s
"""

SHIFTED_LOG_SQL = """
WITH c AS (SELECT DISTINCT ON (claim_id) claim_id, CAST(amount AS DOUBLE) AS amount
           FROM claims WHERE amount IS NOT NULL),
m AS (SELECT abs(min(amount)) AS m FROM c)
SELECT claim_id, ln(1 + amount + m) AS y, exp(ln(1 + amount + m)) - 1 - m AS back FROM c, m
"""

HOLDOUT_SPLIT_SQL = f"""
WITH m AS ({LAPSE_LIFE_MART_SQL}),
h AS (SELECT policy_id, lapsed, {_h('policy_id')} AS h FROM m),
r AS (SELECT *, row_number() OVER (PARTITION BY lapsed ORDER BY h, policy_id) - 1 AS rk,
             count(*) OVER (PARTITION BY lapsed) AS nc FROM h)
SELECT policy_id, h / 4294967296.0 < 0.3 AS plain_test, rk < round(0.3 * nc) AS strat_test FROM r
"""

KFOLD_ASSIGN_SQL = f"""
WITH m AS ({LAPSE_LIFE_MART_SQL}),
x AS (SELECT policy_id, lapsed, CAST(r.range AS INTEGER) AS repeat,
             {_h('policy_id', "CAST(r.range AS VARCHAR)")} AS h FROM m, range(0, 3) r)
SELECT policy_id, repeat, CAST(h % 10 AS INTEGER) AS fold,
       CAST((row_number() OVER (PARTITION BY repeat, lapsed ORDER BY h, policy_id) - 1) % 10
            AS INTEGER) AS strat_fold
FROM x
"""

REBALANCE_SAMPLES_SQL = f"""
WITH m AS ({LAPSE_LIFE_MART_SQL}),
sz AS (SELECT lapsed, count(*) AS n FROM m GROUP BY 1),
mi AS (SELECT lapsed AS minority, n AS nm FROM sz ORDER BY n, lapsed DESC LIMIT 1),
ma AS (SELECT coalesce(max(n), (SELECT nm FROM mi)) AS n_major FROM sz WHERE lapsed <> (SELECT minority FROM mi)),
r AS (SELECT policy_id, lapsed, row_number() OVER (PARTITION BY lapsed
        ORDER BY md5('42:' || policy_id)) - 1 AS rk FROM m)
SELECT 'oversample' AS method, policy_id,
       CAST(CASE WHEN lapsed = minority THEN n_major // nm + CASE WHEN rk < n_major % nm THEN 1 ELSE 0 END
                 ELSE 1 END AS INTEGER) AS copies
FROM r, mi, ma
UNION ALL
SELECT 'undersample', policy_id,
       CAST(CASE WHEN lapsed = minority THEN 1 WHEN rk < nm THEN 1 ELSE 0 END AS INTEGER)
FROM r, mi, ma
"""

CLASS_WEIGHTS_SQL = f"""
WITH m AS ({LAPSE_LIFE_MART_SQL}), s AS (SELECT lapsed, count(*) AS n FROM m GROUP BY 1)
SELECT lapsed, n, (SELECT sum(n) FROM s) / ((SELECT count(*) FROM s) * n) AS weight FROM s
"""

SELECT_CHI2_SQL = f"""
WITH m AS ({LAPSE_LIFE_MART_SQL}),
lv AS (SELECT DISTINCT 'product_' || product AS feature, 'product' AS col, product AS v FROM m
       WHERE product IS NOT NULL
       UNION ALL SELECT DISTINCT 'bmi_band_' || bmi_band, 'bmi_band', bmi_band FROM m
       WHERE bmi_band IS NOT NULL),
f AS (SELECT m.policy_id, m.lapsed, lv.feature,
             CASE WHEN (lv.col = 'product' AND m.product = lv.v)
                    OR (lv.col = 'bmi_band' AND m.bmi_band = lv.v) THEN 1 ELSE 0 END AS value
      FROM m, lv
      UNION ALL SELECT policy_id, lapsed, 'q1', q1 FROM m UNION ALL SELECT policy_id, lapsed, 'q2', q2 FROM m
      UNION ALL SELECT policy_id, lapsed, 'q3', q3 FROM m UNION ALL SELECT policy_id, lapsed, 'q4', q4 FROM m),
cls AS (SELECT lapsed, count(*) AS nc, (SELECT count(*) FROM m) AS n FROM m GROUP BY 1),
t AS (SELECT feature, sum(value) AS tot FROM f GROUP BY 1),
o AS (SELECT feature, lapsed, sum(value) AS obs FROM f GROUP BY 1, 2),
e AS (SELECT t.feature, cls.lapsed, t.tot * cls.nc / cls.n AS exp,
             coalesce(o.obs, 0) AS obs FROM t CROSS JOIN cls
      LEFT JOIN o ON o.feature = t.feature AND o.lapsed = cls.lapsed),
c AS (SELECT feature, sum(CASE WHEN exp > 0 THEN (obs - exp) * (obs - exp) / exp END) AS chi2
      FROM e GROUP BY 1),
r AS (SELECT feature, chi2, CAST(row_number() OVER (ORDER BY chi2 DESC NULLS LAST, feature) AS INTEGER)
             AS rank FROM c)
SELECT * FROM r WHERE rank <= 5
"""

SELECT_ANOVA_SQL = f"""
WITH m AS ({LAPSE_LIFE_MART_SQL}),
f AS (SELECT 'entry_age' AS feature, lapsed, CAST(entry_age AS DOUBLE) AS x FROM m
      UNION ALL SELECT 'smoker', lapsed, smoker FROM m UNION ALL SELECT 'q1', lapsed, q1 FROM m
      UNION ALL SELECT 'q2', lapsed, q2 FROM m UNION ALL SELECT 'q3', lapsed, q3 FROM m
      UNION ALL SELECT 'q4', lapsed, q4 FROM m),
g AS (SELECT feature, lapsed, count(*) AS n, avg(x) AS mu, sum(x * x) - count(*) * avg(x) * avg(x) AS ssw
      FROM f WHERE x IS NOT NULL GROUP BY 1, 2),
t AS (SELECT feature, count(*) AS nt, avg(x) AS mt FROM f WHERE x IS NOT NULL GROUP BY 1),
a AS (SELECT g.feature, sum(g.n * (g.mu - t.mt) * (g.mu - t.mt)) AS ssb, sum(ssw) AS ssw,
             count(*) AS k, any_value(t.nt) AS nt FROM g JOIN t USING (feature) GROUP BY 1),
s AS (SELECT feature, CASE WHEN k > 1 AND nt > k AND ssw > 0
                           THEN (ssb / (k - 1)) / (ssw / (nt - k)) END AS f FROM a)
SELECT feature, f, CAST(row_number() OVER (ORDER BY f DESC NULLS LAST, feature) AS INTEGER) AS rank
FROM s
"""

_NUM = ["n_policies", "in_force", "policies_with_claims", "premium_collected", "commission", "age"]
_CAT = ["agent_type", "level", "commission_class", "pay_method"]

PREPROCESS_FEATURES_SQL = f"""
WITH m AS ({AGENT_CHURN_MART_SQL}),
med AS (SELECT {', '.join(f'quantile_cont(CAST({c} AS DOUBLE), 0.5) AS {c}_med' for c in _NUM)} FROM m),
fil AS (SELECT agent_id, {', '.join(f"coalesce(CAST({c} AS DOUBLE), {c}_med) AS {c}" for c in _NUM)},
               {', '.join(f"coalesce({c}, 'missing') AS {c}" for c in _CAT)} FROM m, med),
st AS (SELECT {', '.join(f'avg({c}) AS {c}_mu, stddev_pop({c}) AS {c}_sd' for c in _NUM)} FROM fil)
{' UNION ALL '.join(
    f"SELECT agent_id, '{c}' AS feature, CASE WHEN {c}_sd > 0 THEN ({c} - {c}_mu) / {c}_sd ELSE 0 END"
    f" AS value FROM fil, st" for c in _NUM)}
UNION ALL
{' UNION ALL '.join(
    f"SELECT fil.agent_id, '{c}_' || lv.v AS feature, CASE WHEN fil.{c} = lv.v THEN 1.0 ELSE 0.0 END "
    f"FROM fil, (SELECT DISTINCT {c} AS v FROM fil) lv" for c in _CAT)}
"""

DROP_CONSTANT_FEATURES_SQL = f"""
WITH p AS ({PREPROCESS_FEATURES_SQL})
SELECT feature FROM p GROUP BY feature HAVING min(value) IS NULL OR min(value) = max(value)
"""
