"""Brute-force DuckDB SQL for the neighbour jobs."""

_MAIN = """
ml AS (SELECT * FROM (SELECT trim(policy_id) AS policy_id, CAST(entry_age AS DOUBLE) AS age, bmi,
         smoking, row_number() OVER (PARTITION BY trim(policy_id) ORDER BY version, trim(client_id)) AS rn
       FROM lives WHERE trim(life_no) = '01') WHERE rn = 1),
pts0 AS (SELECT policy_id, age, bmi, smoking FROM ml WHERE age IS NOT NULL AND bmi IS NOT NULL AND bmi <> 0),
st AS (SELECT avg(age) AS ma, stddev_pop(age) AS sa, avg(bmi) AS mb, stddev_pop(bmi) AS sb FROM pts0),
pts AS (SELECT policy_id, CASE WHEN sa > 0 THEN (age - ma) / sa ELSE 0 END AS age,
               CASE WHEN sb > 0 THEN (bmi - mb) / sb ELSE 0 END AS bmi, smoking FROM pts0, st)
"""

KNN_JOIN_SQL = f"""
WITH {_MAIN},
pairs AS (SELECT a.policy_id, b.policy_id AS neighbour_id, abs(a.age - b.age) AS da, abs(a.bmi - b.bmi) AS db
          FROM pts a, pts b WHERE a.policy_id <> b.policy_id),
d AS (SELECT 'euclidean' AS metric, policy_id, neighbour_id, round(sqrt(da * da + db * db), 9) AS distance FROM pairs
      UNION ALL SELECT 'manhattan', policy_id, neighbour_id, round(da + db, 9) FROM pairs
      UNION ALL SELECT 'chebyshev', policy_id, neighbour_id, round(greatest(da, db), 9) FROM pairs
      UNION ALL SELECT 'minkowski', policy_id, neighbour_id, round(power(power(da, 3) + power(db, 3), 1.0 / 3), 9) FROM pairs),
r AS (SELECT *, row_number() OVER (PARTITION BY metric, policy_id ORDER BY distance, neighbour_id) AS rank FROM d)
SELECT metric, policy_id, CAST(rank AS INTEGER) AS rank, neighbour_id, distance FROM r WHERE rank <= 5
"""

_EUCLID = f"""
WITH {_MAIN},
d AS (SELECT a.policy_id, b.policy_id AS neighbour_id,
             round(sqrt((a.age - b.age) * (a.age - b.age) + (a.bmi - b.bmi) * (a.bmi - b.bmi)), 9) AS distance
      FROM pts a, pts b WHERE a.policy_id <> b.policy_id),
nn AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY distance, neighbour_id) AS rank
       FROM d) WHERE rank <= 5)
"""

KNN_CLASSIFY_SQL = _EUCLID + """,
lab AS (SELECT policy_id AS neighbour_id, upper(trim(smoking)) AS lab FROM pts),
v AS (SELECT nn.policy_id, lab.lab, count(*) AS votes FROM nn JOIN lab USING (neighbour_id)
      WHERE lab.lab IN ('Y', 'N') GROUP BY 1, 2),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY votes DESC, lab) AS rn FROM v)
      WHERE rn = 1)
SELECT p.policy_id, b.lab AS predicted, CAST(coalesce(b.votes, 0) AS INTEGER) AS votes
FROM (SELECT DISTINCT policy_id FROM nn) p LEFT JOIN b USING (policy_id)
"""

KNN_REGRESS_SQL = _EUCLID + """,
cv AS (SELECT trim(policy_id) AS neighbour_id, CAST(sum(sum_insured) AS DOUBLE) AS y
       FROM (SELECT DISTINCT * FROM covers WHERE valid = 1) GROUP BY 1)
SELECT nn.policy_id, avg(cv.y) AS predicted FROM nn LEFT JOIN cv USING (neighbour_id) GROUP BY 1
"""

IMPUTE_KNN_SQL = """
WITH ml AS (SELECT * FROM (SELECT trim(policy_id) AS policy_id, CAST(entry_age AS DOUBLE) AS age,
               CASE WHEN bmi <> 0 THEN bmi END AS bmi,
               row_number() OVER (PARTITION BY trim(policy_id) ORDER BY version, trim(client_id)) AS rn
             FROM lives WHERE trim(life_no) = '01') WHERE rn = 1),
cv AS (SELECT trim(policy_id) AS policy_id, log10(CAST(sum(sum_insured) AS DOUBLE)) AS x
       FROM (SELECT DISTINCT * FROM covers WHERE valid = 1) GROUP BY 1),
r AS (SELECT ml.policy_id, ml.age, cv.x, ml.bmi FROM ml LEFT JOIN cv USING (policy_id)),
pairs AS (
  SELECT q.policy_id, d.policy_id AS nid, d.bmi AS nb,
         (CASE WHEN q.age IS NOT NULL AND d.age IS NOT NULL THEN 1 ELSE 0 END
          + CASE WHEN q.x IS NOT NULL AND d.x IS NOT NULL THEN 1 ELSE 0 END) AS m,
         coalesce(CASE WHEN q.age IS NOT NULL AND d.age IS NOT NULL THEN (q.age - d.age) * (q.age - d.age) END, 0)
         + coalesce(CASE WHEN q.x IS NOT NULL AND d.x IS NOT NULL THEN (q.x - d.x) * (q.x - d.x) END, 0) AS ss
  FROM r q, r d WHERE q.bmi IS NULL AND d.bmi IS NOT NULL),
dd AS (SELECT policy_id, nid, nb, round(sqrt(2.0 / m * ss), 9) AS dist FROM pairs WHERE m > 0),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY dist, nid) AS rk FROM dd)
        WHERE rk <= 3),
f AS (SELECT policy_id, avg(nb) AS fill FROM top GROUP BY 1)
SELECT r.policy_id, coalesce(r.bmi, f.fill) AS bmi FROM r LEFT JOIN f USING (policy_id)
"""
