"""Cross-sell: the three best products each client does not hold yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covera.operators.recommend import recommend
from covera.plans.ingest import current_policies
from covera.plans.sql_common import CURRENT_POLICIES
from covera.sources.tables import read_table

# DuckDB SQL: item cosine over unit-scaled holdings, computed per client.
CROSS_SELL_SQL = f"""
WITH {CURRENT_POLICIES},
h AS (SELECT DISTINCT client_id, product FROM cur),
n AS (SELECT client_id, count(*) AS k FROM h GROUP BY client_id),
x AS (SELECT h.client_id, h.product, 1 / sqrt(n.k) AS x FROM h JOIN n USING (client_id)),
dot AS (SELECT a.product AS i, b.product AS j, sum(a.x * b.x) AS d
        FROM x a JOIN x b USING (client_id) GROUP BY 1, 2),
nr AS (SELECT i, sqrt(d) AS nrm FROM dot WHERE i = j),
s AS (SELECT dot.i, dot.j, d / (ni.nrm * nj.nrm) AS s
      FROM dot JOIN nr ni ON ni.i = dot.i JOIN nr nj ON nj.i = dot.j),
tot AS (SELECT i, sum(s) AS t FROM s GROUP BY i),
sc AS (SELECT h.client_id, s.i, sum(s.s) AS num FROM h JOIN s ON s.j = h.product GROUP BY 1, 2),
f AS (SELECT n.client_id, tot.i AS product, round(coalesce(num, 0) / t, 6) AS score
      FROM n CROSS JOIN tot LEFT JOIN sc ON sc.client_id = n.client_id AND sc.i = tot.i
      WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.client_id = n.client_id AND h.product = tot.i)),
r AS (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY score DESC, product) AS rank
      FROM f WHERE score IS NOT NULL)
SELECT client_id, product, score, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 3
"""


def cross_sell(current: DataFrame, k: int = 3) -> DataFrame:
    """Recommendations from the products held on current policies."""
    holdings = current.select("client_id", "product").distinct()
    out = recommend(holdings, "client_id", "product", k)
    return out.select("client_id", F.col("item").alias("product"), "score", "rank")


def cross_sell_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cross_sell(current_policies(read_table(spark, base_dir, "policies")))
