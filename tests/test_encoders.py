"""Encoders with more levels than fit into a plan, and recommendations in a sparse catalogue."""

from __future__ import annotations

from pyspark.sql import functions as F

from covera.operators import encode
from covera.operators.recommend import recommend


def test_codes_of_many_levels(spark):
    n = 120_000
    rows = spark.range(n).select("id", F.format_string("%06d", (F.col("id") * 7919) % n).alias("level"))
    rows = rows.unionByName(spark.createDataFrame([(-1, None), (-2, "000005")], "id long, level string"))
    coded = encode.with_codes(rows, {"level": "code"})
    assert coded.where("level IS NOT NULL AND code <> cast(level AS int)").count() == 0
    assert coded.count() == n + 2 and coded.where("level IS NULL AND code IS NULL").count() == 1
    bits = encode.binary_bits(rows, "level").where("id IN (-1, -2)").orderBy("id").collect()
    assert [r.bits for r in bits] == [[int(b) for b in f"{6:017b}"], [0] * 17]


def test_indicators_and_contrasts(spark):
    rows = spark.createDataFrame([(1, "b", "x"), (2, "a", None), (3, None, "y"), (4, "c", "x")], "id long, p string, q string")
    long = {(r.id, r.feature): r.value for r in encode.one_hot_long(rows, "id", ["p", "q"]).collect()}
    assert long == {(i, f): int((i, f) in {(1, "p_b"), (4, "p_c"), (3, "q_y")})
                    for i in range(1, 5) for f in ("p_b", "p_c", "q_y")}
    table = {r.p: r.contrasts for r in encode.backward_difference(rows, "p").collect()}
    assert table == dict(encode.backward_difference_table(None, ["a", "b", "c"]))
    assert encode.backward_difference(rows.where("p = 'a'"), "p").first().contrasts == []


def test_products_without_shared_clients_fill_up(spark):
    held = [("u", "a"), ("v", "b"), ("v", "c"), ("w", "d")]
    rows = recommend(spark.createDataFrame(held, "user string, item string"), "user", "item").collect()
    assert [(r["item"], r.score) for r in sorted(rows, key=lambda r: (r.user, r["rank"])) if r.user == "u"] == [
        ("b", 0.0), ("c", 0.0), ("d", 0.0)]
    assert {r.user: sum(x.user == r.user for x in rows) for r in rows} == {"u": 3, "v": 2, "w": 3}
