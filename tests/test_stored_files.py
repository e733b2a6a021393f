"""Readers of headerless extracts and column documents, dates from text, and coupon features.

All file contents are made up for the tests.
"""

from __future__ import annotations

import datetime

import pytest

from covera.functions.dates import date_to_int, int_to_date, parse_date
from covera.plans.purchases import coupon_features
from covera.sources import files


def test_headerless_text_comes_back(spark, tmp_path):
    texts = ['plain', ' blanks ', 'a,"b"\\c\\', 'two\nlines\r\nhere', 'é\\"', '"', None, '']
    rows = [(str(i), "skipped", t) for i, t in enumerate(texts)]
    path = str(tmp_path / "extract")
    files.write_headerless(spark.createDataFrame(rows + rows[:1], "a string, b string, c string"), path)
    back = files.read_headerless(spark, path, 3, {0: "number", 2: "text"}).collect()
    assert sorted((r.number, r.text or "") for r in back) == sorted((a, c or "") for a, _, c in rows + rows[:1])
    assert all(r.text != "" for r in back)


def test_column_documents_join_cells_by_row_number(spark, tmp_path):
    path = tmp_path / "documents.json"
    path.write_text('{"branch": "N", "data": {"a": {"0": "x", "2": " y "}, "n": {"10": 7, "2": 5}}}\n'
                    '{"branch": "N", "data": {"a": {"0": "z"}}}\n{"branch": "S", "data": {}}\n{"data": {"n": {"0": 1}}}\n')
    rows = files.read_column_documents(spark, str(path), {"branch": "string"}, {"a": "string", "n": "bigint"}).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [("N", "x", None), ("N", " y ", 5), ("N", None, 7), ("N", "z", None), (None, None, 1)], key=str)


def test_dates_from_text_and_back(spark):
    rows = [("29/02/00",), ("01/01/68",), ("31/12/69",), ("30/02/20",), ("x",), (None,)]
    found = [r[0] for r in spark.createDataFrame(rows, "d string").select(parse_date("d", "dd/MM/yy")).collect()]
    assert found == [datetime.date(2000, 2, 29), datetime.date(2068, 1, 1), datetime.date(1969, 12, 31), None, None, None]
    whole = spark.createDataFrame([(20240229,), (99999999,)], "n int")
    assert [r[0] for r in whole.select(date_to_int(int_to_date("n"))).collect()] == [20240229, None]


def test_coupon_features_of_one_customer(spark):
    monday, sunday = datetime.date(2024, 1, 1), datetime.date(2024, 1, 7)
    rows = [(1, 10, "A", monday, 2.0, True, 0.1), (1, 10, "A", monday, 3.0, False, 0.0), (1, 11, "B", monday, 1.0, False, None),
            (1, 12, None, sunday, 9.0, True, 0.5), (1, 13, "A", sunday, None, False, 0.0)]
    purchases = spark.createDataFrame(rows, "customer_id long, item_id long, coupon_id string, day date, quantity double, "
                                            "discounted boolean, disc_percent double")
    customers = spark.createDataFrame([], "customer_id long, segment string")
    a = coupon_features(purchases, customers).where("coupon_id = 'A'").first()
    assert (a.within_date, a.discount_bin, a.quantity, a.segment) == (2, 1, 5.0, None)
    assert a.item_bought == pytest.approx((3 + 3 + 2) / 3)
    assert (a.F_item_id_nunique, a.F_coupon_id_nunique, a.F_date_w_nunique) == (4, 2, 1)
    assert a.F_disc_percent_mean == pytest.approx(0.15)


def test_purchases_are_dealt_by_customer_and_day_once(spark):
    purchases = spark.createDataFrame([], "customer_id long, item_id long, coupon_id string, day date, quantity double, "
                                          "discounted boolean, disc_percent double")
    found = coupon_features(purchases, spark.createDataFrame([], "customer_id long, segment string"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 2  # baskets are counted in place, not joined
