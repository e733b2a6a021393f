"""Buying behaviour per customer and coupon, for predicting which coupons are redeemed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def coupon_features(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per customer and coupon with purchases of its items, beside the customer's behaviour overall.

    ``purchases`` has customer_id, item_id, coupon_id (null if no coupon covers
    the item), day, quantity, discounted (boolean) and disc_percent;
    ``customers`` has customer_id and segment.  Purchases are dealt by customer
    and day, which serves both the size of a day's basket and the daily sums.
    """
    basket = F.count("*").over(Window.partitionBy("customer_id", "day"))
    daily = (purchases.withColumn("basket", basket).where("coupon_id IS NOT NULL AND day IS NOT NULL")
             .groupBy("customer_id", "day", "coupon_id")
             .agg(F.count("*").alias("n"), F.sum("basket").alias("baskets"), F.count_if("discounted").alias("discounted"),
                  F.sum("quantity").alias("quantity")))
    per_coupon = daily.groupBy("customer_id", "coupon_id").agg(
        F.count("*").alias("within_date"), F.sum("discounted").alias("discount_bin"), F.sum("quantity").alias("quantity"),
        (F.sum("baskets") / F.sum("n")).alias("item_bought"))
    overall = purchases.groupBy("customer_id").agg(
        F.count_distinct("item_id").alias("F_item_id_nunique"), F.count_distinct("coupon_id").alias("F_coupon_id_nunique"),
        F.count_distinct(F.weekofyear("day")).alias("F_date_w_nunique"),
        F.avg("disc_percent").alias("F_disc_percent_mean"), F.stddev_samp("disc_percent").alias("F_disc_percent_std"))
    return (per_coupon.join(overall, "customer_id").join(customers, "customer_id", "left")
            .select(*per_coupon.columns, "F_item_id_nunique", "F_coupon_id_nunique", "F_date_w_nunique",
                    "F_disc_percent_mean", "F_disc_percent_std", "segment"))
