"""Customer reports: who buys again in later years, and what else customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def customer_retention(orders: DataFrame, dates: DataFrame) -> DataFrame:
    """Per year of first purchase and later year, the customers who buy in that year.

    Returns cohort_year, years_after (0 for the first year), customers and retention, their
    share of the cohort. Orders without a sale time, or whose year is not four digits, are
    left out; repeated orders and sale times change nothing.
    """
    years = (dates.where(F.col("year").rlike(r"\A[0-9]{4}\z"))
                  .select(F.lower("date_uuid").alias("sale"), F.col("year").cast("int")).distinct())
    # One row per customer: a set of years stays small however much the customer buys.
    customers = (orders.select("user_uuid", F.lower("date_uuid").alias("sale")).join(years, "sale")
                       .groupBy("user_uuid").agg(F.collect_set("year").alias("years")))
    bought = customers.select(F.array_min("years").alias("cohort_year"), F.explode("years").alias("year"))
    grid = bought.groupBy("cohort_year", (F.col("year") - F.col("cohort_year")).alias("years_after")).agg(
        F.count(F.lit(1)).alias("customers"))
    cohort = F.max(F.when(F.col("years_after") == 0, F.col("customers"))).over(
        Window.partitionBy("cohort_year"))
    return grid.withColumn("retention", F.col("customers") / cohort)


def customers_also_bought(orders: DataFrame, k: int = 5) -> DataFrame:
    """For each product, the k others that most of its customers also bought.

    Returns product_code, position from 1, also_bought and customers (those who bought both);
    ties go to the smaller code. Each pair is counted once, from its smaller code, and partial
    aggregation keeps the shuffle within one row per task and pair of products.
    """
    baskets = orders.select("user_uuid", F.col("product_code").alias("a")).distinct()
    pairs = (baskets.join(baskets.withColumnRenamed("a", "b"), "user_uuid").where("a < b")
                    .groupBy("a", "b").agg(F.count(F.lit(1)).alias("customers")))

    def seen_from(product: str, other: str):
        return F.struct(F.col(product).alias("product_code"), F.col(other).alias("also_bought"),
                        "customers")

    best = Window.partitionBy("product_code").orderBy(F.desc("customers"), "also_bought")
    return (pairs.select(F.inline(F.array(seen_from("a", "b"), seen_from("b", "a"))))
                 .withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
                 .select("product_code", "position", "also_bought", "customers"))
