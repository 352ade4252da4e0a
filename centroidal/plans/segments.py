"""Customer segments: a k-means fit over measures brought to one scale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.plans.model import fit
from centroidal.sources.tables import read_table


def scaling(rows: DataFrame, columns: list[str]) -> list[Column]:
    """Each column minus its mean, divided by its population standard deviation; 0 if it does not vary."""
    measures = [f(c).alias(f"{name}_{c}") for c in columns for name, f in (("mean", F.avg), ("sd", F.stddev_pop), ("lo", F.min), ("hi", F.max))]
    found = rows.agg(*measures).first()
    scaled = []
    for c in columns:
        constant = found[f"lo_{c}"] == found[f"hi_{c}"] or not found[f"sd_{c}"]
        scaled.append(F.lit(0.0) if constant else (F.col(c) - F.lit(found[f"mean_{c}"])) / F.lit(found[f"sd_{c}"]))
    return scaled


def customer_segments(orders: DataFrame, k: int = 5) -> DataFrame:
    """Customers in ``k`` segments by how recently, how often and for how much they order.

    Orders without customer, date or finite price are left out.  ``recency_days``
    counts from a customer's latest order to the latest of anyone.  The three
    measures are scaled, so the unit of prices changes no segment, and clustered by
    the converging fit, starting from the ``k`` customers with the lowest keys.
    """
    price = F.col("o_totalprice").cast("double")
    usable = orders.filter(
        F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull() & (F.abs(price) < F.lit(float("inf")))
    ).select("o_custkey", F.col("o_orderdate").cast("timestamp").alias("at"), price.alias("price"))
    latest = usable.agg(F.max("at")).first()[0]
    customers = usable.groupBy("o_custkey").agg(
        ((F.unix_micros(F.lit(latest)) - F.unix_micros(F.max("at"))) / 86_400e6).alias("recency_days"),
        F.count("*").alias("num_orders"), F.sum("price").alias("spend"),
    )
    points = customers.withColumn("point", F.array(*scaling(customers, ["recency_days", "num_orders", "spend"])))
    model = fit(points, k, order_by=["o_custkey"], variant="converge")
    return model.transform(points, "segment").select(F.col("o_custkey").cast("long"), "recency_days", "num_orders", "spend", "segment")


def customer_segments_query(spark: SparkSession, root: str) -> DataFrame:
    """Segments of all customers with a usable order."""
    return customer_segments(read_table(spark, root, "orders"))
