"""Distributed running maximum over an ordered key.

A running aggregate with ``ORDER BY`` and no ``PARTITION BY`` puts every row
in one task.  Here the work is split in three steps that each stay bounded:

1. collapse rows to one point per distinct order value (a map-side combined
   aggregate, so a value shared by a third of all rows costs one point);
2. cut the points into count-balanced buckets at approximate quantiles and
   take the running maximum inside each bucket (a window per bucket);
3. carry the maxima of all earlier buckets into each bucket (a window over
   one row per bucket, broadcast back: its size is the bucket count).
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative error of the quantile sketch that places bucket bounds.  Bounds
# only balance the buckets; results do not depend on them.
_QUANTILE_ACCURACY = 10_000


def _bucket_bounds(points: DataFrame, order_col: str, buckets: int) -> list[float]:
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    row = points.select(
        F.percentile_approx(F.col(order_col).cast("double"), probs, _QUANTILE_ACCURACY).alias("q")
    ).first()
    values = row["q"] if row is not None and row["q"] is not None else []
    return sorted(set(float(v) for v in values))


def exclusive_running_max(
    rows: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    buckets: int,
) -> DataFrame:
    """``order_col, out_col``: for each distinct order value ``a``, the largest
    ``value_col`` among rows whose order value is strictly below ``a`` (null if none).
    """
    points = rows.groupBy(order_col).agg(F.max(value_col).alias("_point_max"))
    bounds = _bucket_bounds(points, order_col, buckets)
    if bounds:
        splitter = Bucketizer(
            splits=[float("-inf"), *bounds, float("inf")],
            inputCol="_order_d",
            outputCol="_bucket_d",
        )
        points = splitter.transform(points.withColumn("_order_d", F.col(order_col).cast("double")))
        # Non-null by construction, so joins infer no filter that would make
        # the two uses of ``within`` differ and stop their exchange reuse.
        bucket = F.coalesce(F.col("_bucket_d").cast("int"), F.lit(0))
        points = points.withColumn("_bucket", bucket).drop("_order_d", "_bucket_d")
    else:
        points = points.withColumn("_bucket", F.lit(0))

    before_in_bucket = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    within = points.withColumn("_in_bucket", F.max("_point_max").over(before_in_bucket))
    if not bounds:
        return within.select(order_col, F.col("_in_bucket").alias(out_col))

    earlier_buckets = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # ``within`` is already hash-partitioned by bucket, so this grouping adds no
    # shuffle.  Reading ``_in_bucket`` (never above the bucket's maximum) keeps
    # the window in this branch, so both branches share one exchange.
    carry = (
        within.groupBy("_bucket")
        .agg(F.max(F.greatest("_point_max", "_in_bucket")).alias("_bucket_max"))
        .withColumn("_carry", F.max("_bucket_max").over(earlier_buckets))
        .select("_bucket", "_carry")
    )
    # One row per bucket: the broadcast is bounded by the bucket count.
    joined = within.join(F.broadcast(carry), "_bucket")
    return joined.select(order_col, F.greatest("_in_bucket", "_carry").alias(out_col))
