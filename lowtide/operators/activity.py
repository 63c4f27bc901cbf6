"""Portfolio activity metrics estimated with HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 2^14 registers: 16 KB per sketch and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def estimate_active_accounts(transactions: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct account counts.

    Only one HyperLogLog sketch per task and month is shuffled. The cumulative union processes one
    row per calendar month, regardless of the number of transactions.
    """
    monthly_sketches = (
        transactions.where(F.col("transaction_date").isNotNull())
        .groupBy(F.trunc("transaction_date", "month").alias("month_start"))
        .agg(F.hll_sketch_agg("account_id", _HLL_LG_CONFIG_K).alias("sketch"))
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("month_start"))
    return monthly_sketches.select(
        "month_start",
        F.hll_sketch_estimate("sketch").alias("active_accounts"),
        F.hll_sketch_estimate(cumulative_sketch).alias("accounts_to_date"),
    )
