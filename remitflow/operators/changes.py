"""What a rebuilt transfer fact would add, remove and change in the published one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.functions.money import money_sum


def fact_changes(published: DataFrame, rebuilt: DataFrame, key: str = "transfer_id") -> DataFrame:
    """One row per kind of change and, for changed transfers, per column that differs.

    Both facts have the same columns and one row per ``key``. Values are compared exactly and two nulls are
    equal. A transfer that differs in several columns counts in each. Senders and amounts are those of the
    rebuilt fact, for removed transfers those of the published one. Equal facts give no rows.
    """
    columns = [c for c in rebuilt.columns if c != key]
    old = published.select(F.col(key), F.struct(*columns).alias("_old"))
    new = rebuilt.select(F.col(key), F.struct(*columns).alias("_new"))
    was, now = F.col("_old").isNotNull(), F.col("_new").isNotNull()
    differing = F.array_compact(F.array(*(
        F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in columns)))
    one = F.array(F.lit(None).cast("string"))
    found = old.join(new, key, "full").select(
        F.when(was & now, "changed").when(now, "added").otherwise("removed").alias("change"),
        F.explode(F.when(was & now, differing).otherwise(one)).alias("column_name"),
        *(F.when(now, F.col(f"_new.{c}")).otherwise(F.col(f"_old.{c}")).alias(c) for c in ("customer_id", "send_amount_gbp")))
    # one row per sender first, so that a kind of change with most transfers is spread over many tasks
    per_sender = found.groupBy("change", "column_name", "customer_id").agg(
        F.count(F.lit(1)).alias("n"), money_sum(F.col("send_amount_gbp")).alias("gbp"))
    return per_sender.groupBy("change", "column_name").agg(
        F.sum("n").alias("n_transfers"), F.count("customer_id").alias("n_senders"), money_sum(F.col("gbp")).alias("volume_gbp"))
