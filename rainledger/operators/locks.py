"""Logged changes of stock and ledger set against the product locks held at that moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainledger.functions.ranking import running_total_before


def unlocked_changes(audit_log: DataFrame) -> DataFrame:
    """Changes whose transaction held no lock on the product, or while another one held it.

    A site's statements run by ascending row_id. Inserts into Locks take a lock for their transaction
    and product, deletes release it; repeating either does nothing. Relation and action may be in any
    case. Rows without a product are left out, and so are lock statements without a transaction.

    Locks in force are counted as a running total of takes and releases, in blocks of row_ids, so the
    log of a product in heavy demand is never sorted in one task.
    """
    relation, action = F.lower("relation"), F.lower("action")
    locks = (relation == "locks") & action.isin("insert", "delete") & F.col("transaction_id").isNotNull()
    changes = (((relation == "productsinventory") & action.isin("update", "insert"))
               | ((relation == "productsordered") & (action == "insert")))
    rows = (audit_log.where(F.col("product_id").isNotNull() & (locks | changes))
            .select("site", "row_id", "relation", "transaction_id", "product_id", F.when(locks, action == "insert").alias("takes")))
    # Changes without a transaction hold nothing: each stands alone instead of in one large group.
    alone = F.when(F.col("transaction_id").isNull(), F.col("row_id"))
    before = (Window.partitionBy("site", "product_id", "transaction_id", alone).orderBy("row_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("own_lock", F.coalesce(F.last("takes", ignorenulls=True).over(before), F.lit(False)))
    rows = rows.withColumn("step", F.coalesce(F.col("takes").cast("int") - F.col("own_lock").cast("int"), F.lit(0)))
    counted = running_total_before(rows, ["site", "product_id"], "row_id", "step", "locks_held")
    return (counted.where("takes is null")
            .select("site", "row_id", "relation", "transaction_id", "product_id", "own_lock",
                    (F.col("locks_held") - F.col("own_lock").cast("bigint")).alias("other_locks"))
            .where("not own_lock or other_locks > 0"))
