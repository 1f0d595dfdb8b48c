"""Intermediate tables of the language-model operators, and running totals that no hot group
can pile into one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainledger.session import new_run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    This cuts lineage as a checkpoint does: a lost executor costs a reread, not a recomputation.
    Later readers load only the columns they use.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, 'llm')}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bitmap(slots: DataFrame, bits: int):
    """The set of values in the column ``slot`` (0 to ``2**bits`` - 1) as a broadcast bitmap.

    Executors pack 32 slots to a word, so at most ``2**(bits - 5)`` rows reach the driver.
    """
    packed = (slots.groupBy((F.col("slot") / 32).cast("int").alias("at"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 32 as int))")).alias("word")).toArrow())
    words = np.zeros(1 << (bits - 5), dtype="<u4")
    words[packed["at"].to_numpy()] = packed["word"].to_numpy()
    return slots.sparkSession.sparkContext.broadcast(words.tobytes())


def running_total(rows: DataFrame, group: list[str], part: Column, order: list[Column],
                  value: Column, name: str) -> DataFrame:
    """Add ``name``: the total of ``value`` up to and including each row, in its group.

    ``part`` numbers consecutive stretches of a group's order, chosen so that each is small.
    Rows are ordered only within their stretch; stretches are ordered by their totals alone, so
    a group with a third of all rows is still spread over many tasks.
    """
    rows = rows.withColumn("_part", part).withColumn("_value", value)
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy(*group, "_part").agg(F.sum("_value").alias("_sum"))
             .withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
             .drop("_sum"))
    within = (Window.partitionBy(*group, "_part").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, 0))
    keys = [F.col(f"r.{c}").eqNullSafe(F.col(f"p.{c}")) for c in [*group, "_part"]]
    on = keys[0]
    for key in keys[1:]:
        on = on & key
    return (rows.withColumn("_within", F.sum("_value").over(within)).alias("r")
            .join(parts.alias("p"), on)
            .select("r.*", (F.col("r._within") + F.col("p._before")).alias(name))
            .drop("_part", "_value", "_within"))
