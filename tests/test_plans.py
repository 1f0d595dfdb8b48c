"""Physical plans: filters and columns reach the scan, stations are broadcast, nothing is
evaluated in Python, and running totals never gather rows into a single partition."""

import os

from rainledger.functions.ranking import running_total_before
from rainledger.plans import orders as O
from rainledger.plans import weather as W
from rainledger.sources import order_files


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_pushes_topics_prunes_columns_and_broadcasts_stations(spark, sf001):
    plan = _plan(W.elevation_precipitation_profile(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PushedFilters: [In(topic, [CA,TZ])]" in plan
    assert "ReadSchema: struct<value:binary,topic:string>" in plan
    assert "EvalPython" not in plan


def test_order_outcomes_stay_in_the_jvm(spark, sf001):
    run = O.OrderRun(O.load_order_tables(spark, sf001))
    for df in (run.outcomes, run.closing_inventory(), run.audit_rows(), run.reconciliation()):
        assert "EvalPython" not in _plan(df)


def test_running_totals_never_use_a_single_partition(spark):
    rows = [("hot", i, 1) for i in range(1, 200)] + [("cold", i, 2) for i in range(1, 5)]
    df = spark.createDataFrame(rows, "k string, pos bigint, v bigint")
    plan = _plan(running_total_before(df, ["k"], "pos", "v", "before", block=16))
    assert "SinglePartition" not in plan


def test_ordinary_order_files_are_parsed_once(spark):
    files = spark.createDataFrame([("T1.csv", "categoryID,productID,amount\n1,2,3\n")], "file_name string, content string")
    parsed = order_files.parse_orders(files)
    # What remains to be parsed when the results are read are the files taken line by line.
    for result in (parsed.status, parsed.lines):
        assert "transform(split(" not in _plan(result)
    assert [tuple(row) for row in parsed.lines.collect()] == [("T1.csv", "T1", 1, 1, 2, 3)]
