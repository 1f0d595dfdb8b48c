"""Order parsing, admission and the tables it produces, compared with the serial loop in
``brute_orders`` on a hand-built directory and on whole test tables."""

import datetime
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute_orders
from rainledger.functions.ranking import global_rank, running_total_before
from rainledger.operators import constraints
from rainledger.plans.orders import OrderRun, OrderTables
from rainledger.sources import order_files

HEADER = "categoryID,productID,amount\n"

# Made-up order directory covering every outcome; categories 1 and 2 live at s1 and s2.
CASE_FILES = [
    ("T1.csv", HEADER + "1,1,6\n2,1,3\n"),
    ("T10.csv", HEADER + "2,1,2\n1,1,4\n"),
    ("T11.csv", HEADER + "2,1,1\n"),
    ("T2.csv", HEADER + "1,1,4\n"),
    ("T3.csv", HEADER + "1,2,1\n1,2,2\n"),
    ("T4.csv", HEADER + "2,2,1\n"),
    ("T5.csv", HEADER + "9,1,1\n"),
    ("T6.csv", HEADER + "1,7,1\n"),
    ("T7.csv", HEADER + "1,2,0\n"),
    ("T8.csv", HEADER + "1,2,5\n"),
    ("T9.csv", HEADER + "2,1,1\n"),
    ("T12.csv", "categoryID,productID,amount"),
    ("T13.csv", "\ufeffamount, categoryID,productID\r\n1,1,1\r\n"),
    ("T14.csv", "productID,categoryID,amount\r\n\r\n1 , 2, 3\r\n  \r\n1,x,1\n"),
    ("T15.csv", ""),
]
CASE_EXPECTED = {
    "T1.csv": ("succeeded", None), "T10.csv": ("failed", "insufficient_stock"),
    "T11.csv": ("succeeded", None), "T2.csv": ("succeeded", None),
    "T3.csv": ("failed", "duplicate_line"), "T4.csv": ("failed", "held"),
    "T5.csv": ("failed", "unknown_category"), "T6.csv": ("failed", "unknown_product"),
    "T7.csv": ("failed", "invalid_amount"), "T8.csv": ("succeeded", None),
    "T9.csv": ("failed", "insufficient_stock"), "T12.csv": ("succeeded", None),
    "T13.csv": ("failed", "malformed_file"), "T14.csv": ("failed", "malformed_file"),
    "T15.csv": ("failed", "malformed_file"),
}


def case_tables(spark, files=CASE_FILES, ledger=()):
    return OrderTables(
        files=spark.createDataFrame(files, "file_name string, content string"),
        category_sites=spark.createDataFrame([(1, "s1"), (2, "s2")], "category_id bigint, site string"),
        stock_levels=spark.createDataFrame([("s1", 1, 10), ("s1", 2, 5), ("s2", 1, 4), ("s2", 2, 9), ("s2", 2, None)],
                                           "site string, product_id bigint, inventory int"),
        ledger=spark.createDataFrame(list(ledger), "site string, transaction_id string, product_id bigint, amount int"),
        holds=spark.createDataFrame([("s2", "H1", 2, "write"), ("s1", "T8", 2, "write")],
                                    "site string, transaction_id string, product_id bigint, lock_type string"),
    )


def test_parse_problems(spark):
    files = spark.createDataFrame(CASE_FILES, "file_name string, content string")
    bad = {r.file_name: (r.problem, r.line_no)
           for r in order_files.malformed_order_files(order_files.parse_order_files(files)).collect()}
    assert bad == {"T13.csv": ("bad_header", None), "T14.csv": ("bad_line", 2), "T15.csv": ("empty", None)}


def test_worked_case_outcomes(spark):
    run = OrderRun(case_tables(spark), logged_at=datetime.datetime(2024, 1, 1))
    got = {r.order_key: (r.status, r.reason) for r in run.outcomes.collect()}
    assert got == CASE_EXPECTED
    closing = {(r.site, r.product_id): r.inventory for r in run.closing_inventory().collect()}
    assert closing == {("s1", 1): 0, ("s1", 2): 0, ("s2", 1): 0, ("s2", 2): 9}
    assert run.ledger_after().count() == 5
    assert run.audit_rows().count() == 15
    audit = {(r.transaction_id, r.site, r.product_id, r.step): (r.inventory_before, r.inventory_after)
             for r in run.audit_rows().collect()}
    assert audit[("T2", "s1", 1, 1)] == (4, 0)
    assert audit[("T11", "s2", 1, 2)] == (1, 0)


def test_files_that_share_a_transaction_id_are_applied_once(spark):
    # Names differ in their extensions alone. Sorted, .CSV comes before .Csv and .csv.
    order, too_much, broken = HEADER + "1,1,1\n", HEADER + "1,1,99\n", HEADER + "x\n"
    contents = {"A1": (order, order, order), "A2": (too_much, order, broken), "A3": (broken, order, too_much),
                "A4": (HEADER, order, HEADER), "A5": (order, HEADER + "2,1,1\n", HEADER + "9,1,1\n"), "A6": (too_much, too_much, HEADER)}
    files = [(name + ending, text) for name, texts in contents.items() for ending, text in zip((".CSV", ".Csv", ".csv"), texts)]
    run = OrderRun(case_tables(spark, files))
    tables = [[tuple(r) for r in t.collect()] for t in (run.tables.category_sites, run.tables.stock_levels,
                                                        run.tables.ledger, run.tables.holds)]
    outcomes, accepted, closing = brute_orders.run_orders(files, *tables)
    got = {r.order_key: (r.transaction_id, r.status, r.reason) for r in run.outcomes.collect()}
    assert got == outcomes
    assert {k: r for k, (_, _, r) in got.items() if k.startswith("A1")} == {
        "A1.CSV": None, "A1.Csv": "already_applied", "A1.csv": "already_applied"}
    assert {(r.site, r.product_id): r.inventory for r in run.closing_inventory().collect()} == closing
    ledger = [(r.transaction_id, r.site, r.product_id) for r in run.ledger_after().collect()]
    assert sorted(ledger) == sorted((tid, site, product) for tid, _, site, product, _ in accepted)
    assert len(set(ledger)) == len(ledger)


def test_rerun_applies_nothing_twice(spark):
    first = OrderRun(case_tables(spark))
    ledger = [tuple(r) for r in first.ledger_after().collect()]
    tables = case_tables(spark, ledger=ledger)
    tables.stock_levels = first.closing_inventory()
    second = OrderRun(tables)
    got = {r.order_key: (r.status, r.reason) for r in second.outcomes.collect()}
    for key, (status, reason) in CASE_EXPECTED.items():
        if reason is None and key != "T12.csv":
            assert got[key] == ("succeeded", "already_applied")
        elif key == "T12.csv":
            assert got[key] == ("succeeded", None)
    assert sorted(map(tuple, second.ledger_after().collect()), key=str) == sorted(ledger, key=str)
    assert ({tuple(r) for r in second.closing_inventory().collect()}
            == {tuple(r) for r in first.closing_inventory().collect()})


def _tables(spark, base):
    def read(name):
        return spark.read.parquet(os.path.join(base, name + ".parquet"))
    return OrderTables(read("order_files").select("file_name", "content"), read("category_sites"),
                       read("stock_levels"), read("ordered_products"), read("product_holds"))


def _pandas(base, name):
    return pd.read_parquet(os.path.join(base, name + ".parquet"))


def _none(v):
    return None if pd.isna(v) else v


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_order_job_equals_serial_loop(spark, which):
    base = os.path.join(os.environ["TEST_DATA_DIR"], which)
    files = list(zip(_pandas(base, "order_files").file_name, _pandas(base, "order_files").content))
    cats = [tuple(r) for r in _pandas(base, "category_sites")[["category_id", "site"]].itertuples(index=False)]
    stock = [(s, _none(p), _none(i)) for s, p, i in _pandas(base, "stock_levels")[["site", "product_id", "inventory"]].itertuples(index=False)]
    ledger = [tuple(_none(v) for v in r) for r in _pandas(base, "ordered_products")[["site", "transaction_id", "product_id", "amount"]].itertuples(index=False)]
    holds = [tuple(_none(v) for v in r) for r in _pandas(base, "product_holds")[["site", "transaction_id", "product_id", "lock_type"]].itertuples(index=False)]
    outcomes, accepted, left = brute_orders.run_orders(files, cats, stock, ledger, holds)

    run = OrderRun(_tables(spark, base))
    got = {r.order_key: (r.transaction_id, r.status, r.reason) for r in run.outcomes.collect()}
    assert got == outcomes
    got_acc = sorted((r.transaction_id, r.order_key, r.site, r.product_id, r.amount) for r in run.accepted_demand.collect())
    assert got_acc == sorted(accepted)
    closing = {(r.site, r.product_id): r.inventory for r in run.closing_inventory().collect()}
    assert closing == left
    # Conservation: opening minus closing equals the accepted total.
    rec = run.reconciliation().collect()
    assert sum(r.accepted_amount for r in rec) == sum(a[-1] for a in accepted)
    for r in rec:
        if r.opening is not None and r.opening >= 0:
            assert r.closing >= 0


def test_global_rank_is_code_point_order(spark):
    names = ["T10.csv", "T2.csv", "T5 (1).csv", "T5.csv", "T5.CSV", "a.csv", "Z.csv", "T1.csv"]
    df = spark.createDataFrame([(n,) for n in names], "k string")
    got = [r.k for r in global_rank(df, "k", partitions=3).orderBy("position").collect()]
    assert got == sorted(names)
    assert [r.position for r in global_rank(df, "k", partitions=3).orderBy("position").collect()] == list(range(1, 9))


def test_running_total_before_matches_prefix_sums(spark):
    rows = [("a" if i % 3 else "b", i + 1, (i * 7) % 5) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, pos bigint, v bigint")
    got = {(r.k, r.pos): r.before for r in running_total_before(df, ["k"], "pos", "v", "before", block=16).collect()}
    totals = {}
    for k, pos, v in sorted(rows, key=lambda r: r[1]):
        assert got[(k, pos)] == totals.get(k, 0)
        totals[k] = totals.get(k, 0) + v


def test_constraint_reports(spark):
    # Made-up stock, ledger, hold and audit rows, each breaking one or more rules.
    stock = spark.createDataFrame([("s", 1, 5), ("s", 1, 6), ("s", None, -1), ("t", 2, 0)], "site string, product_id bigint, inventory int")
    ledger = spark.createDataFrame([("s", "T1", 1, 0), ("s", "T1", 9, 2), ("s", "X" * 31, 1, 1)],
                                   "site string, transaction_id string, product_id bigint, amount int")
    holds = spark.createDataFrame([("s", "H", 1, "WRITE"), ("s", "H", 1, "lock")],
                                  "site string, transaction_id string, product_id bigint, lock_type string")
    audit = spark.createDataFrame([(1, "s", "productsInventory", "T1", 1, "read", "x"), (1, "s", "Other", None, 3, "drop", "y" * 2501)],
                                  "row_id bigint, site string, relation string, transaction_id string, product_id bigint, action string, record string")
    tables = {"stock_levels": stock, "ordered_products": ledger, "product_holds": holds, "audit_log": audit}
    pk = {(r.table_name, r.key_text): r.rows for r in constraints.primary_key_violations(tables).collect()}
    assert pk == {("stock_levels", "s|1"): 2, ("stock_levels", "s|null"): 1, ("audit_log", "s|1"): 2}
    fk = {(r.table_name, r.site, r.product_id): r.rows for r in constraints.foreign_key_violations(tables).collect()}
    assert fk == {("ordered_products", "s", 9): 1, ("audit_log", "s", 3): 1}
    cv = {(r.table_name, r.rule, r.site): r.violations for r in constraints.check_violations(tables).collect()}
    assert cv == {("stock_levels", "inventory_nonnegative", "s"): 1, ("ordered_products", "amount_positive", "s"): 1,
                  ("ordered_products", "transaction_id_length", "s"): 1, ("product_holds", "lock_type_allowed", "s"): 1,
                  ("audit_log", "relation_allowed", "s"): 1, ("audit_log", "action_allowed", "s"): 1,
                  ("audit_log", "record_length", "s"): 1}
    pruned = constraints.delete_products(tables, constraints.empty_stock_products(stock))
    counts = {(r.table_name, r.site): (r.rows_removed, r.rows_left) for r in constraints.deletion_counts(tables, pruned).collect()}
    assert counts[("stock_levels", "t")] == (1, 0)
    again = constraints.delete_products(pruned, constraints.empty_stock_products(stock))
    assert all(r.rows_removed == 0 for r in constraints.deletion_counts(pruned, again).collect())


def test_order_directory_lists_every_file(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "orders")
    os.makedirs(folder)
    # Made-up order files with awkward names, a byte-order mark, CRLF and an empty file.
    contents = {"T5 (1).csv": HEADER + "1,2,3\n", "a+b.csv": "﻿" + HEADER.replace("\n", "\r\n") + "1,2,3\r\n",
                "%41.csv": "", "é.CSV": "x"}
    for name, text in contents.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as handle:
            handle.write(text)
    files = order_files.read_order_directory(spark, folder)
    assert {r.file_name: r.content for r in files.collect()} == contents
    parsed = {r.file_name: r.problem for r in order_files.parse_order_files(files).collect()}
    assert parsed == {"T5 (1).csv": None, "a+b.csv": None, "%41.csv": "empty", "é.CSV": "bad_header"}


def test_running_total_paths_agree(spark):
    rows = [("hot", i, i % 5) for i in range(1, 120)] + [("cold", i, 3) for i in range(2, 30, 3)]
    df = spark.createDataFrame(rows, "k string, pos bigint, v bigint")
    blocked = {(r.k, r.pos): r.before for r in running_total_before(df, ["k"], "pos", "v", "before", block=8).collect()}
    single = {(r.k, r.pos): r.before
              for r in running_total_before(df, ["k"], "pos", "v", "before", block=200, max_rank=119).collect()}
    assert blocked == single


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_line_by_line_parse_equals_per_file_parse(spark, which):
    base = os.path.join(os.environ["TEST_DATA_DIR"], which)
    files = spark.read.parquet(os.path.join(base, "order_files.parquet")).select("file_name", "content")
    per_file = order_files.parse_orders(files)
    # Every file takes the line-by-line path, with small blocks so one file spans several.
    by_line = order_files.parse_orders(files, large_file_chars=-1, block=3)
    for a, b in ((per_file.status, by_line.status), (per_file.lines, by_line.lines)):
        assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_line_by_line_parse_of_the_worked_case(spark):
    files = spark.createDataFrame(CASE_FILES, "file_name string, content string")
    a = order_files.parse_orders(files)
    b = order_files.parse_orders(files, large_file_chars=-1, block=2)
    assert sorted(map(tuple, a.status.collect()), key=repr) == sorted(map(tuple, b.status.collect()), key=repr)
    assert sorted(map(tuple, a.lines.collect()), key=repr) == sorted(map(tuple, b.lines.collect()), key=repr)
