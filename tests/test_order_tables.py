"""The tables an order run produces, on whole test tables, against the serial loop in
``brute_orders``: ledger, audit trail, reconciliation and failure summary; and replay,
cascading delete and rerun against plain-Python versions."""

import collections
import datetime
import os
import re

import pandas as pd
import pytest

import brute_orders
from rainledger.operators import constraints
from rainledger.plans import orders as O
from rainledger.plans.orders import OrderRun, OrderTables

AT = datetime.datetime(2024, 5, 1, 12, 0, 0)


def _none(v):
    return None if pd.isna(v) else v


def _rows(base, name, cols):
    df = pd.read_parquet(os.path.join(base, name + ".parquet"))
    return [tuple(_none(v) for v in r) for r in df[cols].itertuples(index=False)]


def _inputs(base):
    return dict(files=_rows(base, "order_files", ["file_name", "content"]),
                category_sites=_rows(base, "category_sites", ["category_id", "site"]),
                stock_rows=_rows(base, "stock_levels", ["site", "product_id", "inventory"]),
                ledger_rows=_rows(base, "ordered_products", ["site", "transaction_id", "product_id", "amount"]),
                hold_rows=_rows(base, "product_holds", ["site", "transaction_id", "product_id", "lock_type"]))


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request, spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    run = OrderRun(O.load_order_tables(spark, base), logged_at=AT)
    return base, run, brute_orders.run_orders_detailed(**_inputs(base))


def test_ledger_is_old_rows_plus_accepted(case):
    base, run, expected = case
    got = collections.Counter(tuple(r) for r in run.ledger_after().collect())
    want = collections.Counter(_inputs(base)["ledger_rows"])
    want.update((site, tid, pid, amt) for tid, _, site, pid, amt in expected["accepted"])
    assert got == want


def test_audit_trail_carries_stock_before_and_after(case):
    _, run, expected = case
    rows = run.audit_rows().collect()
    assert len(rows) == 3 * len(expected["accepted"])
    by_order = {(tid, site, pid): key for tid, key, site, pid, _ in expected["accepted"]}
    for r in rows:
        key = by_order[(r.transaction_id, r.site, r.product_id)]
        before = expected["before"][(key, r.site, r.product_id)]
        assert (r.inventory_before, r.inventory_after) == (before, before - r.amount)
        assert r.logged_at == AT
    steps = collections.Counter((r.step, r.relation, r.action) for r in rows)
    assert set(steps) == {(1, "ProductsInventory", "read"), (2, "ProductsInventory", "update"),
                          (3, "ProductsOrdered", "insert")}


def test_reconciliation_conserves_stock(case):
    _, run, expected = case
    rec = {(r.site, r.product_id): r for r in run.reconciliation().collect()}
    assert set(rec) == set(expected["opening"])
    accepted = collections.Counter()
    orders = collections.Counter()
    for _, _, site, pid, amt in expected["accepted"]:
        accepted[(site, pid)] += amt
        orders[(site, pid)] += 1
    for key, r in rec.items():
        opening = expected["opening"][key]
        assert r.opening == opening and r.accepted_amount == accepted[key] and r.accepted_orders == orders[key]
        assert r.closing == (None if opening is None else opening - accepted[key])
        assert r.stock_rejections == expected["rejections"].get(key, 0)


def test_failure_summary_counts_orders_and_lines(case):
    _, run, expected = case
    want_orders, want_lines = collections.Counter(), collections.Counter()
    for key, (_, status, reason) in expected["outcomes"].items():
        want_orders[(status, reason)] += 1
        want_lines[(status, reason)] += expected["line_counts"][key]
    got = {(r.status, r.reason): (r.orders, r.lines) for r in run.failure_summary().collect()}
    assert got == {k: (v, want_lines[k]) for k, v in want_orders.items()}


def test_replay_applies_pending_sites_once(spark, case):
    base, _, _ = case
    inputs = _inputs(base)
    sites = dict(inputs["category_sites"])
    applied = {}
    for site, tid, _, _ in inputs["ledger_rows"]:
        if tid is not None:
            applied.setdefault(tid, set()).add(site)
    demand = collections.Counter()
    for name, content in inputs["files"]:
        tid = name[:-4]
        problem, _, lines = brute_orders.parse_file(content)
        pairs = [(l["category_id"], l["product_id"]) for l in lines]
        if tid not in applied or problem or len(set(pairs)) != len(pairs):
            continue
        if any(sites.get(l["category_id"]) is None or l["amount"] < 1 for l in lines):
            continue
        for l in lines:
            site = sites[l["category_id"]]
            if site not in applied[tid]:
                demand[(tid, site, l["product_id"])] += l["amount"]
    opening = brute_orders.opening_stock(inputs["stock_rows"])
    used = collections.Counter()
    for (tid, site, pid), amt in demand.items():
        used[(site, pid)] += amt
    want = {(tid, site, pid): (amt, None if opening.get((site, pid)) is None else opening[(site, pid)] - used[(site, pid)])
            for (tid, site, pid), amt in demand.items()}
    got = {(r.transaction_id, r.site, r.product_id): (r.amount, r.inventory_after)
           for r in O.replay_pending_orders(spark, base).collect()}
    assert got == want


def test_cascading_delete_counts(spark, case):
    base, _, _ = case
    names = ("stock_levels", "ordered_products", "product_holds", "audit_log")
    frames = {n: pd.read_parquet(os.path.join(base, n + ".parquet")) for n in names}
    stock = frames["stock_levels"]
    doomed = {(s, p) for s, p, i in zip(stock.site, stock.product_id, stock.inventory) if not pd.isna(i) and i == 0}
    want = {}
    for n, df in frames.items():
        for site, group in df.groupby("site"):
            keys = list(zip(group.site, group.product_id))
            removed = sum(1 for s, p in keys if not pd.isna(p) and (s, p) in doomed)
            want[(n, site)] = (removed, len(keys) - removed)
    got = {(r.table_name, r.site): (r.rows_removed, r.rows_left) for r in O.delete_products_cascade(spark, base).collect()}
    assert got == want


def test_rerun_keeps_ledger_and_stock(spark, case):
    base, run, expected = case
    outcomes = {r.order_key: (r.status, r.reason) for r in O.rerun_order_directory(spark, base).collect()}
    accepted_keys = {key for _, key, _, _, _ in expected["accepted"]}
    for key, (_, status, reason) in expected["outcomes"].items():
        if key in accepted_keys:
            assert outcomes[key] == ("succeeded", "already_applied")
        else:
            assert outcomes[key] == (status, reason)


def test_second_run_leaves_written_ledger_and_stock_unchanged(spark, case, scratch_dir):
    base, run, _ = case
    paths = run.write(os.path.join(scratch_dir, "first"))
    tables = O.load_order_tables(spark, base)
    tables.ledger = O.read_site_table(spark, paths["ordered_products"], "ordered_products")
    tables.stock_levels = O.read_site_table(spark, paths["stock_levels"], "stock_levels")
    second = OrderRun(tables, logged_at=AT)
    assert (collections.Counter(map(tuple, second.ledger_after().collect()))
            == collections.Counter(map(tuple, tables.ledger.collect())))
    assert ({tuple(r) for r in second.closing_inventory().collect()}
            == {tuple(r) for r in tables.stock_levels.collect()})
    assert second.audit_rows().count() == 0


def test_demand_pressure_matches_the_serial_loop(case):
    base, run, expected = case
    inputs = _inputs(base)
    sites = dict(inputs["category_sites"])
    eligible = collections.Counter()
    orders = collections.Counter()
    accepted = collections.Counter()
    turned_away = collections.Counter()
    accepted_keys = {key for _, key, _, _, _ in expected["accepted"]}
    for name, content in sorted(inputs["files"]):
        _, _, reason = expected["outcomes"][name]
        if reason not in (None, "insufficient_stock"):
            continue
        _, _, lines = brute_orders.parse_file(content)
        demand = collections.Counter()
        for l in lines:
            demand[(sites[l["category_id"]], l["product_id"])] += l["amount"]
        for k, amt in demand.items():
            eligible[k] += amt
            orders[k] += 1
            accepted[k] += amt if name in accepted_keys else 0
            turned_away[k] += 1 if reason == "insufficient_stock" else 0
    got = {(r.site, r.product_id): (r.eligible_amount, r.accepted_amount, r.eligible_orders, r.turned_away_orders)
           for r in run.demand_pressure().collect()}
    assert got == {k: (eligible[k], accepted[k], orders[k], turned_away[k]) for k in eligible}


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_logged_statements_match_a_plain_loop(spark, which):
    base = os.path.join(os.environ["TEST_DATA_DIR"], which)
    log, stock, ledger = (spark.read.parquet(f"{base}/{t}.parquet").collect() for t in ("audit_log", "stock_levels", "ordered_products"))
    rows = {}

    def row(r):
        return rows.setdefault((r.site, r.product_id), {"at": None, "logged": None, "stock": None, "log_sum": 0, "sum": 0})

    for r in log:
        relation, action, text = ((x or "").lower() for x in (r.relation, r.action, r.record))
        found = (re.search(r"set\s+inventory\s*=\s*([+-]?\d+)", text) if action == "update"
                 else re.search(r"values\s*\((?:.*,)?\s*([+-]?\d+)\s*\)", text) if action == "insert" else None)
        if found and relation == "productsinventory":
            if row(r)["at"] is None or r.row_id > row(r)["at"]:
                row(r).update(at=r.row_id, logged=int(found[1]))
        elif found and relation == "productsordered" and action == "insert":
            row(r)["log_sum"] += int(found[1])
    for r in stock:
        row(r)["stock"] = max((x for x in (row(r)["stock"], r.inventory) if x is not None), default=None)
    for r in ledger:
        row(r)["sum"] += r.amount or 0
    expected = {(*key, v["logged"], v["stock"], v["log_sum"], v["sum"]) for key, v in rows.items() if None not in key}
    assert {tuple(r) for r in O.audit_log_reconciliation(spark, base).collect()} == expected


def test_amounts_of_any_size_stop_no_run(spark, scratch_dir):
    files = [("T1.csv", "categoryID,productID,amount\n1,1,2\n2,1,3000000000\n"), ("T2.csv", f"categoryID,productID,amount\n1,1,1\n2,1,{5 * 10**18}\n"),
             ("T3.csv", f"categoryID,productID,amount\n1,1,{5 * 10**18}\n"), ("T4.csv", f"categoryID,productID,amount\n1,1,{5 * 10**18}\n"),
             ("T5.csv", f"categoryID,productID,amount\n1,1,1\n2,1,{5 * 10**18}\n")]
    tables = {"order_files": (files, "file_name string, content string"),
              "category_sites": ([(1, "s1"), (2, "s2")], "category_id long, site string"),
              "stock_levels": ([("s1", 1, 10), ("s2", 1, 4)], "site string, product_id long, inventory int"),
              "ordered_products": ([("s1", t, 1, 2) for t in ("T1", "T2", "T5")], "site string, transaction_id string, product_id long, amount int"),
              "product_holds": ([], "site string, transaction_id string, product_id long, lock_type string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    replayed = {(r.transaction_id, r.site, r.amount, r.inventory_after) for r in O.replay_pending_orders(spark, scratch_dir).collect()}
    assert replayed == {("T1", "s2", 3 * 10**9, None), ("T2", "s2", 5 * 10**18, None), ("T5", "s2", 5 * 10**18, None)}
    pressure = O.product_demand_pressure(spark, scratch_dir).collect()
    assert [(r.site, r.eligible_amount, r.accepted_amount, r.turned_away_orders) for r in pressure] == [("s1", 2**63 - 1, 0, 2)]


def _serial_days(base):
    """Each day restocked and run on its own, from what the day before left."""
    data, outcomes = _inputs(base), {}
    arrived = pd.read_parquet(os.path.join(base, "order_files.parquet"), columns=["file_name", "arrived"])
    days = dict(zip(arrived.file_name, arrived.arrived.dt.tz_convert("UTC").dt.date))
    targets = {1: 48, **{product: 41 for product in range(2, 14)}}
    blocked = {site for site, tid, product, _ in data["hold_rows"] if product in targets and tid not in (None, "restock-1")}
    stock = brute_orders.opening_stock(data["stock_rows"])
    for day in sorted(set(days.values())):
        stock |= {(site, product): level for site in {s for _, s in data["category_sites"]} - blocked for product, level in targets.items()}
        files = [f for f in data["files"] if days[f[0]] == day]
        found, accepted, stock = brute_orders.run_orders(files, data["category_sites"], [(*k, v) for k, v in stock.items()],
                                                         data["ledger_rows"], data["hold_rows"])
        outcomes |= {key: (day, *outcome) for key, outcome in found.items()}
        data["ledger_rows"] = data["ledger_rows"] + [(site, tid, product, amount) for tid, _, site, product, amount in accepted]
    return outcomes, stock, data["ledger_rows"]


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_days_in_one_run_equal_days_one_by_one(spark, which):
    base = os.path.join(os.environ["TEST_DATA_DIR"], which)
    outcomes, stock, ledger = _serial_days(base)
    tables = O.load_order_tables(spark, base)
    tables.files = spark.read.parquet(f"{base}/order_files.parquet")
    run = O.DailyOrderRun(tables)
    assert {r.order_key: (r.order_date, r.transaction_id, r.status, r.reason) for r in run.daily_outcomes().collect()} == outcomes
    assert {(r.site, r.product_id): r.inventory for r in run.closing_inventory().collect()} == stock
    assert collections.Counter(map(tuple, run.ledger_after().collect())) == collections.Counter(ledger)
