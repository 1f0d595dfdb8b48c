"""A plain-Python serial version of the order job: files are parsed and orders applied one
at a time in file-name order. Used as the expected side of comparisons."""

from __future__ import annotations

import re

HEADER = {"categoryID", "productID", "amount"}
INT = re.compile(r"[+-]?[0-9]+")


def parse_file(content: str):
    """(problem, bad_line_no, lines) with lines as dicts of category_id, product_id, amount."""
    if content.startswith("\ufeff"):
        content = content[1:]
    lines = [l[:-1] if l.endswith("\r") else l for l in content.split("\n")]
    lines = [l for l in lines if l.strip(" \t") != ""]
    if not lines:
        return "empty", None, []
    header = lines[0].split(",")
    if len(header) != 3 or set(header) != HEADER:
        return "bad_header", None, []
    out = []
    for i, line in enumerate(lines[1:], start=1):
        fields = line.split(",")
        if len(fields) != 3 or not all(INT.fullmatch(f.strip(" ")) and -2**63 <= int(f.strip(" ")) < 2**63 for f in fields):
            return "bad_line", i, []
        row = dict(zip(header, (int(f.strip(" ")) for f in fields)))
        out.append({"line_no": i, "category_id": row["categoryID"], "product_id": row["productID"], "amount": row["amount"]})
    return None, None, out


def opening_stock(stock_rows):
    stock = {}
    for site, pid, inv in stock_rows:
        key = (site, pid)
        cur = stock.get(key)
        if key not in stock:
            stock[key] = inv
        elif inv is not None and (cur is None or inv > cur):
            stock[key] = inv
    return stock


def run_orders(files, category_sites, stock_rows, ledger_rows, hold_rows):
    """files: [(file_name, content)]; returns (outcomes {order_key: (tid, status, reason)},
    accepted [(tid, order_key, site, pid, amount)], closing {(site, pid): inv})."""
    d = run_orders_detailed(files, category_sites, stock_rows, ledger_rows, hold_rows)
    return d["outcomes"], d["accepted"], d["closing"]


def run_orders_detailed(files, category_sites, stock_rows, ledger_rows, hold_rows):
    """As ``run_orders``, as a dict that also holds ``before`` {(order_key, site, pid): stock
    before the order}, ``rejections`` {(site, pid): insufficient-stock orders exceeding it}
    and ``line_counts`` {order_key: parsed data lines}."""
    sites = dict(category_sites)
    stock = opening_stock(stock_rows)
    left = dict(stock)
    applied = {tid for _, tid, _, _ in ledger_rows if tid is not None}
    holds = {}
    for site, tid, pid, _ in hold_rows:
        holds.setdefault((site, pid), set()).add(tid)
    outcomes, accepted, before, rejections, line_counts = {}, [], {}, {}, {}
    for name, content in sorted(files):
        tid = name[:-4]
        problem, _, lines = parse_file(content)
        line_counts[name] = len(lines)
        reason = None
        if tid in applied:
            reason = "already_applied"
        elif problem:
            reason = "malformed_file"
        else:
            routed = [dict(l, site=sites.get(l["category_id"])) for l in lines]
            demand = {}
            for l in routed:
                if l["site"] is not None:
                    k = (l["site"], l["product_id"])
                    demand[k] = demand.get(k, 0) + l["amount"]
            pairs = [(l["category_id"], l["product_id"]) for l in routed]
            if any(l["site"] is None for l in routed):
                reason = "unknown_category"
            elif any(l["amount"] < 1 for l in routed):
                reason = "invalid_amount"
            elif len(set(pairs)) != len(pairs):
                reason = "duplicate_line"
            elif any(k not in stock for k in demand):
                reason = "unknown_product"
            elif any(h is not None and h != tid for k in demand for h in holds.get(k, ())):
                reason = "held"
            elif any(left[k] is None or amt > left[k] for k, amt in demand.items()):
                reason = "insufficient_stock"
                for k, amt in demand.items():
                    if left[k] is None or amt > left[k]:
                        rejections[k] = rejections.get(k, 0) + 1
            else:
                for k, amt in demand.items():
                    before[(name, k[0], k[1])] = left[k]
                    left[k] -= amt
                    accepted.append((tid, name, k[0], k[1], amt))
                    applied.add(tid)
        status = "succeeded" if reason in (None, "already_applied") else "failed"
        outcomes[name] = (tid, status, reason)
    return {"outcomes": outcomes, "accepted": accepted, "closing": left, "before": before,
            "rejections": rejections, "line_counts": line_counts, "opening": stock}
