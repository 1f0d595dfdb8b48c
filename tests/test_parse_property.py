"""Both order-file parse paths agree with the plain-Python parser on random file texts."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute_orders
from rainledger.sources import order_files

HEADERS = ["categoryID,productID,amount", "amount,categoryID,productID", "productID, amount,categoryID",
           "categoryid,productID,amount", "categoryID,productID"]
FIELDS = st.sampled_from(["1", "2", " 3 ", "-4", "+5", "0", "x", "", "1.5", "99999999999999999999"])
LINE = st.one_of(st.lists(FIELDS, min_size=3, max_size=3).map(",".join),
                 st.lists(FIELDS, min_size=1, max_size=4).map(",".join),
                 st.sampled_from(["", "  ", "\t"]))
# Made-up order file texts, some deliberately broken.
FILE = st.tuples(st.booleans(), st.sampled_from(HEADERS), st.lists(LINE, max_size=6), st.booleans()).map(
    lambda t: ("﻿" if t[0] else "") + ("\r\n" if t[3] else "\n").join([t[1]] + t[2]))
DIRECTORY = st.lists(st.one_of(FILE, st.just(""), st.just("\n\n")), min_size=1, max_size=8)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(contents=DIRECTORY)
def test_parse_paths_equal_plain_python(spark, contents):
    files = spark.createDataFrame([(f"T{i}.csv", c) for i, c in enumerate(contents)], "file_name string, content string")
    expected_status, expected_lines = {}, set()
    for i, content in enumerate(contents):
        problem, bad_line, lines = brute_orders.parse_file(content)
        name = f"T{i}.csv"
        expected_status[name] = (problem, bad_line, len(lines))
        expected_lines |= {(name, l["line_no"], l["category_id"], l["product_id"], l["amount"]) for l in lines}
    for parsed in (order_files.parse_orders(files), order_files.parse_orders(files, large_file_chars=-1, block=2)):
        status = {r.file_name: (r.problem, r.bad_line_no, r.line_count) for r in parsed.status.collect()}
        assert status == expected_status
        got = {(r.file_name, r.line_no, r.category_id, r.product_id, r.amount) for r in parsed.lines.collect()}
        assert got == expected_lines
