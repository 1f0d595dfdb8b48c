"""Named tables: replaced and appended to in one step, alone and by whole jobs."""

import collections
import os

import pandas as pd
import pytest

from rainledger.plans import orders, weather
from rainledger.sources.named_tables import NamedTable

SCHEMA = "site string, id long"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_replace_and_append(spark, scratch_dir):
    table = NamedTable(spark, scratch_dir, "some")
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    first = table.append(spark.createDataFrame([("01", 1), (None, 2), ("01", 1)], SCHEMA))
    both = table.append(spark.createDataFrame([(3, "a"), (2, None), (1, "01")], "id int, site string"), ["site", "id"])
    assert _rows(both) == [("01", 1), ("01", 1), ("a", 3), (None, 2)]
    assert both.dtypes == [("site", "string"), ("id", "bigint")]
    table.replace(table.read().where("id = 3"))
    assert _rows(NamedTable(spark, scratch_dir, "some").read()) == [("a", 3)]
    assert _rows(first) == [("01", 1), ("01", 1), (None, 2)]  # read before the later writes
    table.replace(spark.createDataFrame([], "other double"))
    assert table.read().columns == ["other"] and table.read().isEmpty()


def test_a_run_cut_off_leaves_the_table_as_it_was(spark, scratch_dir, monkeypatch):
    table = NamedTable(spark, scratch_dir, "some")
    table.replace(spark.createDataFrame([("a", 1)], SCHEMA))

    def cut(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(NamedTable, "_publish", cut)
        with pytest.raises(KeyboardInterrupt):
            table.append(spark.createDataFrame([("b", 2)], SCHEMA))
    assert _rows(table.read()) == [("a", 1)]
    assert _rows(table.append(spark.createDataFrame([("c", 3)], SCHEMA))) == [("a", 1), ("c", 3)]


def test_a_second_run_replaces_the_rollup(spark, odd, sf0001, scratch_dir):
    first = weather.batch_country_year_rollup(spark, odd, scratch_dir)
    before = _rows(first)
    second = weather.batch_country_year_rollup(spark, sf0001, scratch_dir)
    assert _rows(NamedTable(spark, scratch_dir, "country_year_final").read()) == _rows(second) != before
    assert _rows(first) == before


def test_repeated_order_runs_add_nothing(spark, odd, scratch_dir):
    ledger = orders.ledger_after_orders(spark, odd, scratch_dir)
    trail = orders.order_audit_trail(spark, odd, scratch_dir)
    opening = pd.read_parquet(os.path.join(odd, "ordered_products.parquet"))
    run = orders.OrderRun(orders.load_order_tables(spark, odd))
    assert collections.Counter(map(tuple, ledger.collect())) == collections.Counter(map(tuple, run.ledger_after().collect()))
    assert trail.count() == 3 * (ledger.count() - len(opening)) > 0
    assert _rows(orders.ledger_after_orders(spark, odd, scratch_dir)) == _rows(ledger)
    assert _rows(orders.order_audit_trail(spark, odd, scratch_dir)) == _rows(trail)
