"""Order parsing, routing, screening and table reports against the SQL statement of what
each returns, on whole test tables."""

import os

import pytest

from rainledger.plans import models as M
from rainledger.plans import orders as O
from sql_compare import compare

CASES = [
    (O.read_order_files, O.ORDER_LINES_SQL),
    (O.malformed_order_files, O.MALFORMED_ORDER_FILES_SQL),
    (O.order_sequence, O.ORDER_SEQUENCE_SQL),
    (O.route_order_lines, O.ROUTED_ORDER_LINES_SQL),
    (O.order_demand, O.ORDER_DEMAND_SQL),
    (O.order_categories, O.ORDER_CATEGORIES_SQL),
    (O.check_stock, O.LINE_STOCK_CHECK_SQL),
    (O.screen_holds, O.HOLD_CONFLICTS_SQL),
    (O.pending_commits, O.PENDING_COMMITS_SQL),
    (O.primary_key_violations, O.PRIMARY_KEY_VIOLATIONS_SQL),
    (O.foreign_key_violations, O.FOREIGN_KEY_VIOLATIONS_SQL),
    (O.check_violations, O.CHECK_VIOLATIONS_SQL),
    (O.products_ordered_together, O.PRODUCTS_TOGETHER_SQL),
    (O.unlocked_stock_changes, O.UNLOCKED_CHANGES_SQL),
    (O.restock_inventory, O.RESTOCKED_INVENTORY_SQL),
    (M.training_rows, M.TRAINING_ROWS_SQL),
]


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_equals_sql(spark, which, query, sql):
    base = os.path.join(os.environ["TEST_DATA_DIR"], which)
    only_query, only_sql = compare(query(spark, base), base, sql)
    assert not only_query and not only_sql, (list(only_query.items())[:5], list(only_sql.items())[:5])
