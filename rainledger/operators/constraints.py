"""Declared table rules, checked as reports, and the declared cascading product delete.

The site databases declare keys, product foreign keys, value checks and column lengths.
Stored as plain tables those rules are not enforced, so these operators report the rows
that break them. As in SQL, a null passes a check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Primary keys of the stock, ledger, hold and audit tables (each table carries its site).
PRIMARY_KEYS = {
    "stock_levels": ["site", "product_id"],
    "ordered_products": ["site", "transaction_id", "product_id"],
    "product_holds": ["site", "transaction_id", "product_id", "lock_type"],
    "audit_log": ["site", "row_id"],
}

# Tables whose product_id must name a product with a stock row at the same site.
PRODUCT_REFERENCES = ("ordered_products", "product_holds", "audit_log")

# Allowed values (compared ignoring case) and maximum lengths, per table and column.
ALLOWED_VALUES = (
    ("audit_log", "relation_allowed", "relation", ("ProductsInventory", "Locks", "ProductsOrdered")),
    ("audit_log", "action_allowed", "action", ("read", "update", "delete", "insert")),
    ("product_holds", "lock_type_allowed", "lock_type", ("read", "write")),
)
MAX_LENGTHS = (
    ("ordered_products", "transaction_id_length", "transaction_id", 30),
    ("product_holds", "transaction_id_length", "transaction_id", 30),
    ("audit_log", "transaction_id_length", "transaction_id", 30),
    ("audit_log", "relation_length", "relation", 17),
    ("audit_log", "action_length", "action", 6),
    ("audit_log", "record_length", "record", 2500),
    ("product_holds", "lock_type_length", "lock_type", 5),
)
MINIMUMS = (
    ("stock_levels", "inventory_nonnegative", "inventory", 0),
    ("ordered_products", "amount_positive", "amount", 1),
)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_text(columns: list[str]) -> F.Column:
    """Key parts joined by ``|``: integers in decimal, null as ``null``."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in columns])


def primary_key_violations(tables: dict[str, DataFrame], keys: dict[str, list[str]] = PRIMARY_KEYS) -> DataFrame:
    """Key values held by more than one row, or with a null part, per table."""
    parts = []
    for name, cols in keys.items():
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
        counted = tables[name].groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counted.where((F.col("rows") > 1) | any_null)
                     .select(F.lit(name).alias("table_name"), key_text(cols).alias("key_text"), "rows"))
    # Different keys can print alike (a null part and the text "null"); merge them.
    return _union_all(parts).groupBy("table_name", "key_text").agg(F.sum("rows").cast("bigint").alias("rows"))


def foreign_key_violations(tables: dict[str, DataFrame], referencing=PRODUCT_REFERENCES) -> DataFrame:
    """Rows naming a product with no stock row at their site, counted per table and product."""
    stock_keys = tables["stock_levels"].select("site", "product_id").distinct()
    parts = []
    for name in referencing:
        rows = (tables[name].where(F.col("product_id").isNotNull() & F.col("site").isNotNull())
                .groupBy("site", "product_id").agg(F.count(F.lit(1)).alias("rows")))
        parts.append(rows.join(stock_keys, ["site", "product_id"], "left_anti")
                     .select(F.lit(name).alias("table_name"), "site", "product_id", "rows"))
    return _union_all(parts)


def check_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking a value or length rule, counted per table, rule and site.

    All rules of a table are counted in one pass. A null comparison is not a violation, as a SQL
    CHECK treats it.
    """
    rules: dict[str, dict[str, F.Column]] = {}
    for name, rule, column, allowed in ALLOWED_VALUES:
        rules.setdefault(name, {})[rule] = ~F.lower(F.col(column)).isin([a.lower() for a in allowed])
    for name, rule, column, limit in MAX_LENGTHS:
        rules.setdefault(name, {})[rule] = F.char_length(F.col(column)) > limit
    for name, rule, column, minimum in MINIMUMS:
        rules.setdefault(name, {})[rule] = F.col(column) < minimum
    parts = []
    for name, broken in rules.items():
        counts = [F.struct(F.lit(rule).alias("rule"), F.count_if(bad).alias("violations")) for rule, bad in broken.items()]
        parts.append(tables[name].groupBy("site").agg(F.array(*counts).alias("counts"))
                     .select("site", F.inline("counts")).where("violations > 0")
                     .select(F.lit(name).alias("table_name"), "rule", "site", "violations"))
    return _union_all(parts)


def delete_products(tables: dict[str, DataFrame], products: DataFrame) -> dict[str, DataFrame]:
    """Each table without rows naming a deleted (site, product_id), as cascading deletes do."""
    doomed = products.select("site", "product_id").distinct()
    return {name: df.join(doomed, ["site", "product_id"], "left_anti") for name, df in tables.items()}


def deletion_counts(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Per table and site present before deletion: rows removed and rows left."""
    parts = []
    for name in before:
        b = before[name].groupBy("site").agg(F.count(F.lit(1)).alias("before"))
        a = after[name].groupBy("site").agg(F.count(F.lit(1)).alias("rows_left"))
        parts.append(b.join(a, "site", "left").select(
            F.lit(name).alias("table_name"), "site",
            (F.col("before") - F.coalesce(F.col("rows_left"), F.lit(0))).alias("rows_removed"),
            F.coalesce(F.col("rows_left"), F.lit(0)).cast("bigint").alias("rows_left")))
    return _union_all(parts)


def empty_stock_products(stock_levels: DataFrame) -> DataFrame:
    """Default products to delete: every (site, product_id) with a stock row of 0 units."""
    return stock_levels.where(F.col("inventory") == 0).select("site", "product_id").distinct()
