"""Order lines: routing to sites, demand, stock and lock checks, and per-order eligibility.

A product id means something only together with its site, so every product join uses both
``site`` and ``product_id``. Hot products (a few products can carry a large share of all
order lines) sit on the order side of these joins. Spark broadcasts the keyed side (categories,
stock, holds) if its measured size allows, which leaves the order lines where they are; otherwise
the join shuffles by key and AQE splits the partitions of hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.session import cut_lineage

# Reasons an order fails, in the order they are checked; the first that applies is reported.
REASON_ALREADY_APPLIED = "already_applied"
REASON_MALFORMED = "malformed_file"
REASON_UNKNOWN_CATEGORY = "unknown_category"
REASON_INVALID_AMOUNT = "invalid_amount"
REASON_DUPLICATE_LINE = "duplicate_line"
REASON_UNKNOWN_PRODUCT = "unknown_product"
REASON_HELD = "held"
REASON_INSUFFICIENT_STOCK = "insufficient_stock"

ELIGIBILITY_REASONS = (REASON_ALREADY_APPLIED, REASON_MALFORMED, REASON_UNKNOWN_CATEGORY,
                       REASON_INVALID_AMOUNT, REASON_DUPLICATE_LINE, REASON_UNKNOWN_PRODUCT, REASON_HELD)

# Amounts beyond 64 bits count as this.
LARGEST_AMOUNT = 2**63 - 1

STATUS_SUCCEEDED = "succeeded"
STATUS_FAILED = "failed"


def route_order_lines(lines: DataFrame, category_sites: DataFrame) -> DataFrame:
    """Add ``site``: the site owning the line's category, null for an unknown category."""
    directory = category_sites.select("category_id", "site")
    return lines.join(directory, "category_id", "left").select(*lines.columns, "site")


def order_demand(lines: DataFrame) -> DataFrame:
    """One row per order, category and product: the smallest amount and the line count.

    A count above 1 marks a product listed twice, which fails the order; it is never summed.
    """
    return lines.groupBy("transaction_id", "category_id", "product_id").agg(
        F.min("amount").alias("amount"), F.count(F.lit(1)).alias("lines"))


def order_categories(lines: DataFrame) -> DataFrame:
    """The distinct categories each order touches."""
    return lines.select("transaction_id", "category_id").distinct()


def products_ordered_together(routed: DataFrame, least_orders: int = 3) -> DataFrame:
    """Pairs of products that at least ``least_orders`` orders combine, with their counts and lift.

    ``routed`` has file_name, site and product_id, and is read more than once. A product is told apart
    by its site as well; a repeated line counts once, lines without a site not at all. ``lift`` is how
    much more often both meet than if orders chose them independently. Products of too few orders are
    dropped before any pair is made, so the pairs of a long order stay few.
    """
    items = routed.where(F.col("site").isNotNull() & F.col("product_id").isNotNull()).select(
        "file_name", F.struct("site", "product_id").alias("item")).distinct()
    orders = items.groupBy("item").agg(F.count("*").alias("n")).where(F.col("n") >= least_orders)
    frequent = items.join(orders, "item")
    a, b = (frequent.select("file_name", F.col("item").alias(end), F.col("n").alias(f"orders_{end}")) for end in "ab")
    pairs = (a.join(b, "file_name").where("a < b").groupBy("a", "b", "orders_a", "orders_b")
             .agg(F.count("*").alias("orders")).where(F.col("orders") >= least_orders))
    every = items.agg(F.count_distinct("file_name").alias("every"))
    return pairs.join(F.broadcast(every)).select(
        F.col("a.site").alias("site_a"), F.col("a.product_id").alias("product_a"),
        F.col("b.site").alias("site_b"), F.col("b.product_id").alias("product_b"), "orders", "orders_a", "orders_b",
        (F.col("orders").cast("double") * F.col("every") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))


def opening_stock(stock_levels: DataFrame) -> DataFrame:
    """Stock per site and product: repeated rows act as one with their largest non-null value."""
    return stock_levels.groupBy("site", "product_id").agg(F.max("inventory").alias("inventory"))


def check_stock(routed: DataFrame, stock: DataFrame) -> DataFrame:
    """Each routed line judged alone: does its product exist at its site with opening stock
    of at least the line's amount? ``stock`` is ``opening_stock`` output."""
    lines = routed.where(F.col("site").isNotNull())
    joined = lines.join(stock, ["site", "product_id"], "left")
    in_stock = F.coalesce(F.col("inventory") >= F.col("amount"), F.lit(False))
    return joined.select("file_name", "line_no", "transaction_id", "site", "product_id", "amount",
                         in_stock.alias("in_stock"))


def hold_conflicts(demand_keys: DataFrame, holds: DataFrame) -> DataFrame:
    """Holds on demanded products by another transaction, any lock type.

    ``demand_keys`` has ``transaction_id``, ``site`` and ``product_id``; the result adds the
    ``holder`` and ``lock_type`` of each conflicting hold, each combination once.
    """
    h = holds.select("site", "product_id", F.col("transaction_id").alias("holder"), "lock_type")
    joined = demand_keys.join(h, ["site", "product_id"], "inner")
    return (joined.where(F.col("holder") != F.col("transaction_id"))
            .select("transaction_id", "site", "product_id", "holder", "lock_type").distinct())


def site_demand(routed: DataFrame) -> DataFrame:
    """An order's demand per site and product: amounts of its routed lines summed.

    A sum beyond 64 bits counts as the largest 64-bit number, which no stock can meet either.
    """
    return (routed.where(F.col("site").isNotNull())
            .groupBy("order_key", "transaction_id", "site", "product_id")
            .agg(F.least(F.sum(F.col("amount").cast("decimal(38,0)")), F.lit(LARGEST_AMOUNT)).cast("bigint").alias("amount")))


def id_claims(demand: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Let one order at most of those that share a transaction id be accepted.

    A shared id acts as one more product, in stock once, that each of its orders demands. Returns
    those rows of demand and of stock; their site name starts with a character that no site has.
    """
    # Few ids are shared, so they are found first and the other orders' rows never move again.
    shared = cut_lineage(demand.groupBy("transaction_id").agg(F.min("position").alias("first"), F.max("position").alias("last"))
                         .where("first < last").select("transaction_id"))
    product = [F.concat(F.lit("\0"), F.col("transaction_id")).alias("site"), F.lit(0).cast("bigint").alias("product_id")]
    return (demand.join(shared, "transaction_id", "left_semi").select(
                "order_key", "position", *product, F.lit(1).cast("bigint").alias("amount")).distinct(),
            shared.select(*product, F.lit(1).alias("inventory")))


def line_flags(routed: DataFrame, stock: DataFrame, holds: DataFrame) -> DataFrame:
    """Per order (``order_key``): which line-level failure reasons apply.

    ``stock`` is ``opening_stock`` output. Every line meets its product's stock and holds in place, so
    all flags but that of repeated lines come from one grouping.
    """
    keys = ["site", "product_id"]
    known = stock.select(*keys, F.lit(True).alias("known"))
    # Another order holds the product if the smallest or the largest holder is not this order.
    holders = holds.groupBy(*keys).agg(F.min("transaction_id").alias("first_holder"),
                                       F.max("transaction_id").alias("last_holder"))
    held = (F.col("first_holder") != F.col("transaction_id")) | (F.col("last_holder") != F.col("transaction_id"))
    per_line = routed.join(known, keys, "left").join(holders, keys, "left").groupBy("order_key").agg(
        F.max(F.col("site").isNull()).alias("unknown_category"),
        F.max(F.col("amount") < 1).alias("invalid_amount"),
        F.max(F.col("site").isNotNull() & F.col("known").isNull()).alias("unknown_product"),
        F.max(F.coalesce(held, F.lit(False))).alias("held"))
    dup = (routed.groupBy("order_key", "category_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
           .groupBy("order_key").agg(F.max(F.col("n") > 1).alias("duplicate_line")))
    return per_line.join(dup, "order_key")


def first_reason(index: DataFrame, flags: DataFrame, ledger: DataFrame) -> DataFrame:
    """``index`` with each order's first eligibility ``reason``, null if it may be admitted.

    ``index`` has one row per order file (``order_key``, ``transaction_id``, ``malformed``).
    ``already_applied`` means the id already has ledger rows; it counts as succeeded.
    """
    applied = ledger.where(F.col("transaction_id").isNotNull()).select("transaction_id").distinct() \
        .withColumn("applied", F.lit(True))
    joined = index.join(applied, "transaction_id", "left").join(flags, "order_key", "left")

    def flag(name):
        return F.coalesce(F.col(name), F.lit(False))

    reason = (F.when(flag("applied"), F.lit(REASON_ALREADY_APPLIED))
              .when(flag("malformed"), F.lit(REASON_MALFORMED))
              .when(flag("unknown_category"), F.lit(REASON_UNKNOWN_CATEGORY))
              .when(flag("invalid_amount"), F.lit(REASON_INVALID_AMOUNT))
              .when(flag("duplicate_line"), F.lit(REASON_DUPLICATE_LINE))
              .when(flag("unknown_product"), F.lit(REASON_UNKNOWN_PRODUCT))
              .when(flag("held"), F.lit(REASON_HELD)))
    return joined.select(*index.columns, reason.alias("reason"))
