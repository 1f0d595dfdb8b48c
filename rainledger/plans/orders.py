"""The order job over a folder of tables, and the queries built on it.

Inputs (``<name>.parquet`` in ``base_dir``): ``order_files`` (file_name, content),
``category_sites``, ``stock_levels``, ``ordered_products`` (the ledger), ``product_holds``
and ``audit_log``.

``OrderRun`` parses, routes, validates and admits every order once; its parts are
checkpointed so each query and each written table reuses them instead of recomputing the
admission rounds. Written tables go to a fresh run folder: inventory is written as a new
snapshot, never in place, and the ledger and audit trail are appended copies.
"""

from __future__ import annotations

import datetime
import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainledger.functions.ranking import global_rank, running_total_before
from rainledger.functions.scalars import utc_date
from rainledger.operators import admission, constraints, inventory, locks, orders
from rainledger.session import cut_lineage, new_run_dir, table_store
from rainledger.sources import order_files
from rainledger.sources.named_tables import NamedTable
from rainledger.sources.tables import publish, read_table


@dataclass
class OrderTables:
    """The input tables of one order run."""

    files: DataFrame
    category_sites: DataFrame
    stock_levels: DataFrame
    ledger: DataFrame
    holds: DataFrame


def load_order_tables(spark: SparkSession, base_dir: str) -> OrderTables:
    """The inputs of an order run from a folder of tables; order files keep only their
    name and text, so the scan reads nothing else."""
    return OrderTables(
        files=read_table(spark, base_dir, "order_files", ["file_name", "content"]),
        category_sites=read_table(spark, base_dir, "category_sites"),
        stock_levels=read_table(spark, base_dir, "stock_levels"),
        ledger=read_table(spark, base_dir, "ordered_products"),
        holds=read_table(spark, base_dir, "product_holds"),
    )


def constraint_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The four site tables whose declared rules the constraint reports check."""
    return {name: read_table(spark, base_dir, name)
            for name in ("stock_levels", "ordered_products", "product_holds", "audit_log")}


class OrderDecisions:
    """Every order file parsed, checked and admitted or turned away, in processing order."""

    def __init__(self, tables: OrderTables, logged_at: datetime.datetime | None = None,
                 max_rounds: int = admission.DEFAULT_MAX_ROUNDS):
        self.tables = tables
        self.logged_at = logged_at or datetime.datetime.now().replace(microsecond=0)
        self.max_rounds = max_rounds

    # Parsing and routing -------------------------------------------------------------
    @cached_property
    def parsed(self) -> order_files.ParsedOrders:
        return order_files.parse_orders(self.tables.files)

    @cached_property
    def status(self) -> DataFrame:
        """One row per order file: id, first problem and data line count."""
        return cut_lineage(self.parsed.status)

    @cached_property
    def index(self) -> DataFrame:
        """One row per order file with its processing position."""
        return global_rank(order_files.order_index(self.status), "order_key")

    @cached_property
    def max_position(self) -> int | None:
        """The largest processing position, which bounds every running total's rank."""
        return self.index.agg(F.max("position")).first()[0]

    @cached_property
    def lines(self) -> DataFrame:
        return self.parsed.lines

    @cached_property
    def routed(self) -> DataFrame:
        routed = orders.route_order_lines(self.lines, self.tables.category_sites)
        return cut_lineage(routed.withColumn("order_key", F.col("file_name")))

    @cached_property
    def stock(self) -> DataFrame:
        return cut_lineage(orders.opening_stock(self.tables.stock_levels))

    # Validation and admission --------------------------------------------------------
    @cached_property
    def reasons(self) -> DataFrame:
        flags = orders.line_flags(self.routed, self.stock, self.tables.holds)
        return cut_lineage(orders.first_reason(self.index, flags, self.tables.ledger))

    @cached_property
    def eligible_demand(self) -> DataFrame:
        eligible = self.reasons.where(F.col("reason").isNull()).select("order_key", "position")
        # Brought together by order first, the lines stay in place for the sums.
        demand = orders.site_demand(self.routed.join(eligible, "order_key", "left_semi"))
        return cut_lineage(demand.join(eligible, "order_key"))

    @cached_property
    def admission(self) -> admission.AdmissionResult:
        claims, single = orders.id_claims(self.eligible_demand)
        columns = ["order_key", "position", "site", "product_id", "amount"]
        demand, stock = self.demand_and_stock()
        return admission.admit_in_rounds(demand.select(*columns).unionByName(claims.select(*columns)),
                                         stock.unionByName(single), self.max_rounds)

    def demand_and_stock(self) -> tuple[DataFrame, DataFrame]:
        """Demand of the eligible orders, and the stock that they draw on."""
        return self.eligible_demand, self.stock

    @cached_property
    def outcomes(self) -> DataFrame:
        """transaction_id, order_key, status, reason: one row per order file."""
        joined = self.reasons.join(self.admission.decisions, "order_key", "left")
        applied = (joined.where("accepted").groupBy("transaction_id").agg(F.min("position").alias("applied_at")))
        joined = joined.join(applied, "transaction_id", "left")
        # Once an order is applied, every later file with its id is, whatever else is wrong with it.
        reason = F.when(F.col("position") > F.col("applied_at"), F.lit(orders.REASON_ALREADY_APPLIED)) \
            .when(F.col("reason").isNotNull(), F.col("reason")) \
            .when(F.col("accepted") == F.lit(False), F.lit(orders.REASON_INSUFFICIENT_STOCK))
        ok = reason.isNull() | (reason == F.lit(orders.REASON_ALREADY_APPLIED))
        status = F.when(ok, F.lit(orders.STATUS_SUCCEEDED)).otherwise(F.lit(orders.STATUS_FAILED))
        return cut_lineage(joined.select("transaction_id", "order_key", status.alias("status"), reason.alias("reason")))

    @cached_property
    def accepted_demand(self) -> DataFrame:
        """transaction_id, order_key, position, site, product_id, amount of accepted orders."""
        accepted = self.outcomes.where(F.col("reason").isNull()).select("order_key")
        return cut_lineage(self.eligible_demand.join(accepted, "order_key", "left_semi")
                           .select("transaction_id", "order_key", "position", "site", "product_id", "amount"))

    def ledger_after(self) -> DataFrame:
        ledger = inventory.append_ledger(self.tables.ledger, self.accepted_demand)
        return ledger.withColumn("amount", F.col("amount").cast("int"))  # no accepted amount exceeds its 32-bit stock


class OrderRun(OrderDecisions):
    """One run of the order job: every order's outcome and the tables it produces."""

    def closing_inventory(self) -> DataFrame:
        return inventory.closing_stock(self.stock, self.accepted_demand)

    def audit_rows(self) -> DataFrame:
        before = inventory.stock_before(self.accepted_demand, self.stock, max_rank=self.max_position)
        return inventory.audit_trail(before, self.logged_at)

    def reconciliation(self) -> DataFrame:
        """Per stock product: opening, accepted demand, closing, accepted orders, and
        insufficient-stock orders whose demand for it exceeded what was left at their turn."""
        judged = (self.outcomes.where(F.col("reason").isNull() | (F.col("reason") == orders.REASON_INSUFFICIENT_STOCK))
                  .select("order_key", F.col("reason").isNull().alias("acc")))
        both = cut_lineage(self.eligible_demand.join(judged, "order_key").select(
            "position", "site", "product_id", "amount", "acc", F.when(F.col("acc"), F.col("amount")).otherwise(F.lit(0)).alias("taken")))
        ahead = running_total_before(both, ["site", "product_id"], "position", "taken", "ahead",
                                     max_rank=self.max_position)
        left = ahead.join(self.stock, ["site", "product_id"], "left")
        exceeded = ~F.col("acc") & (F.col("inventory").isNull() | (F.col("amount") > F.col("inventory") - F.col("ahead")))
        per_product = left.groupBy("site", "product_id").agg(
            F.sum(F.when(F.col("acc"), F.col("amount")).otherwise(0)).cast("bigint").alias("accepted_amount"),
            F.sum(F.when(F.col("acc"), 1).otherwise(0)).cast("bigint").alias("accepted_orders"),
            F.sum(F.when(exceeded, 1).otherwise(0)).cast("bigint").alias("stock_rejections"))
        joined = self.stock.join(per_product, ["site", "product_id"], "left")
        accepted_amount = F.coalesce(F.col("accepted_amount"), F.lit(0)).cast("bigint")
        return joined.select(
            "site", "product_id", F.col("inventory").alias("opening"), accepted_amount.alias("accepted_amount"),
            (F.col("inventory") - accepted_amount).cast("int").alias("closing"),
            F.coalesce(F.col("accepted_orders"), F.lit(0)).cast("bigint").alias("accepted_orders"),
            F.coalesce(F.col("stock_rejections"), F.lit(0)).cast("bigint").alias("stock_rejections"))

    def demand_pressure(self) -> DataFrame:
        """Per stock product with eligible demand: opening stock, the demand of all eligible
        orders, the part accepted, and the eligible orders and those turned away for stock.

        Demand beyond 64 bits counts as the largest 64-bit number."""
        reason = F.col("reason")
        judged = self.outcomes.where(reason.isNull() | (reason != orders.REASON_ALREADY_APPLIED)).select("order_key", "reason")
        per_product = self.eligible_demand.join(judged, "order_key").groupBy("site", "product_id").agg(
            F.sum(F.col("amount").cast("decimal(38,0)")).alias("eligible_amount"),
            F.sum(F.when(reason.isNull(), F.col("amount")).otherwise(0)).cast("bigint").alias("accepted_amount"),
            F.count(F.lit(1)).alias("eligible_orders"),
            F.count(F.when(reason == orders.REASON_INSUFFICIENT_STOCK, 1)).alias("turned_away_orders"))
        return (per_product.join(self.stock, ["site", "product_id"], "inner")
                .select("site", "product_id", F.col("inventory").alias("opening"),
                        F.least("eligible_amount", F.lit(orders.LARGEST_AMOUNT)).cast("bigint").alias("eligible_amount"),
                        "accepted_amount", "eligible_orders", "turned_away_orders",
                        F.try_divide(F.col("eligible_amount").cast("double"), F.col("inventory").cast("double"))
                        .alias("demand_to_stock")))

    def failure_summary(self) -> DataFrame:
        counts = self.index.select("order_key", "line_count")
        return (self.outcomes.join(counts, "order_key")
                .groupBy("status", "reason")
                .agg(F.count(F.lit(1)).alias("orders"), F.sum("line_count").cast("bigint").alias("lines")))

    def write(self, run_dir: str) -> dict[str, str]:
        """Write outcomes, the new inventory snapshot, the ledger and the audit trail.

        The site tables are partitioned by ``site``, so a later read of one site's stock or
        ledger prunes the other folders; read them back with ``read_site_table``.
        """
        paths = {name: os.path.join(run_dir, name)
                 for name in ("order_outcomes", "stock_levels", "ordered_products", "audit_trail")}
        self.outcomes.write.mode("overwrite").parquet(paths["order_outcomes"])
        self.closing_inventory().write.mode("overwrite").partitionBy("site").parquet(paths["stock_levels"])
        self.ledger_after().write.mode("overwrite").partitionBy("site").parquet(paths["ordered_products"])
        # The audit table only grows: a rerun appends nothing, since applied orders log nothing.
        self.audit_rows().write.mode("append").partitionBy("site").parquet(paths["audit_trail"])
        return paths


class DailyOrderRun(OrderDecisions):
    """Many days of orders in one run: every day restocks all sites, then takes that day's files.

    ``tables.files`` also has ``arrived``. Restocking sets stock and never adds to it, so what a
    restocked product has left in the evening is of no account in the morning: each day's stock of it
    is a product of its own. All other stock carries over. So no day waits for the one before, and all
    days are admitted together.
    """

    @cached_property
    def index(self) -> DataFrame:
        """Order files with their day, by day and then by file name."""
        days = self.tables.files.select(F.col("file_name").alias("order_key"), utc_date(F.col("arrived")).alias("order_date"))
        turns = order_files.order_index(self.status).join(days, "order_key")
        return global_rank(turns.withColumn("turn", F.struct("order_date", "order_key")), "turn").drop("turn")

    @cached_property
    def renewed(self) -> DataFrame:
        """Products set to their target every morning, at the sites where no hold forbids it."""
        restocked = inventory.restock(self.tables.category_sites, self.tables.stock_levels, self.tables.holds)
        return cut_lineage(restocked.where(~F.col("blocked")))

    @cached_property
    def stock(self) -> DataFrame:
        """Stock after the first morning's restocking."""
        return cut_lineage(orders.opening_stock(inventory.restocked_snapshot(self.tables.stock_levels, self.renewed)))

    def demand_and_stock(self) -> tuple[DataFrame, DataFrame]:
        keys = inventory.STOCK_KEYS
        targets = self.renewed.select(*keys, F.col("inventory").alias("target"))
        demand = (self.eligible_demand.join(self.index.select("order_key", "order_date"), "order_key").join(targets, keys, "left"))
        # No site has such a name, as none starts with this character.
        daily = F.concat(F.lit("\1"), F.col("order_date").cast("string"), F.lit(" "), F.col("site"))
        demand = demand.withColumn("site", F.when(F.col("target").isNull(), F.col("site")).otherwise(daily))
        shelves = demand.where(F.col("target").isNotNull()).select(*keys, F.col("target").alias("inventory")).distinct()
        return demand, self.stock.unionByName(shelves)

    def closing_inventory(self) -> DataFrame:
        """Stock after the last day: of restocked products only that day's orders count."""
        last = self.index.agg(F.max("order_date")).first()[0]
        earlier = self.index.where(F.col("order_date") < F.lit(last)).select("order_key")
        keys = inventory.STOCK_KEYS
        renewed = self.accepted_demand.join(self.renewed.select(*keys), keys, "left_semi").join(earlier, "order_key", "left_anti")
        others = self.accepted_demand.join(self.renewed.select(*keys), keys, "left_anti")
        return inventory.closing_stock(self.stock, renewed.unionByName(others.select(*renewed.columns)))

    def daily_outcomes(self) -> DataFrame:
        return self.outcomes.join(self.index.select("order_key", "order_date"), "order_key").select(
            "order_date", "order_key", "transaction_id", "status", "reason")


# Schemas of the site tables an order run writes, for reading them back: a site name that
# looks like a number must stay a string, which partition discovery alone would not ensure.
SITE_TABLE_SCHEMAS = {
    "stock_levels": "site string, product_id bigint, inventory int",
    "ordered_products": "site string, transaction_id string, product_id bigint, amount int",
    "audit_trail": ("site string, transaction_id string, product_id bigint, step int, relation string, "
                    "action string, amount int, inventory_before int, inventory_after int, logged_at timestamp"),
}


def read_site_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A site table written by ``OrderRun.write``, with its declared column types and order."""
    schema = SITE_TABLE_SCHEMAS[name]
    columns = [part.strip().split(" ")[0] for part in schema.split(",")]
    return spark.read.schema(schema).parquet(path).select(*columns)


def _run(spark: SparkSession, base_dir: str) -> OrderRun:
    return OrderRun(load_order_tables(spark, base_dir))


# Queries -------------------------------------------------------------------------------

def process_order_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole order job, write its tables, and return each order file's outcome."""
    run = _run(spark, base_dir)
    paths = run.write(new_run_dir(spark, "orders"))
    return spark.read.parquet(paths["order_outcomes"])


def process_order_folder(spark: SparkSession, order_dir: str, base_dir: str) -> DataFrame:
    """The order job over a directory of order files (every file, empty ones included),
    with stock, ledger, holds and categories from ``base_dir``; returns each file's outcome."""
    tables = load_order_tables(spark, base_dir)
    tables.files = order_files.read_order_directory(spark, order_dir)
    paths = OrderRun(tables).write(new_run_dir(spark, "orders"))
    return spark.read.parquet(paths["order_outcomes"])


def rerun_order_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the job, then run it again on the same files with the first run's ledger and
    stock snapshot as inputs; returns the second run's outcomes."""
    first = _run(spark, base_dir)
    paths = first.write(new_run_dir(spark, "orders"))
    tables = load_order_tables(spark, base_dir)
    tables.ledger = read_site_table(spark, paths["ordered_products"], "ordered_products")
    tables.stock_levels = read_site_table(spark, paths["stock_levels"], "stock_levels")
    second = OrderRun(tables, logged_at=first.logged_at)
    paths2 = second.write(new_run_dir(spark, "orders"))
    return spark.read.parquet(paths2["order_outcomes"])


def daily_order_cycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Restock and process the order files day by day; writes the closing stock and the ledger,
    and returns each order file's outcome with its day."""
    tables = load_order_tables(spark, base_dir)
    tables.files = read_table(spark, base_dir, "order_files", ["file_name", "content", "arrived"])
    run, run_dir = DailyOrderRun(tables), new_run_dir(spark, "daily-orders")
    publish(run.closing_inventory(), os.path.join(run_dir, "stock_levels"), ["site"])
    publish(run.ledger_after(), os.path.join(run_dir, "ordered_products"), ["site"])
    return publish(run.daily_outcomes(), os.path.join(run_dir, "order_outcomes"))


def admit_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Demand of accepted orders, one row per order and site-product."""
    return _run(spark, base_dir).accepted_demand.select(
        "transaction_id", "order_key", "site", "product_id", F.col("amount").cast("bigint").alias("amount"))


def closing_inventory(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Stock after the run, written as the table's new snapshot."""
    table = NamedTable(spark, store or table_store(spark, base_dir), "stock_levels")
    return table.replace(_run(spark, base_dir).closing_inventory())


def ledger_after_orders(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Append the accepted orders' rows to the ledger table; returns the whole ledger.

    A first run starts the table with the opening ledger. A repeated run adds nothing.
    """
    table, run = NamedTable(spark, store or table_store(spark, base_dir), "ordered_products"), _run(spark, base_dir)
    if not table.exists():
        table.replace(run.tables.ledger.select("site", "transaction_id", "product_id", F.col("amount").cast("int").alias("amount")))
    return table.append(run.accepted_demand.select("site", "transaction_id", "product_id", "amount"), inventory.LEDGER_KEYS)


def order_audit_trail(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Append the audit rows of the run's applied changes to the audit table, and return it.

    Changes that are already logged are not logged again.
    """
    table = NamedTable(spark, store or table_store(spark, base_dir), "audit_trail")
    return table.append(_run(spark, base_dir).audit_rows(), [*inventory.LEDGER_KEYS, "step"])


def inventory_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock conservation per product: opening, accepted demand, closing and rejections."""
    return _run(spark, base_dir).reconciliation()


def product_demand_pressure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site and product: eligible demand against opening stock, and how much was turned away."""
    return _run(spark, base_dir).demand_pressure()


def order_failure_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and their lines per outcome status and reason."""
    return _run(spark, base_dir).failure_summary()


def read_order_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines of every well-formed file."""
    files = read_table(spark, base_dir, "order_files", ["file_name", "content"])
    return order_files.parse_orders(files).lines


def malformed_order_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write files that cannot be read as orders to a quarantine table and return them."""
    files = read_table(spark, base_dir, "order_files", ["file_name", "content"])
    target = os.path.join(new_run_dir(spark, "quarantine"), "malformed_order_files")
    return publish(order_files.malformed_order_files(order_files.parse_orders(files).status), target)


def order_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order file with its 1-based processing position by file name."""
    files = read_table(spark, base_dir, "order_files", ["file_name"])
    keyed = files.select(F.col("file_name").alias("order_key"),
                         order_files.transaction_id_of(F.col("file_name")).alias("transaction_id"))
    return global_rank(keyed, "order_key").select("order_key", "transaction_id", "position")


def route_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines with the site owning their category (null when unknown)."""
    return orders.route_order_lines(read_order_files(spark, base_dir), read_table(spark, base_dir, "category_sites"))


def products_ordered_together(spark: SparkSession, base_dir: str, least_orders: int = 3) -> DataFrame:
    """Products that orders often combine, to decide what belongs at one site."""
    lines = route_order_lines(spark, base_dir).select("file_name", "site", "product_id")
    return orders.products_ordered_together(cut_lineage(lines), least_orders)


def order_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amount and line count per order, category and product."""
    return orders.order_demand(read_order_files(spark, base_dir))


def order_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct categories of each order."""
    return orders.order_categories(read_order_files(spark, base_dir))


def check_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each routed line judged alone against its product's opening stock."""
    stock = orders.opening_stock(read_table(spark, base_dir, "stock_levels"))
    return orders.check_stock(route_order_lines(spark, base_dir), stock)


def screen_holds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines' products held by another transaction, with holder and lock type."""
    routed = route_order_lines(spark, base_dir).where(F.col("site").isNotNull())
    keys = routed.select("transaction_id", "site", "product_id").distinct()
    return orders.hold_conflicts(keys, read_table(spark, base_dir, "product_holds"))


def _candidate_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Demand per site and product of orders with ledger rows that pass the line checks."""
    routed = route_order_lines(spark, base_dir).withColumn("order_key", F.col("file_name"))
    ledger = read_table(spark, base_dir, "ordered_products")
    applied = ledger.select("transaction_id").where(F.col("transaction_id").isNotNull()).distinct()
    bad = (routed.groupBy("order_key", "category_id", "product_id").agg(F.count(F.lit(1)).alias("n"),
                                                                       F.max(F.col("site").isNull()).alias("nosite"),
                                                                       F.max(F.col("amount") < 1).alias("low"))
           .where((F.col("n") > 1) | F.col("nosite") | F.col("low")).select("order_key").distinct())
    candidates = routed.join(applied, "transaction_id", "left_semi").join(bad, "order_key", "left_anti")
    return orders.site_demand(candidates)


def pending_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    """(transaction, site) pairs that accepted orders still owe to the ledger."""
    pending = inventory.pending_sites(_candidate_demand(spark, base_dir), read_table(spark, base_dir, "ordered_products"))
    return pending.select("transaction_id", "site").distinct()


def replay_pending_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the pending sites' lines without stock checks; writes the ledger, inventory
    snapshot and audit rows, and returns the replayed rows."""
    ledger = read_table(spark, base_dir, "ordered_products")
    stock_levels = read_table(spark, base_dir, "stock_levels")
    stock = orders.opening_stock(stock_levels)
    pending = cut_lineage(inventory.pending_sites(_candidate_demand(spark, base_dir), ledger))
    replayed = inventory.replay(pending, stock)
    run_dir = new_run_dir(spark, "replay")
    out = publish(replayed, os.path.join(run_dir, "replayed"))
    inventory.append_ledger(ledger, pending).write.mode("overwrite").parquet(os.path.join(run_dir, "ordered_products"))
    inventory.closing_stock(stock, pending).write.mode("overwrite").parquet(os.path.join(run_dir, "stock_levels"))
    ranked = global_rank(pending.select("order_key").distinct(), "order_key")
    before = inventory.stock_before(pending.join(ranked, "order_key"), stock)
    at = datetime.datetime.now().replace(microsecond=0)
    inventory.audit_trail(before, at).write.mode("append").parquet(os.path.join(run_dir, "audit_trail"))
    return out


def restock_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Set products 1 to 13 to their targets at every unblocked site; writes the new stock
    snapshot and the audit rows, and returns one row per site and target product."""
    sites = read_table(spark, base_dir, "category_sites")
    stock_levels = read_table(spark, base_dir, "stock_levels")
    holds = read_table(spark, base_dir, "product_holds")
    restocked = cut_lineage(inventory.restock(sites, stock_levels, holds))
    run_dir = new_run_dir(spark, "restock")
    inventory.restocked_snapshot(stock_levels, restocked).write.mode("overwrite") \
        .parquet(os.path.join(run_dir, "stock_levels"))
    at = datetime.datetime.now().replace(microsecond=0)
    inventory.restock_audit(restocked, inventory.DEFAULT_RESTOCKER, at).write.mode("append") \
        .parquet(os.path.join(run_dir, "audit_trail"))
    return restocked.select("site", "product_id", "inventory", "changed")


def audit_log_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock and ordered amounts rebuilt from logged statements, beside the stock and ledger tables."""
    return inventory.reconcile_log(*(read_table(spark, base_dir, name) for name in ("audit_log", "stock_levels", "ordered_products")))


def unlocked_stock_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged stock and ledger changes made without the product's lock, or under another's."""
    return locks.unlocked_changes(read_table(spark, base_dir, "audit_log"))


def primary_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key values held by more than one row, or with a null part, per site table."""
    return constraints.primary_key_violations(constraint_tables(spark, base_dir))


def foreign_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger, hold and audit rows naming a product without a stock row at their site."""
    return constraints.foreign_key_violations(constraint_tables(spark, base_dir))


def check_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows breaking a declared value or length rule, counted per table, rule and site."""
    return constraints.check_violations(constraint_tables(spark, base_dir))


def delete_products_cascade(spark: SparkSession, base_dir: str, products: DataFrame | None = None) -> DataFrame:
    """Delete products (default: those with a stock row of 0 units) from the four tables,
    write the pruned tables, and return rows removed and left per table and site."""
    tables = constraint_tables(spark, base_dir)
    doomed = cut_lineage(products if products is not None else constraints.empty_stock_products(tables["stock_levels"]))
    pruned = constraints.delete_products(tables, doomed)
    run_dir = new_run_dir(spark, "delete")
    written = {name: publish(df, os.path.join(run_dir, name)) for name, df in pruned.items()}
    return constraints.deletion_counts(tables, written)


# SQL statements of what the queries above return, for DuckDB over the same tables
# registered as views under their names. Tests compare each query with its statement.

_PARSED_FILES_SQL = """
WITH f AS (
  SELECT file_name, left(file_name, greatest(length(file_name) - 4, 0)) AS transaction_id,
         list_filter(list_transform(string_split(regexp_replace(content, '^\\x{FEFF}', ''), chr(10)),
                                    lambda x: regexp_replace(x, '\\r$', '')),
                     lambda x: NOT regexp_full_match(x, '[ \\t]*')) AS lines
  FROM order_files
), h AS (
  SELECT *, string_split(lines[1], ',') AS header,
         list_transform(lines[2:], lambda x: len(string_split(x, ',')) = 3
            AND len(list_filter(string_split(x, ','), lambda y: regexp_full_match(trim(y, ' '), '[+-]?[0-9]+')
                                                        AND TRY_CAST(trim(y, ' ') AS BIGINT) IS NOT NULL)) = 3) AS ok
  FROM f
)
SELECT file_name, transaction_id, lines[2:] AS data,
       CASE WHEN len(lines) = 0 THEN 'empty'
            WHEN len(header) <> 3 OR list_sort(header) <> ['amount', 'categoryID', 'productID'] THEN 'bad_header'
            WHEN list_position(ok, false) IS NOT NULL THEN 'bad_line' END AS problem,
       CAST(list_position(ok, false) AS INTEGER) AS bad_line_no,
       list_position(header, 'categoryID') AS pc, list_position(header, 'productID') AS pp,
       list_position(header, 'amount') AS pa
FROM h
"""

ORDER_LINES_SQL = f"""
SELECT file_name, transaction_id, CAST(line_no AS INTEGER) AS line_no,
       CAST(trim(string_split(line, ',')[pc], ' ') AS BIGINT) AS category_id,
       CAST(trim(string_split(line, ',')[pp], ' ') AS BIGINT) AS product_id,
       CAST(trim(string_split(line, ',')[pa], ' ') AS BIGINT) AS amount
FROM (SELECT *, unnest(data) AS line, generate_subscripts(data, 1) AS line_no
      FROM ({_PARSED_FILES_SQL}) WHERE problem IS NULL)
"""

MALFORMED_ORDER_FILES_SQL = f"""
SELECT file_name, transaction_id, problem, CASE WHEN problem = 'bad_line' THEN bad_line_no END AS line_no
FROM ({_PARSED_FILES_SQL}) WHERE problem IS NOT NULL
"""

ORDER_SEQUENCE_SQL = """
SELECT file_name AS order_key, left(file_name, greatest(length(file_name) - 4, 0)) AS transaction_id,
       CAST(row_number() OVER (ORDER BY file_name) AS BIGINT) AS position
FROM order_files
"""

ROUTED_ORDER_LINES_SQL = f"""
SELECT l.*, c.site FROM ({ORDER_LINES_SQL}) l LEFT JOIN category_sites c ON l.category_id = c.category_id
"""

PRODUCTS_TOGETHER_SQL = f"""
WITH i AS (SELECT DISTINCT file_name, site, product_id FROM ({ROUTED_ORDER_LINES_SQL}) WHERE site IS NOT NULL),
n AS (SELECT site, product_id, count(*) AS n FROM i GROUP BY site, product_id)
SELECT a.site AS site_a, a.product_id AS product_a, b.site AS site_b, b.product_id AS product_b, count(*) AS orders,
       any_value(na.n) AS orders_a, any_value(nb.n) AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT file_name) FROM i) / (any_value(na.n)::DOUBLE * any_value(nb.n)) AS lift
FROM i a JOIN i b ON a.file_name = b.file_name AND (a.site < b.site OR a.site = b.site AND a.product_id < b.product_id)
JOIN n na ON na.site = a.site AND na.product_id = a.product_id
JOIN n nb ON nb.site = b.site AND nb.product_id = b.product_id
GROUP BY ALL HAVING count(*) >= 3
"""

UNLOCKED_CHANGES_SQL = """
WITH s AS (
  SELECT site, product_id, transaction_id, row_id, lower(action) AS action,
         lead(row_id) OVER (PARTITION BY site, product_id, transaction_id ORDER BY row_id) AS until
  FROM audit_log WHERE lower(relation) = 'locks' AND lower(action) IN ('insert', 'delete')
   AND transaction_id IS NOT NULL AND product_id IS NOT NULL
), c AS (
  SELECT * FROM audit_log WHERE product_id IS NOT NULL
   AND (lower(relation) = 'productsinventory' AND lower(action) IN ('update', 'insert')
        OR lower(relation) = 'productsordered' AND lower(action) = 'insert')
), h AS (
  SELECT c.site, c.row_id, c.relation, c.transaction_id, c.product_id,
         coalesce(bool_or(s.transaction_id = c.transaction_id), false) AS own_lock,
         count(s.transaction_id) FILTER (WHERE s.transaction_id IS DISTINCT FROM c.transaction_id) AS other_locks
  FROM c LEFT JOIN s ON s.site = c.site AND s.product_id = c.product_id AND s.action = 'insert'
   AND s.row_id < c.row_id AND (s.until IS NULL OR s.until > c.row_id)
  GROUP BY ALL
)
SELECT * FROM h WHERE NOT own_lock OR other_locks > 0
"""

ORDER_DEMAND_SQL = f"""
SELECT transaction_id, category_id, product_id, min(amount) AS amount, count(*) AS lines
FROM ({ORDER_LINES_SQL}) GROUP BY transaction_id, category_id, product_id
"""

ORDER_CATEGORIES_SQL = f"SELECT DISTINCT transaction_id, category_id FROM ({ORDER_LINES_SQL})"

_OPENING_STOCK_SQL = "SELECT site, product_id, max(inventory) AS inventory FROM stock_levels GROUP BY site, product_id"

LINE_STOCK_CHECK_SQL = f"""
SELECT r.file_name, r.line_no, r.transaction_id, r.site, r.product_id, r.amount,
       coalesce(s.inventory >= r.amount, false) AS in_stock
FROM ({ROUTED_ORDER_LINES_SQL}) r
LEFT JOIN ({_OPENING_STOCK_SQL}) s ON r.site = s.site AND r.product_id = s.product_id
WHERE r.site IS NOT NULL
"""

HOLD_CONFLICTS_SQL = f"""
SELECT DISTINCT r.transaction_id, r.site, r.product_id, h.transaction_id AS holder, h.lock_type
FROM ({ROUTED_ORDER_LINES_SQL}) r
JOIN product_holds h ON r.site = h.site AND r.product_id = h.product_id
WHERE r.site IS NOT NULL AND h.transaction_id <> r.transaction_id
"""

PENDING_COMMITS_SQL = f"""
WITH r AS (SELECT * FROM ({ROUTED_ORDER_LINES_SQL})),
bad AS (
  SELECT DISTINCT file_name FROM r GROUP BY file_name, category_id, product_id
  HAVING count(*) > 1 OR bool_or(site IS NULL) OR bool_or(amount < 1)
),
cand AS (
  SELECT * FROM r
  WHERE transaction_id IN (SELECT transaction_id FROM ordered_products WHERE transaction_id IS NOT NULL)
    AND file_name NOT IN (SELECT file_name FROM bad)
)
SELECT DISTINCT transaction_id, site FROM cand c
WHERE NOT EXISTS (SELECT 1 FROM ordered_products o WHERE o.site = c.site AND o.transaction_id = c.transaction_id)
"""

_KEY_TEXT = "coalesce(CAST({} AS VARCHAR), 'null')"


def _pk_part(table: str, cols: list[str]) -> str:
    text = " || '|' || ".join(_KEY_TEXT.format(c) for c in cols)
    any_null = " OR ".join(f"{c} IS NULL" for c in cols)
    return (f"SELECT '{table}' AS table_name, {text} AS key_text, count(*) AS n FROM {table} "
            f"GROUP BY {', '.join(cols)} HAVING count(*) > 1 OR bool_or({any_null})")


PRIMARY_KEY_VIOLATIONS_SQL = f"""
SELECT table_name, key_text, CAST(sum(n) AS BIGINT) AS rows FROM (
  {_pk_part('stock_levels', ['site', 'product_id'])}
  UNION ALL {_pk_part('ordered_products', ['site', 'transaction_id', 'product_id'])}
  UNION ALL {_pk_part('product_holds', ['site', 'transaction_id', 'product_id', 'lock_type'])}
  UNION ALL {_pk_part('audit_log', ['site', 'row_id'])}
) GROUP BY table_name, key_text
"""


def _fk_part(table: str) -> str:
    return (f"SELECT '{table}' AS table_name, site, product_id, count(*) AS rows FROM {table} t "
            f"WHERE product_id IS NOT NULL AND site IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM stock_levels s WHERE s.site = t.site AND s.product_id = t.product_id) "
            f"GROUP BY site, product_id")


FOREIGN_KEY_VIOLATIONS_SQL = " UNION ALL ".join(_fk_part(t) for t in ("ordered_products", "product_holds", "audit_log"))


def _rule(table: str, rule: str, broken: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{rule}' AS rule, site, count(*) AS violations FROM {table} "
            f"WHERE coalesce({broken}, false) GROUP BY site")


CHECK_VIOLATIONS_SQL = " UNION ALL ".join([
    _rule("audit_log", "relation_allowed", "lower(relation) NOT IN ('productsinventory', 'locks', 'productsordered')"),
    _rule("audit_log", "action_allowed", "lower(action) NOT IN ('read', 'update', 'delete', 'insert')"),
    _rule("product_holds", "lock_type_allowed", "lower(lock_type) NOT IN ('read', 'write')"),
    _rule("ordered_products", "transaction_id_length", "length(transaction_id) > 30"),
    _rule("product_holds", "transaction_id_length", "length(transaction_id) > 30"),
    _rule("audit_log", "transaction_id_length", "length(transaction_id) > 30"),
    _rule("audit_log", "relation_length", "length(relation) > 17"),
    _rule("audit_log", "action_length", "length(action) > 6"),
    _rule("audit_log", "record_length", "length(record) > 2500"),
    _rule("product_holds", "lock_type_length", "length(lock_type) > 5"),
    _rule("stock_levels", "inventory_nonnegative", "inventory < 0"),
    _rule("ordered_products", "amount_positive", "amount < 1"),
])

RESTOCKED_INVENTORY_SQL = """
WITH sites AS (
  SELECT DISTINCT c.site,
         EXISTS (SELECT 1 FROM product_holds h WHERE h.site = c.site AND h.product_id BETWEEN 1 AND 13
                 AND h.transaction_id <> 'restock-1') AS blocked
  FROM category_sites c
), opening AS (
  SELECT site, product_id, max(inventory) AS opening FROM stock_levels WHERE product_id BETWEEN 1 AND 13
  GROUP BY site, product_id
)
SELECT t.site, t.product_id, CAST(CASE WHEN t.blocked THEN o.opening ELSE t.target END AS INTEGER) AS inventory,
       o.site IS NULL OR (CASE WHEN t.blocked THEN o.opening ELSE t.target END) IS DISTINCT FROM o.opening AS changed
FROM (SELECT site, blocked, product_id, CASE WHEN product_id = 1 THEN 48 ELSE 41 END AS target
      FROM (SELECT site, blocked, unnest(range(CAST(1 AS BIGINT), 14)) AS product_id FROM sites)) t
LEFT JOIN opening o ON o.site = t.site AND o.product_id = t.product_id
WHERE NOT t.blocked OR o.site IS NOT NULL
"""
