"""Branch sales jobs over a source folder holding the branch extracts, the
sales staff, the product list and the central customer store.

``ConsolidationLoad`` appends to three central tables in batches. The batch's
order list (``site``, source id) is written first; customers, orders and then
lines go to the batch's own partition; a commit marker comes last. A stopped
run is redone in place, and an order already committed is never loaded again.

The stored tables may gain columns: :data:`STORED` declares them, and batches
written before a column was there show null in it.
"""

from __future__ import annotations

import datetime as dt
import functools
import operator
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import ntz_lit
from millrace.operators.components import connected_groups
from millrace.operators.stats import corr_matrix
from millrace.plans import sales as sl
from millrace.session import materialize, work_dir
from millrace.sources.tables import batches_of_day, read_or_none, read_table, write_batch


# Stored tables with their columns. A new column goes here; stored batches needn't be rewritten.
STORED = {
    "orders": (
        "orderid long, custid long, sellerid int, odate date, ototal decimal(18,2), delsatisfac int, txid long, "
        "tx_ingesttimestamp timestamp_ntz, site string, promisedate date"
    ),
    "lines": (
        "olid long, orderid long, productid int, lineqty int, lineprice decimal(18,2), linetotal decimal(18,2), "
        "promisedate date, builtdate date"
    ),
    "customers": (
        "custid long, custfname string, custlname string, custphone string, custemail string, custstate string, "
        "contactpref string, pmtid string, addedstamp timestamp_ntz, first_site string"
    ),
    "rejected": "kind string, site string, orderid long, detail string, reasons array<string>",
    "commits": "committed_at timestamp_ntz, max_orderid long, max_olid long",
}


class SalesSources:
    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark, self.dir = spark, source_dir

    def __getattr__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.dir, name)


def _default_ts(run_ts):
    return run_ts or dt.datetime.now().replace(microsecond=0)


def plan(spark: SparkSession, source_dir: str, run_ts=None, numbered: bool = True) -> sl.Consolidation:
    """The consolidation of the given extracts into empty central order tables."""
    s = SalesSources(spark, source_dir)
    return sl.consolidate(
        s.branch_orders, s.branch_lines, s.sales_staff, s.product_list, s.central_customers, _default_ts(run_ts),
        numbered=numbered,
    )


def rejections(src: SalesSources) -> DataFrame:
    """Branch orders and lines that can't be loaded, with reasons."""
    checked = sl.checked_orders(sl.branch_orders(src.branch_orders), src.sales_staff)
    return sl.rejections(checked, src.branch_lines.distinct(), src.product_list)


class ConsolidationLoad:
    """Append consolidated customers, orders and lines under ``targets``.

    Only orders dated from ``since`` on and before ``until`` are loaded, where these
    are given. Refused orders and lines are kept in ``rejected``, each once.
    """

    def __init__(self, spark: SparkSession, source_dir: str, targets: str, run_ts=None,
                 until: dt.date | None = None, since: dt.date | None = None):
        self.spark, self.since, self.until = spark, since, until
        self.src = SalesSources(spark, source_dir)
        self.root = targets.rstrip("/")
        self.run_ts = _default_ts(run_ts)
        self.batch_id: int | None = None

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _batch_ids(self, name: str) -> set[int]:
        df = read_or_none(self.spark, self._path(name))
        if df is None or "batch_id" not in df.columns:
            return set()
        return {r[0] for r in df.select("batch_id").distinct().collect()}

    def committed(self, name: str) -> DataFrame:
        """A stored table as its committed batches hold it, with all declared columns and ``batch_id``."""
        schema = f"{STORED[name]}, batch_id long"
        done = sorted(self._batch_ids("commits"))
        df = read_or_none(self.spark, self._path(name), schema) if done else None
        return self.spark.createDataFrame([], schema) if df is None else df.filter(F.col("batch_id").isin(done))

    def _last_key(self, column: str) -> int:
        """Largest key of committed batches, from the commit markers."""
        return self.committed("commits").agg(F.coalesce(F.max(column), F.lit(0))).first()[0]

    @cached_property
    def checked(self) -> DataFrame:
        """The branch orders in question, examined and written once a run."""
        orders = self.src.branch_orders
        if self.since is not None:
            orders = orders.filter(F.col("odate") >= F.lit(self.since))
        if self.until is not None:
            orders = orders.filter(F.col("odate") < F.lit(self.until))
        return materialize(sl.checked_orders(sl.branch_orders(orders), self.src.sales_staff))

    def plan_batch(self) -> bool:
        """Pick this run's batch and record its orders; False if no order is left to load."""
        manifests = self._batch_ids("manifest")
        pending = sorted(manifests - self._batch_ids("commits"))
        if pending:
            self.batch_id = pending[0]
            return True
        stored = self.committed("orders").select("site", F.col("txid").alias("orderid"))
        valid = self.checked.filter(F.size("_reasons") == 0).select("site", "orderid")
        todo = valid.join(stored, ["site", "orderid"], "left_anti")
        if todo.limit(1).count() == 0:
            return False
        self.batch_id = max(manifests, default=0) + 1
        write_batch(todo, self._path("manifest"), self.batch_id)
        return True

    def batch(self) -> sl.Consolidation:
        """Customers and orders of the planned batch."""
        manifest = self.spark.read.parquet(f"{self._path('manifest')}/batch_id={self.batch_id}")
        last_order = self._last_key("max_orderid")
        return sl.consolidate_checked(
            self.checked.join(manifest, ["site", "orderid"], "left_semi"), self.src.branch_lines, self.src.product_list,
            self.src.central_customers, self.run_ts, added_customers=self.committed("customers"),
            order_start=last_order + sl.KEY_GAP if last_order else 1, with_lines=False,
        )

    def write_customers(self, c: sl.Consolidation) -> None:
        write_batch(c.customers.withColumnRenamed("_first_site", "first_site"), self._path("customers"), self.batch_id)

    def write_orders(self, c: sl.Consolidation) -> None:
        write_batch(c.orders.withColumnRenamed("_promisedate", "promisedate"), self._path("orders"), self.batch_id)

    def write_lines(self) -> None:
        # Lines attach to the orders as written, so the ids match exactly.
        orders = self.spark.read.parquet(f"{self._path('orders')}/batch_id={self.batch_id}").withColumnRenamed(
            "promisedate", "_promisedate"
        )
        lines = sl.attach_lines(
            orders, self.src.branch_lines, self.src.product_list, line_start=self._last_key("max_olid") + 1
        )
        write_batch(lines, self._path("lines"), self.batch_id)

    def write_rejected(self) -> None:
        """Refused orders and lines that no earlier batch has stored."""
        found = sl.rejections(self.checked, self.src.branch_lines.distinct(), self.src.product_list)
        stored = self.committed("rejected").drop("batch_id")
        write_batch(found.join(stored, rejected_as(found, stored), "left_anti"), self._path("rejected"), self.batch_id)

    def _batch_max(self, name: str, key: str) -> int:
        part = self.spark.read.parquet(f"{self._path(name)}/batch_id={self.batch_id}")
        top = part.agg(F.max(key)).first()[0]
        return self._last_key(f"max_{key}") if top is None else int(top)

    def commit(self) -> None:
        """Mark the batch done, recording its largest order and line ids."""
        marker = self.spark.createDataFrame(
            [(self.run_ts, self._batch_max("orders", "orderid"), self._batch_max("lines", "olid"))], STORED["commits"]
        )
        write_batch(marker, self._path("commits"), self.batch_id)

    def run(self) -> bool:
        if not self.plan_batch():
            return False
        c = self.batch()
        self.write_customers(c)
        self.write_orders(c)
        self.write_lines()
        self.write_rejected()
        self.commit()
        return True

    def orders(self) -> DataFrame:
        return self.committed("orders").select(*sl.ORDER_COLUMNS)

    def lines(self) -> DataFrame:
        return self.committed("lines").select(*sl.LINE_COLUMNS)

    def customers(self) -> DataFrame:
        return self.committed("customers").select(*sl.CUSTOMER_COLUMNS)

    def loaded_on(self, day: dt.date) -> DataFrame:
        """Orders stored on ``day`` that have lines, with customer, seller's site, quantity and total.

        The commit markers say which batches that were; no later order or line is read.
        """
        batches = batches_of_day(self.committed("commits"), day)
        orders, lines = (self.committed(t).filter(F.col("batch_id").isin(batches)) for t in ("orders", "lines"))
        named = ["custid", "custlname"]
        customers = self.src.central_customers.select(*named).unionByName(self.committed("customers").select(*named))
        return sl.consolidation_audit(orders, lines, customers, self.src.sales_staff, day)


def rejected_as(found: DataFrame, stored: DataFrame):
    """Condition that two refusals are the same, nulls included."""
    same = [found[c].eqNullSafe(stored[c]) for c in found.columns]
    return functools.reduce(operator.and_, same)


# --------------------------------------------------------------------- jobs


def consolidate_sites(spark: SparkSession, source_dir: str, target_dir: str | None = None, run_ts=None) -> DataFrame:
    """Append the consolidated customers, orders and lines; return the orders loaded."""
    load = ConsolidationLoad(spark, source_dir, target_dir or work_dir(spark, "sales"), run_ts)
    load.run()
    return load.orders()


def new_central_customers(spark: SparkSession, source_dir: str, run_ts=None) -> DataFrame:
    """Customers the consolidation adds to the central store."""
    return plan(spark, source_dir, run_ts).customers.select(*sl.CUSTOMER_COLUMNS)


def consolidated_order_lines(spark: SparkSession, source_dir: str, run_ts=None) -> DataFrame:
    """Central order lines of the consolidated orders."""
    return plan(spark, source_dir, run_ts).lines


def rejected_branch_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Branch orders and lines the consolidation refuses, with reasons."""
    return rejections(SalesSources(spark, source_dir))


def stored_rows(load: ConsolidationLoad) -> DataFrame:
    """Rows per site of the central order, line and new-customer tables; no row where there are none."""
    orders = load.committed("orders").select("orderid", "site")
    sites = {
        "orders": orders.select("site"),
        "lines": load.committed("lines").join(orders, "orderid").select("site"),
        "customers": load.committed("customers").select(F.col("first_site").alias("site")),
    }
    counts = [rows.groupBy("site").agg(F.count("*").alias("rows")).withColumn("target", F.lit(t)) for t, rows in sites.items()]
    return functools.reduce(DataFrame.unionByName, counts).select("target", "site", "rows")


def resume_consolidation(spark: SparkSession, source_dir: str, run_ts=None) -> DataFrame:
    """Stop a consolidation after its orders are written, run it again, then once
    more later; count the rows each central table holds per site."""
    root = work_dir(spark, "sales")
    ts = _default_ts(run_ts)
    first = ConsolidationLoad(spark, source_dir, root, ts)
    if first.plan_batch():
        c = first.batch()
        first.write_customers(c)
        first.write_orders(c)  # stopped here: no lines, no commit
    ConsolidationLoad(spark, source_dir, root, ts).run()
    final = ConsolidationLoad(spark, source_dir, root, ts + dt.timedelta(hours=1))
    final.run()
    return stored_rows(final)


def order_total_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    s = SalesSources(spark, source_dir)
    return sl.order_total_mismatch(s.branch_orders, s.branch_lines)


def profile_branch_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    s = SalesSources(spark, source_dir)
    return sl.profile_columns({"branch_orders": s.branch_orders, "branch_lines": s.branch_lines})


def branch_customer_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group branch orders of one person, linked by phone, email or name."""
    orders = SalesSources(spark, source_dir).branch_orders.distinct()
    return connected_groups(
        orders,
        id_cols=["site", "orderid"],
        link_keys=[F.col("custphone"), F.lower(F.col("custemail")), F.col("custname")],
    ).select(
        "site", F.col("orderid").cast("long"), "group_site",
        F.col("group_orderid").cast("long"), F.col("group_size").cast("long"),
    )


def consolidation_audit(spark: SparkSession, source_dir: str, run_ts=None, day: dt.date | None = None) -> DataFrame:
    s = SalesSources(spark, source_dir)
    ts = _default_ts(run_ts)
    c = plan(spark, source_dir, ts)
    customers = s.central_customers.select("custid", "custlname").unionByName(c.customers.select("custid", "custlname"))
    return sl.consolidation_audit(c.orders, c.lines, customers, s.sales_staff, day or ts.date())


def delay_satisfaction(spark: SparkSession, source_dir: str) -> DataFrame:
    c = plan(spark, source_dir, numbered=False)
    return sl.delay_satisfaction(c.orders, c.lines)


def delay_satisfaction_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return corr_matrix(delay_satisfaction(spark, source_dir), ["num_trailer", "days_delay", "avgcsat"])


def upsell_by_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    s = SalesSources(spark, source_dir)
    c = plan(spark, source_dir, numbered=False)
    return sl.upsell_by_seller(c.orders, c.lines, s.sales_staff, s.product_list)


def seller_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    c = plan(spark, source_dir, numbered=False)
    return sl.seller_monthly_sales(c.orders, c.lines)


def category_site_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    s = SalesSources(spark, source_dir)
    c = plan(spark, source_dir, numbered=False)
    return sl.category_site_revenue(c.orders, c.lines, s.product_list)


def build_delay_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return sl.build_delay_by_product(plan(spark, source_dir, numbered=False).lines)


def seller_name_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return sl.seller_name_collisions(
        plan(spark, source_dir, numbered=False).orders, SalesSources(spark, source_dir).sales_staff
    )


def trailer_upgrade_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    return sl.product_affinity(
        plan(spark, source_dir, numbered=False).lines, SalesSources(spark, source_dir).product_list
    )


def merge_branch_batches(spark: SparkSession, source_dir: str, target_dir: str | None = None,
                         first_until: dt.date = dt.date(2022, 1, 1), run_ts=None) -> DataFrame:
    """Consolidate the orders dated before ``first_until``, then, an hour later, all of them
    into the same tables; show each stored order with its lines and the run that loaded it."""
    root, ts = target_dir or work_dir(spark, "sales"), _default_ts(run_ts)
    ConsolidationLoad(spark, source_dir, root, ts, until=first_until).run()
    load = ConsolidationLoad(spark, source_dir, root, ts + dt.timedelta(hours=1))
    load.run()
    n_lines = load.lines().groupBy("orderid").agg(F.count("*").alias("n_lines"))
    first = F.col("tx_ingesttimestamp") == ntz_lit(ts)
    return load.orders().join(n_lines, "orderid", "left").select(
        "orderid", "site", "txid", "custid", "sellerid", "odate",
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"), F.when(first, 1).otherwise(2).alias("load_run"),
    )
