"""Branch sales consolidation: three branch extracts into one central schema.

Branch order ids repeat across sites, so an order is identified by
``(site, source order id)`` everywhere. Customers are matched to the central
store by exact first and last name; names not known yet become new central
customers keyed after the current maximum. Orders and lines receive new dense
ids. Orders or lines that cannot be loaded are returned with reasons instead
of aborting the load.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.numeric import percent
from millrace.functions.text import split_name, two_part_name_ok
from millrace.functions.times import ntz_lit
from millrace.operators.choose import pick_one
from millrace.operators.joins import resolve_keys
from millrace.operators.keys import assign_keys
from millrace.session import materialize

# Load order of the branches.
SITE_RANKS = {"NRW": 1, "MSA": 2, "PIN": 3}
# Gap between the highest stored customer or order id and the first new one.
KEY_GAP = 3

ORDER_COLUMNS = ["orderid", "custid", "sellerid", "odate", "ototal", "delsatisfac", "txid", "tx_ingesttimestamp", "site"]
LINE_COLUMNS = ["olid", "orderid", "productid", "lineqty", "lineprice", "linetotal", "promisedate", "builtdate"]
CUSTOMER_COLUMNS = [
    "custid", "custfname", "custlname", "custphone", "custemail", "custstate", "contactpref", "pmtid", "addedstamp",
]


def site_rank(col: Column, ranks=SITE_RANKS) -> Column:
    expr = None
    for site, rank in ranks.items():
        expr = F.when(col == site, F.lit(rank)) if expr is None else expr.when(col == site, F.lit(rank))
    return expr.otherwise(F.lit(len(ranks) + 1))


def branch_orders(raw: DataFrame) -> DataFrame:
    """Branch orders, exact repeats once, with the site's load rank."""
    return raw.distinct().withColumn("site_rank", site_rank(F.col("site")))


def checked_orders(orders: DataFrame, staff: DataFrame) -> DataFrame:
    """Orders with split names, the resolved seller and the reasons to refuse them.

    Both names must split at spaces into exactly two non-empty pieces; the
    seller is the staff member with exactly those names (lowest id if several).
    """
    cf, cl = split_name("custname")
    sf, sl = split_name("salesperson")
    named = orders.withColumns({"_cfirst": cf, "_clast": cl, "_sfirst": sf, "_slast": sl})
    with_seller = resolve_keys(named, staff, [("_sfirst", "spfname"), ("_slast", "splname")], "spid", "sellerid")
    cust_ok = two_part_name_ok(F.col("custname"))
    seller_ok = two_part_name_ok(F.col("salesperson")) & F.col("sellerid").isNotNull()
    reasons = F.array_compact(
        F.array(F.when(~cust_ok, F.lit("customer_name")), F.when(~seller_ok, F.lit("salesperson")))
    )
    return with_seller.withColumn("_reasons", reasons)


@dataclass
class Consolidation:
    """The frames one consolidation run produces."""

    customers: DataFrame  # new central customers
    orders: DataFrame  # central orders (with the branch promise date kept as ``_promisedate``)
    lines: DataFrame  # central order lines
    rejected: DataFrame  # refused orders and lines with reasons


def consolidate(
    raw_orders: DataFrame,
    raw_lines: DataFrame,
    staff: DataFrame,
    products: DataFrame,
    central: DataFrame,
    run_ts: dt.datetime,
    loaded_orders: DataFrame | None = None,
    added_customers: DataFrame | None = None,
    order_start: int = 1,
    line_start: int = 1,
    with_lines: bool = True,
    numbered: bool = True,
) -> Consolidation:
    """Plan one consolidation run.

    With ``numbered=False`` no row gets a new number, which spares reports that
    never show one the sorting and writing: an order's id is then a struct that
    tells orders apart, lines have none, and new customers' orders have no
    ``custid``.
    ``loaded_orders`` (``site``, ``txid``) are orders an earlier run already
    loaded: they are skipped, and so are their lines. ``added_customers`` are
    customers earlier runs added; their names match like central ones.
    """
    checked = checked_orders(branch_orders(raw_orders), staff)
    return consolidate_checked(
        checked, raw_lines, products, central, run_ts, loaded_orders, added_customers, order_start, line_start,
        with_lines, numbered,
    )


def consolidate_checked(
    checked: DataFrame,
    raw_lines: DataFrame,
    products: DataFrame,
    central: DataFrame,
    run_ts: dt.datetime,
    loaded_orders: DataFrame | None = None,
    added_customers: DataFrame | None = None,
    order_start: int = 1,
    line_start: int = 1,
    with_lines: bool = True,
    numbered: bool = True,
) -> Consolidation:
    """:func:`consolidate` for orders that :func:`checked_orders` has already examined."""
    ts = ntz_lit(run_ts)
    valid = checked.filter(F.size("_reasons") == 0)
    if loaded_orders is not None:
        done = loaded_orders.select(F.col("site").alias("_s"), F.col("txid").alias("_t"))
        valid = valid.join(done, (valid["site"] == done["_s"]) & (valid["orderid"] == done["_t"]), "left_anti")

    known = central.select("custid", "custfname", "custlname")
    if added_customers is not None:
        known = known.unionByName(added_customers.select("custid", "custfname", "custlname"))
    matched = resolve_keys(valid, known, [("_cfirst", "custfname"), ("_clast", "custlname")], "custid", "_known_id")
    if numbered:
        # Both the new customers and the keyed orders read these rows: write them once.
        matched = materialize(matched)

        # New customers: one per unknown name, attributes from its earliest order.
        unknown = matched.filter(F.col("_known_id").isNull())
        earliest = pick_one(
            unknown.select(
                "_cfirst", "_clast", "site_rank", "odate", "orderid",
                "custphone", "custemail", "custstate", "contactpref", "pmtid", "site",
            ),
            ["_cfirst", "_clast"],
            [("site_rank", False), ("odate", False), ("orderid", False)],
        )
        top = known.agg(F.max("custid")).first()[0]
        cust_start = 1 if top is None else int(top) + KEY_GAP
        new_customers = assign_keys(earliest, "custid", ["site_rank", "odate", "orderid"], start=cust_start)
        customers = new_customers.select(
            "custid",
            F.col("_cfirst").alias("custfname"),
            F.col("_clast").alias("custlname"),
            "custphone", "custemail", "custstate", "contactpref", "pmtid",
            ts.alias("addedstamp"),
            F.col("site").alias("_first_site"),
        )

        new_ids = customers.select(F.col("custfname").alias("_nf"), F.col("custlname").alias("_nl"), F.col("custid").alias("_new_id"))
        with_cust = matched.join(
            new_ids, (matched["_cfirst"] == new_ids["_nf"]) & (matched["_clast"] == new_ids["_nl"]), "left"
        ).withColumn("custid", F.coalesce("_known_id", "_new_id"))
        keyed = assign_keys(with_cust, "_new_orderid", ["site_rank", "orderid"], start=order_start)
    else:
        customers = None
        # An order may be there in several versions, each an order of its own.
        version = F.struct("site", "orderid", F.xxhash64(*[c for c in checked.columns if not c.startswith("_")]))
        keyed = matched.withColumns({"custid": F.col("_known_id"), "_new_orderid": version})
    orders = keyed.select(
        F.col("_new_orderid").alias("orderid"),
        F.col("custid").cast("long"),
        F.col("sellerid").cast("int"),
        "odate",
        F.col("saletotal").cast("decimal(18,2)").alias("ototal"),
        F.col("delsatisfac").cast("int"),
        F.col("orderid").cast("long").alias("txid"),
        ts.alias("tx_ingesttimestamp"),
        "site",
        F.col("promisedate").alias("_promisedate"),
    )

    lines = raw_lines.distinct()
    central_lines = attach_lines(orders, lines, products, line_start, numbered) if with_lines else None
    return Consolidation(customers, orders, central_lines, rejections(checked, lines, products))


def attach_lines(
    orders: DataFrame, lines: DataFrame, products: DataFrame, line_start: int = 1, numbered: bool = True
) -> DataFrame:
    """Central lines: branch lines of the given central orders, matched on
    ``(site, source id)``, with product ids, unit price and the order's promise date.

    ``orders`` carries ``orderid``, ``site``, ``txid`` and ``_promisedate``.
    Lines of other orders and lines whose product is unknown are not loaded.
    Without ``numbered`` every ``olid`` is null.
    """
    lines = lines.distinct()
    order_map = orders.select(
        F.col("site").alias("_os"), F.col("txid").alias("_ot"), F.col("orderid").alias("_central_id"), "_promisedate"
    )
    attached = lines.join(order_map, (lines["site"] == order_map["_os"]) & (lines["orderid"] == order_map["_ot"]))
    with_product = resolve_keys(attached, products, [("prodname", "prodname")], "prodid", "productid")
    loadable = with_product.filter(F.col("productid").isNotNull())
    if numbered:
        order = ["_central_id", *[F.col(c).asc_nulls_first() for c in ("prodname", "qty", "linetotal", "builtdate")]]
        keyed_lines = assign_keys(loadable, "olid", order, start=line_start)
    else:
        keyed_lines = loadable.withColumn("olid", F.lit(None).cast("long"))
    price = F.round(F.try_divide(F.col("linetotal").cast("decimal(18,2)"), F.col("qty").cast("decimal(10,0)")), 2)
    return keyed_lines.select(
        "olid",
        F.col("_central_id").alias("orderid"),
        F.col("productid").cast("int"),
        F.col("qty").cast("int").alias("lineqty"),
        F.when(F.col("qty") != 0, price).cast("decimal(18,2)").alias("lineprice"),
        F.col("linetotal").cast("decimal(18,2)"),
        F.col("_promisedate").alias("promisedate"),
        "builtdate",
    )


def rejections(checked: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Refused orders and lines, one row per distinct input row, with reasons."""
    bad_orders = checked.filter(F.size("_reasons") > 0).select(
        F.lit("order").alias("kind"), "site", F.col("orderid").cast("long"),
        F.col("custname").alias("detail"), F.col("_reasons").alias("reasons"),
    )
    status = checked.groupBy("site", "orderid").agg(F.max(F.size("_reasons") > 0).alias("_refused"))
    st = status.select(F.col("site").alias("_s"), F.col("orderid").alias("_o"), "_refused")
    names = products.select(F.col("prodname").alias("_pn")).distinct().withColumn("_known", F.lit(True))
    j = (
        lines.join(st, (lines["site"] == st["_s"]) & (lines["orderid"] == st["_o"]), "left")
        .join(names, lines["prodname"] == names["_pn"], "left")
    )
    reasons = F.array_compact(
        F.array(
            F.when(F.col("_s").isNull(), F.lit("orphan")),
            F.when(F.col("_refused"), F.lit("order_rejected")),
            F.when(F.col("_known").isNull(), F.lit("product")),
        )
    )
    bad_lines = j.withColumn("reasons", reasons).filter(F.size("reasons") > 0).select(
        F.lit("line").alias("kind"), "site", F.col("orderid").cast("long"),
        F.col("prodname").alias("detail"), "reasons",
    )
    return bad_orders.unionByName(bad_lines)


# ------------------------------------------------------------------ checks


def order_total_mismatch(raw_orders: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Orders whose total is missing, who have no lines, or whose total differs
    from the sum of their line totals. Lines are summed per order first."""
    orders = raw_orders.distinct()
    per_order = raw_lines.distinct().groupBy("site", "orderid").agg(
        F.count("*").alias("n_lines"), F.sum("linetotal").alias("lines_total")
    )
    j = orders.join(per_order, ["site", "orderid"], "left")
    n = F.coalesce(F.col("n_lines"), F.lit(0)).cast("long")
    diff = (F.col("saletotal") - F.col("lines_total")).cast("decimal(18,2)")
    out = j.select(
        "site", F.col("orderid").cast("long"), F.col("saletotal").cast("decimal(18,2)"),
        F.col("lines_total").cast("decimal(18,2)"), n.alias("n_lines"), diff.alias("difference"),
    )
    return out.filter(F.col("saletotal").isNull() | (F.col("n_lines") == 0) | (F.col("difference") != 0))


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column of each table: position, type, longest text and null count.

    One aggregate per table scans it once; the long result is built in Spark.
    """
    frames = []
    for table, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, f in enumerate(df.schema.fields):
            aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"_n{i}"))
            if f.dataType.simpleString() == "string":
                aggs.append(F.max(F.char_length(F.col(f.name))).alias(f"_l{i}"))
        stats = df.agg(*aggs)
        rows = []
        for i, f in enumerate(df.schema.fields):
            is_text = f.dataType.simpleString() == "string"
            rows.append(
                F.struct(
                    F.lit(table).alias("table_name"),
                    F.lit(f.name).alias("column_name"),
                    F.lit(i + 1).alias("position"),
                    F.lit(f.dataType.simpleString().lower()).alias("data_type"),
                    (F.col(f"_l{i}") if is_text else F.lit(None)).cast("int").alias("max_length"),
                    F.col(f"_n{i}").cast("long").alias("null_count"),
                    F.col("_rows").cast("long").alias("row_count"),
                )
            )
        frames.append(stats.select(F.inline(F.array(*rows))))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ----------------------------------------------------------------- reports


def consolidation_audit(orders: DataFrame, lines: DataFrame, customers: DataFrame, staff: DataFrame,
                        day: dt.date) -> DataFrame:
    """Orders loaded on ``day`` with date, total quantity, total, seller site and surname."""
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    todays = orders.filter(
        (F.col("tx_ingesttimestamp") >= ntz_lit(start))
        & (F.col("tx_ingesttimestamp") < ntz_lit(end))
    )
    qty = lines.groupBy("orderid").agg(F.sum("lineqty").cast("long").alias("total_qty"))
    j = (
        todays.join(qty, "orderid")
        .join(customers.select("custid", "custlname"), "custid")
        .join(staff.select(F.col("spid").alias("sellerid"), "siteid"), "sellerid")
    )
    return j.select("orderid", "odate", "total_qty", "ototal", F.col("siteid").cast("int"), "custlname").orderBy(
        "odate", "custlname", "orderid"
    )


def delay_satisfaction(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines built after their promise date, by whole days of delay: total
    quantity and mean delivery satisfaction (taken once per line)."""
    j = lines.join(orders.select("orderid", "delsatisfac"), "orderid")
    delay = F.datediff("builtdate", "promisedate")
    late = j.withColumn("days_delay", delay).filter(F.col("days_delay") > 0)
    return late.groupBy("days_delay").agg(
        F.sum("lineqty").cast("long").alias("num_trailer"),
        F.avg("delsatisfac").cast("double").alias("avgcsat"),
    ).select(F.col("days_delay").cast("int"), "num_trailer", "avgcsat").orderBy("days_delay")


def upsell_by_seller(orders: DataFrame, lines: DataFrame, staff: DataFrame, products: DataFrame,
                     anchor: str = "Trailers", upsell: str = "Upgrades") -> DataFrame:
    """Per active seller, over orders with an ``anchor`` line: qualifying orders,
    ``upsell`` lines and their revenue, and that revenue per order."""
    cats = products.select(F.col("prodid").alias("productid"), "category")
    lc = lines.join(cats, "productid")
    per_order = lc.groupBy("orderid").agg(
        F.max(F.col("category") == anchor).alias("_has_anchor"),
        F.count_if(F.col("category") == upsell).alias("_up_lines"),
        F.sum(F.when(F.col("category") == upsell, F.col("linetotal"))).alias("_up_rev"),
    ).filter(F.col("_has_anchor"))
    active = staff.filter(F.col("termdate").isNull())
    j = orders.select("orderid", "sellerid").join(per_order, "orderid").join(
        active, F.col("sellerid") == active["spid"]
    )
    agg = j.groupBy("spid", "spfname", "splname", "sitename").agg(
        F.count("*").cast("long").alias("trailercnt"),
        F.sum("_up_lines").cast("long").alias("upgradescnt"),
        F.coalesce(F.sum("_up_rev"), F.lit(0)).cast("decimal(18,2)").alias("upgrade_rev"),
    )
    avg = F.round(F.try_divide(F.col("upgrade_rev"), F.col("trailercnt").cast("decimal(20,0)")), 2).cast("decimal(18,2)")
    return agg.select(
        F.col("spid").cast("int"), F.col("spfname").alias("firstname"), F.col("splname").alias("lastname"),
        F.col("sitename").alias("location"), "trailercnt", "upgradescnt", "upgrade_rev",
        avg.alias("avg_upsell_per_trailer"),
    ).orderBy(F.desc("avg_upsell_per_trailer"), F.asc("spid"))


def seller_monthly_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per seller and calendar month: orders, revenue, lines and units.

    Lines are reduced to one row per order before joining, so each order is
    counted once and its total is not multiplied by its lines.
    """
    per_order = lines.groupBy("orderid").agg(F.count("*").alias("_lines"), F.sum("lineqty").alias("_units"))
    j = orders.join(per_order, "orderid", "left")
    return j.groupBy(F.col("sellerid").cast("int").alias("sellerid"), F.trunc("odate", "month").alias("month")).agg(
        F.count("*").cast("long").alias("orders"),
        F.sum("ototal").cast("decimal(18,2)").alias("revenue"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.sum("_units"), F.lit(0)).cast("long").alias("units"),
    )


def category_site_revenue(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units, lines and distinct orders per product category and site."""
    cats = products.select(F.col("prodid").alias("productid"), "category")
    j = lines.join(orders.select("orderid", "site"), "orderid").join(cats, "productid")
    per_order = j.groupBy("category", "site", "orderid").agg(
        F.count("*").alias("_l"), F.sum("lineqty").alias("_u"), F.sum("linetotal").alias("_r")
    )
    return per_order.groupBy("category", "site").agg(
        F.sum("_l").cast("long").alias("lines"),
        F.sum("_u").cast("long").alias("units"),
        F.sum("_r").cast("decimal(18,2)").alias("revenue"),
        F.count("*").cast("long").alias("orders"),
    )


def build_delay_by_product(lines: DataFrame) -> DataFrame:
    """Per product: built lines, late lines, late share, mean and largest delay."""
    built = lines.filter(F.col("builtdate").isNotNull() & F.col("promisedate").isNotNull())
    d = F.datediff("builtdate", "promisedate")
    per = built.withColumn("_d", d).groupBy("productid").agg(
        F.count("*").cast("long").alias("built_lines"),
        F.count_if(F.col("_d") > 0).cast("long").alias("late_lines"),
        F.avg(F.when(F.col("_d") > 0, F.col("_d"))).cast("double").alias("mean_delay_late"),
        F.max("_d").cast("int").alias("max_delay"),
    )
    return per.select(
        F.col("productid").cast("int"), "built_lines", "late_lines",
        percent(F.col("late_lines"), F.col("built_lines")).alias("late_pct"),
        "mean_delay_late", "max_delay",
    )


def seller_name_collisions(orders: DataFrame, staff: DataFrame) -> DataFrame:
    """Staff members who share a full name, with the orders credited to the lowest id of that name."""
    shared = staff.groupBy("spfname", "splname").agg(
        F.min("spid").alias("credited_spid"), F.count("*").alias("_members")
    ).filter(F.col("_members") > 1)
    credited = orders.groupBy(F.col("sellerid").alias("credited_spid")).agg(F.count("*").alias("orders"))
    return staff.join(shared, ["spfname", "splname"]).join(credited, "credited_spid", "left").select(
        F.col("spid").cast("int"), "spfname", "splname", "sitename", F.col("termdate").cast("date"),
        F.col("credited_spid").cast("int"), F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
    )


def product_affinity(lines: DataFrame, products: DataFrame, anchor: str = "Trailers", extra: str = "Upgrades") -> DataFrame:
    """Which ``extra`` products sell with which ``anchor`` products: joint orders,
    their share of the anchor's orders, and the lift over chance.

    Only an order's own products are paired, each once.
    """
    cats = products.select(F.col("prodid").alias("productid"), "category")
    sold = materialize(lines.select("orderid", "productid").distinct().join(cats, "productid", "left"))
    per_product = sold.groupBy("productid").agg(F.count("*").alias("n"))
    anchors = sold.filter(F.col("category") == anchor).select("orderid", F.col("productid").alias("trailer_id"))
    extras = sold.filter(F.col("category") == extra).select("orderid", F.col("productid").alias("upgrade_id"))
    pairs = anchors.join(extras, "orderid").groupBy("trailer_id", "upgrade_id").agg(F.count("*").alias("orders_both"))
    all_orders = sold.select(F.count_distinct("orderid")).scalar()
    share = F.col("orders_both") / F.col("trailer_orders")
    return (
        pairs.join(per_product.toDF("trailer_id", "trailer_orders"), "trailer_id")
        .join(per_product.toDF("upgrade_id", "upgrade_orders"), "upgrade_id")
        .select(
            F.col("trailer_id").cast("int"), F.col("upgrade_id").cast("int"), "orders_both", "trailer_orders",
            "upgrade_orders", share.alias("share"), (share / (F.col("upgrade_orders") / all_orders)).alias("lift"),
        )
    )
