"""Branch consolidation on a small made-up set of branch extracts.

Customers, phones, sellers and products are invented for the test.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from millrace.plans import sales as sl

TS = dt.datetime(2026, 5, 1, 8, 0)
DAY = dt.date(2024, 3, 1)
ORDER_SCHEMA = ("site string, orderid long, custname string, custphone string, custemail string, contactpref string, "
                "custstate string, pmtid string, salesperson string, odate date, saletotal decimal(18,2), "
                "promisedate date, delsatisfac int")
LINE_SCHEMA = "site string, orderid long, prodname string, qty int, linetotal decimal(18,2), builtdate date"


def order(site, oid, cust, seller="Sam Seller", odate=DAY, total="10.00", phone="555-0001"):
    return (site, oid, cust, phone, None, "email", "PA", "PM-1", seller, odate, D(total), DAY, 5)


@pytest.fixture()
def inputs(spark):
    orders = [
        order("NRW", 1, "Ann Lee"),
        order("NRW", 1, "Ann Lee"),                          # exact repeat
        order("MSA", 1, "Bob Ray", phone="555-0002"),        # same source id, other site
        order("PIN", 2, "Bob Ray", odate=dt.date(2024, 1, 1), phone="555-0003"),  # returning, earlier date, later site
        order("NRW", 3, "Cy", phone="555-0004"),             # one-token name
        order("MSA", 4, "Dee Known", phone="555-0005"),      # already central
        order("PIN", 5, "Eve Fox", seller="No Body"),        # unknown seller
    ]
    lines = [
        ("NRW", 1, "Trailer A", 2, D("10.00"), DAY),
        ("NRW", 1, "Trailer A", 2, D("10.00"), DAY),          # exact repeat
        ("MSA", 1, "Upgrade B", 3, D("10.00"), None),
        ("MSA", 1, "Mystery", 1, D("1.00"), None),            # unknown product
        ("PIN", 2, "Trailer A", 0, D("5.00"), None),          # zero quantity: no unit price
        ("NRW", 3, "Trailer A", 1, D("5.00"), None),          # line of a rejected order
        ("NRW", 99, "Trailer A", 1, D("5.00"), None),         # orphan
    ]
    staff = spark.createDataFrame([(7, "Sam", "Seller", 1, "North", None), (3, "Sam", "Seller", 2, "South", DAY)],
                                  "spid int, spfname string, splname string, siteid int, sitename string, termdate date")
    products = spark.createDataFrame([(11, "Trailer A", 1, "Trailers"), (12, "Upgrade B", 2, "Upgrades"),
                                      (10, "Trailer A", 1, "Trailers")],
                                     "prodid int, prodname string, catid int, category string")
    central = spark.createDataFrame([(100, "Dee", "Known", "555", None, "PA", "email", "PM", TS)],
                                    "custid long, custfname string, custlname string, custphone string, custemail string, "
                                    "custstate string, contactpref string, pmtid string, addedstamp timestamp_ntz")
    return (spark.createDataFrame(orders, ORDER_SCHEMA), spark.createDataFrame(lines, LINE_SCHEMA), staff, products, central)


def test_consolidation_keys_customers_and_lines(spark, inputs):
    c = sl.consolidate(*inputs, TS)
    orders = {(r.site, r.txid): r for r in c.orders.collect()}
    assert sorted(orders) == [("MSA", 1), ("MSA", 4), ("NRW", 1), ("PIN", 2)]
    assert [orders[k].orderid for k in [("NRW", 1), ("MSA", 1), ("MSA", 4), ("PIN", 2)]] == [1, 2, 3, 4]
    assert {r.sellerid for r in orders.values()} == {3}
    customers = {(r.custfname, r.custlname): r for r in c.customers.collect()}
    assert sorted(customers) == [("Ann", "Lee"), ("Bob", "Ray")]
    assert customers[("Ann", "Lee")].custid == 103 and customers[("Bob", "Ray")].custid == 104
    assert customers[("Bob", "Ray")].custphone == "555-0002"  # earliest by site rank, not by date
    assert orders[("MSA", 4)].custid == 100
    assert orders[("MSA", 1)].custid == orders[("PIN", 2)].custid == 104
    lines = sorted((r.orderid, r.productid, r.lineqty, r.lineprice) for r in c.lines.collect())
    assert lines == [(1, 10, 2, D("5.00")), (2, 12, 3, D("3.33")), (4, 10, 0, None)]


def test_rejections(spark, inputs):
    got = sorted((r.kind, r.site, r.orderid, r.detail, tuple(r.reasons)) for r in sl.consolidate(*inputs, TS).rejected.collect())
    assert got == [
        ("line", "MSA", 1, "Mystery", ("product",)),
        ("line", "NRW", 3, "Trailer A", ("order_rejected",)),
        ("line", "NRW", 99, "Trailer A", ("orphan",)),
        ("order", "NRW", 3, "Cy", ("customer_name",)),
        ("order", "PIN", 5, "Eve Fox", ("salesperson",)),
    ]


def test_rerun_skips_loaded_orders(spark, inputs):
    first = sl.consolidate(*inputs, TS)
    loaded = first.orders.select("site", "txid")
    added = first.customers
    again = sl.consolidate(*inputs, TS, loaded_orders=loaded, added_customers=added, order_start=5)
    assert again.orders.count() == 0 and again.customers.count() == 0 and again.lines.count() == 0


def test_order_total_mismatch(spark, inputs):
    orders, lines, *_ = inputs
    got = sorted((r.site, r.orderid, r.n_lines) for r in sl.order_total_mismatch(orders, lines).collect())
    assert got == [("MSA", 1, 2), ("MSA", 4, 0), ("NRW", 3, 1), ("PIN", 2, 1), ("PIN", 5, 0)]
