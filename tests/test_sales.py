"""Sales reports and till baskets: small rows by hand, and the SQL beside each job."""

import datetime as dt
import os

import duckdb
import pytest

from tillwise.plans import sales, till_baskets

PAYMENTS = ("pos string, localId string, ticketNumber string, opendate timestamp_ntz, amount double, "
            "paymentMode string")
CARDS = "pos string, localId string, ticketNumber string, opendate timestamp_ntz, clientId string"
NOON = dt.datetime(2024, 2, 29, 12)


def test_a_ticket_takes_the_largest_payment_and_the_least_card(spark, workdir):
    payments = spark.createDataFrame([
        ("1", "S012", "7", NOON, 5.0, "3"), ("1", "S012", "7", NOON, 5.0, "2"), ("1", "S012", "7", NOON, None, "1"),
        ("1", "S012", "7", NOON, 9.0, None), ("1", "S012", "7", NOON, -1.5, "1"), ("1", "S012", "7", NOON, -1.5, "1"),
        ("1", "XS12", "7", NOON, None, None), ("11", "S2", "7", NOON, None, "4"), ("1", "S12", "", NOON, 1.0, "4"),
    ], PAYMENTS)
    cards = spark.createDataFrame([
        ("1", "S012", "7", NOON, "C9"), ("1", "S012", "7", NOON, "C10"), ("1", "s012", "7", NOON, "C0"),
        ("1", "S012", "7", NOON, None),
    ], CARDS)
    rows = till_baskets.baskets_from_payments(payments, cards).collect()
    assert len({r["id"] for r in rows}) == len(rows) == 4
    got = {r["localId"]: (r["time"], r["clientId"], r["paymentMethod"], r["posId"], r["charge"]) for r in rows}
    day = NOON.date()
    assert got == {
        "S012": (day, "C10", "2", 12, 16.0), "XS12": (day, "0", None, None, None),
        "S2": (day, "0", "4", 2, None), "S12": (day, "0", "4", 12, 1.0),
    }


def test_no_line_is_lost_or_doubled(spark):
    purchases = spark.createDataFrame([
        ("a", "p", 2, 1.5), ("a", "p", 2, 1.5), ("a", "q", -1, 4.0), ("b", "p", None, 1.0), (None, "p", 1, 1.0),
        ("gone", "gone", 3, 1.0), ("b", "r", 1, 2.0),
    ], "basketId string, productId string, units int, price double")
    day = dt.date(2024, 5, 17)
    baskets = spark.createDataFrame([("a", day, 3), ("a", day, 3), ("b", day, None)], "id string, time date, posId long")
    products = spark.createDataFrame([("p", "x", 0.5), ("q", "x", None), ("r", None, 0.1)],
                                     "id string, department string, profit double")
    got = sorted(map(tuple, sales.department_sales(purchases, baskets, products).collect()), key=repr)
    may = dt.date(2024, 5, 1)
    assert got == sorted([
        (may, 3, "x", 3, 1, 2.0, 3.0), (may, None, "x", 1, 1, 0.0, 0.0), (may, None, None, 1, 1, 2.0, 0.2),
        (None, None, "x", 1, 0, 1.0, 0.5), (None, None, None, 1, 1, 3.0, 0.0),
    ], key=repr)


def test_retention_has_a_row_for_each_month(spark):
    baskets = spark.createDataFrame([
        ("1", dt.date(2024, 1, 31), 5, 10.0), ("1", dt.date(2024, 1, 31), 5, 10.0), ("2", dt.date(2024, 3, 1), 5, -4.0),
        ("3", dt.date(2024, 1, 2), 6, None), ("4", dt.date(2024, 2, 1), 7, 1.0), ("5", dt.date(2024, 9, 1), 0, 1.0),
    ], "id string, time date, clientId long, charge double")
    got = sorted(map(tuple, sales.retention(baskets).collect()))
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert got == [
        (january, 0, 2, 2, 1.0, 10.0), (january, 1, 2, 0, 0.0, 0.0), (january, 2, 2, 1, 0.5, -4.0),
        (february, 0, 1, 1, 1.0, 1.0), (february, 1, 1, 0, 0.0, 0.0),
    ]


@pytest.mark.parametrize(("job", "sql"), [
    (till_baskets.pos_baskets, till_baskets.POS_BASKETS_SQL),
    (sales.store_department_sales, sales.STORE_DEPARTMENT_SALES_SQL),
    (sales.cohort_retention, sales.COHORT_RETENTION_SQL),
])
def test_jobs_match_their_sql(spark, small, job, sql):
    db = duckdb.connect()
    for name in ("payments", "ticket_clients", "purchases", "baskets", "products"):
        db.sql(f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(small, name)}.parquet'")

    def ordered(rows):
        return sorted(map(tuple, rows), key=lambda row: repr([v for v in row if not isinstance(v, float)]))

    got = job(spark, small)
    want = db.sql(sql)
    assert got.columns == want.columns
    got, want = ordered(got.collect()), ordered(want.fetchall())
    assert len(got) == len(want)
    for mine, sure in zip(got, want, strict=True):
        assert mine == tuple(pytest.approx(v, rel=1e-6, abs=1e-4) if isinstance(v, float) else v for v in sure)
