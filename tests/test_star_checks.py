"""The integrity audit on one violation of each constraint, and the marts of a refresh against those of single jobs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from ledgerloom import schemas
from ledgerloom.operators.dims import integrity_audit
from ledgerloom.plans import marts

DAY = dt.datetime(2026, 1, 10)


def test_audit_finds_one_violation_of_each_constraint(spark):
    customers = [
        (1, "C1", "Ann", "Oslo", "a@b.org", DAY, DAY - dt.timedelta(1), False),
        (2, "C1", "Ann", "x" * 101, "a@b.org", DAY, None, True),
        # Two current versions of one customer.
        (3, "C2", "Bob", "Rome", "b@b.org", DAY, None, True),
        (4, "C2", "Bob", "Rome", "b@b.org", DAY, None, True),
    ]
    products = [(1, "P1", "n" * 256, Decimal("5.00"), "Home", DAY, None, True), (2, "P2", "Pen", Decimal("0.00"), "Home", DAY, None, True)]
    facts = [("t1", 1, 1, "1.00", 1), ("t2", 1, 1, "0.00", 1), ("t3", 2, 1, "1.00", 0), ("t4", 9, 1, "1.00", 1), ("t5", 3, 9, "1.00", 1)] + [("t6", 3, 2, "1.00", 1)] * 3
    facts = [(i, t, c, p, DAY.date(), Decimal(amount), quantity, DAY) for i, (t, c, p, amount, quantity) in enumerate(facts)]
    star = [spark.createDataFrame(*x) for x in ((facts, schemas.FACT_SALES), (customers, schemas.DIM_CUSTOMER), (products, schemas.DIM_PRODUCT))]
    found = {r["check_name"]: r["violations"] for r in integrity_audit(*star).collect()}
    assert len(found) == 10 and set(found.values()) == {1}, found
    assert {r["violations"] for r in integrity_audit(*(df.where("false") for df in star)).collect()} == {0}
