"""The lasting bill table and its report, against a plain replay month by month."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from clinicflow.plans import bill_upkeep
from clinicflow.sources.buckets import BucketTable
from clinicflow.sources.schema import BILL, CHANGE_REQUEST

MONTHS = [dt.date(2024, 11, 1), dt.date(2024, 12, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)]


def made_up_tables() -> tuple[list[tuple], list[tuple]]:
    """Few keys and amounts, so that bills often meet requests and share the largest amount."""
    rng, bills, requests = random.Random(3), [], []
    for i in range(160):
        at = dt.datetime.combine(rng.choice(MONTHS), dt.time(i % 24, 5)) + dt.timedelta(days=rng.randrange(28))
        amount = rng.choice([None, *map(Decimal, ("1.00", "5.50", "9.99", "700.00"))])
        bills.append((rng.choice([None, *range(40)]), amount, Decimal("0.10"), None, "Paid",
                      rng.choice([None, "Cash", "cash", "Card", "Rare"]), 5, None, at))
    asked = [("pay_method", "Cash"), ("pay_method", None), ("bill_amt", "700"), ("bill_amt", "0.005"), ("bill_amt", "x"),
             ("bill_amt", None), ("pay_due_date", "2025-02-30"), ("bill_id", "3"), (None, "1"), ("pay_status", "paid")]
    for i in range(120):
        at = dt.datetime.combine(rng.choice(MONTHS), dt.time(12)) + dt.timedelta(days=rng.randrange(6))
        column, value = rng.choice(asked)
        action = rng.choice(["update", " UPDATE", "update", "update", "delete", "drop"])
        table = rng.choice(["bill", "Bill ", "bill", "patient"])
        requests.append((i, table, rng.randrange(45), action, column, value, at))
    return bills, requests + requests[:20]


VALID = {("pay_method", "Cash"): "Cash", ("bill_amt", "700"): Decimal("700.00"),
         ("bill_amt", "0.005"): Decimal("0.01"), ("pay_status", "paid"): "paid",
         ("pay_method", None): None, ("bill_amt", None): None}


def replayed(bills: list[tuple], requests: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    table, report = [], []
    for month in MONTHS:
        def now(at: dt.datetime, month: dt.date = month) -> bool:
            return at.date().replace(day=1) == month

        table += [dict(zip(BILL.columns, b)) for b in bills if now(b[-1])]
        mine = sorted({r for r in requests if now(r[-1]) and r[1].strip().lower() == "bill"}, key=lambda r: (r[-1], r[0]))
        gone = {r[2] for r in mine if r[3] == "delete"}
        table = [b for b in table if b["bill_id"] not in gone]
        last = {(r[2], r[4]): r[5] for r in mine if r[3].strip().lower() == "update"}
        for (key, column), value in last.items():
            for bill in table:
                if bill["bill_id"] == key and (column, value) in VALID:
                    bill[column] = VALID[column, value]
        groups = defaultdict(list)
        for bill in table:
            groups[bill["pay_method"]].append(bill["bill_amt"])
        for method, amounts in groups.items():
            known = [a for a in amounts if a is not None]
            report.append((month, method, len(amounts), sum(known) if known else None,
                           max(known, default=None), min(known, default=None)))
    return [tuple(b.values()) for b in table], report


def same(df, expected: list[tuple]) -> bool:
    return sorted(map(tuple, df.collect()), key=repr) == sorted(expected, key=repr)


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    bills, requests = made_up_tables()
    base = str(tmp_path_factory.mktemp("bills"))
    spark.createDataFrame(bills, BILL.schema).write.parquet(f"{base}/bill.parquet")
    spark.createDataFrame(requests, CHANGE_REQUEST.schema).write.parquet(f"{base}/change_request.parquet")
    return base, *replayed(bills, requests)


def test_all_months_at_once(spark, made_up, tmp_path):
    base, table, report = made_up
    assert same(bill_upkeep.maintain_bill_table(spark, base, str(tmp_path)), table)
    assert same(bill_upkeep.maintain_revenue_report(spark, base, str(tmp_path)), report)


def test_month_after_month_with_a_stop(spark, made_up, tmp_path, monkeypatch):
    base, table, report = made_up
    root, write = str(tmp_path), BucketTable.write

    def stops(*_):
        raise RuntimeError("stopped")

    for month in MONTHS[:-1]:
        monkeypatch.setattr(BucketTable, "write", stops)
        with pytest.raises(RuntimeError, match="stopped"):  # the report is written, the table isn't
            bill_upkeep.maintain_bill_table(spark, base, root, month)
        monkeypatch.setattr(BucketTable, "write", write)
        bill_upkeep.maintain_bill_table(spark, base, root, month)
    assert same(bill_upkeep.maintain_revenue_report(spark, base, root), report)
    assert same(bill_upkeep.maintain_bill_table(spark, base, root), table)
