"""Customers registered more than once, against a plain union of all that share a value."""

import random
import re

from receivo import schemas
from receivo.operators import identity
from receivo.plans import merging
from receivo.sources.writers import read_snapshot
from tests.helpers import D, TS, frame, payment, small_ledger


def expected(rows: list[tuple]) -> dict[int, int]:
    root = {r[0]: r[0] for r in rows}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    seen = {}
    for id_, _, phone, email, document, *_ in rows:
        digits = re.sub(r"[^0-9]", "", phone or "")
        digits = digits if digits.startswith("55") else "55" + digits
        values = [("p", digits)] if phone is not None and len(digits) in (12, 13) else []
        number = re.sub(r"[^0-9]", "", document or "")
        values += [("d", number)] if len(number) in (11, 14) else []
        address = (email or "").strip().lower()
        values += [("e", address)] if "@" in address else []
        for value in values:
            a, b = top(id_), top(seen.setdefault(value, id_))
            root[max(a, b)] = min(a, b)
    return {i: top(i) for i in root}


def registrations():
    """Made-up customers: chains through different kinds of values, one phone that fifty share, and junk."""
    rows = [(i, f"c{i}", f"(11) 9{i:04}-0000", f"{i}@x.example", None, None, None) for i in range(1, 41)]
    rows += [(100 + i, "chain", f"11 98888-{i // 2:04}", None, f"{(i + 1) // 2:011}", None, None) for i in range(60)]
    rows += [(200 + i, "shared", "+55 (21) 3333-4444", None, None, "n", None) for i in range(50)]
    rows += [(300, "junk", "none", "no address", "12", None, None), (301, "junk", "", " ", "", None, None),
             (302, None, "1", None, None, None, None), (303, "mail", "", " 7@X.example ", None, None, None)]
    random.Random(3).shuffle(rows)
    return rows


def test_groups_follow_chains_of_any_length(spark):
    rows = registrations()
    root = expected(rows)
    members = {g: list(root.values()).count(g) for g in root.values()}
    found = identity.duplicate_customers(frame(spark, "customers", rows)).collect()
    assert {tuple(r) for r in found} == {(i, g, members[g]) for i, g in root.items() if members[g] > 1}
    assert max(members.values()) == 60 and len(found) == 60 + 50 + 2
    assert identity.duplicate_customers(frame(spark, "customers", [])).count() == 0


def test_merging_keeps_every_charge_and_plan(spark, tmp_path):
    ledger = small_ledger(spark)
    again = frame(spark, "customers", [
        (11, "Padaria A.", "55 31 3555-0142", " ", "123.456.789-01", None, TS(2023, 1, 1)),
        (12, "Aurora", "", None, "12345678901", "paga dia 5", None)])
    moved = frame(spark, "payments", [payment(20, 11, "10.00", D(2024, 3, 1), "cancelled"),
                                      payment(21, 12, "5.50", D(2024, 3, 1), "paid"),
                                      payment(22, 99, "1.00", D(2024, 3, 1), "pending")])
    plans = frame(spark, "recurrences", [(1, 12, payment(0, 0, 3, None, "")[2], None, 5, True, None)])
    ledger = ledger.with_tables(customers=ledger.customers.union(again), payments=ledger.payments.union(moved),
                                recurrences=plans)
    rows = {r.id: r for r in merging.merge_snapshot(spark, ledger, f"{tmp_path}/merged").collect()}
    assert set(rows) == {1, 2, 3}
    first = rows[1]
    assert (first.name, first.phone, first.email, first.document, first.notes, first.created_at) == (
        "Padaria Aurora", "(31) 3555-0142", "caixa@aurora.example", "123.456.789-01", "paga dia 5", TS(2023, 1, 1))
    assert (first.members, first.charges, float(first.billed), first.plans) == (3, 5, 1000.5, 1)
    merged = read_snapshot(spark, f"{tmp_path}/merged")
    assert merged.payments.columns == schemas.PAYMENT_COLUMNS and merged.payments.count() == ledger.payments.count()
    assert merged.payments.where("id = 22").first().customer_id == 99
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_path}/merged/customer_ids.parquet").collect()} == {
        (1, 1), (2, 2), (3, 3), (11, 1), (12, 1)}
    assert identity.duplicate_customers(merged.customers).count() == 0
