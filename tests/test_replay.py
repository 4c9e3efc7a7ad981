"""The request-log replay equals applying the requests one by one in seq order.

The one-by-one version is plain Python over the sample tables, with the
auto-increment ids the requests would have received.
"""

import datetime as dt
import json
import os
from collections import Counter

from pyspark.sql import functions as F

from receivo.plans import replay
from receivo.sources.ledger import load_ledger, read_table
from tests.oracle import duck
from tests.test_brute_force import _cents, _customer_request, _date, _number, _optional_text

STATUSES = {"pending", "paid", "overdue", "cancelled"}


def _rows(con, table):
    cur = con.execute(f"SELECT * FROM {table}")
    cols = [d[0] for d in cur.description]
    return {r[0]: dict(zip(cols, r)) for r in cur.fetchall()}


def _one_by_one(con):
    c, p, r = _rows(con, "customers"), _rows(con, "payments"), _rows(con, "recurrences")
    links, logs = _rows(con, "pix_links"), _rows(con, "message_logs")
    ids = {"c": max(c), "p": max(p), "r": max(r), "l": max(links)}

    def new_id(kind):
        ids[kind] += 1
        return ids[kind]

    def add_charge(customer_id, amount, due, description, at, plan=None):
        pid = new_id("p")
        p[pid] = dict(id=pid, customer_id=customer_id, amount=amount, due_date=due,
                      status="pending", description=description, paid_at=None,
                      recurrence_id=plan, created_at=at)
        lid = new_id("l")
        links[lid] = dict(id=lid, payment_id=pid)

    def drop_payment(pid):
        p.pop(pid, None)
        for table in (links, logs):
            for k in [k for k, v in table.items() if v["payment_id"] == pid]:
                del table[k]

    requests = con.execute("""SELECT DISTINCT seq, route, target_id, body, received_at
                              FROM api_requests ORDER BY seq""").fetchall()
    accepted = Counter()
    for seq, route, target, body, at in requests:
        try:
            doc = json.loads(body) if body is not None else None
        except ValueError:
            doc = None
        if ":id" in route and target in {"customers": c, "payments": p, "recurrences": r}[route.split("/")[1]]:
            accepted[route] += "status" not in route or (isinstance(doc, dict) and doc.get("status") in STATUSES)
        if route == "POST /customers":
            parsed = _customer_request(doc)
            if parsed:
                cid = new_id("c")
                c[cid] = dict(id=cid, name=parsed[0], phone=parsed[1], email=parsed[2],
                              document=parsed[3], notes=parsed[4], created_at=at)
                if parsed[5] is not None:
                    add_charge(cid, parsed[5], parsed[6], parsed[7], at)
        elif route == "POST /customers/import":
            rows = doc.get("rows") if isinstance(doc, dict) else None
            for row in rows if isinstance(rows, list) else []:
                if (isinstance(row, dict) and isinstance(row.get("name"), str) and row["name"]
                        and isinstance(row.get("phone"), str) and row["phone"]):
                    cid = new_id("c")
                    sent = {k: (None if row.get(k) in ("", None) else str(row[k]))
                            for k in ("email", "document", "notes")}
                    c[cid] = dict(id=cid, name=row["name"].strip(), phone=row["phone"].strip(),
                                  created_at=at, **sent)
        elif route in ("POST /payments", "POST /recurrences") and isinstance(doc, dict):
            cid, amount = _number(doc.get("customer_id")), _cents(doc.get("amount"))
            if (cid is None or cid != cid.to_integral_value() or int(cid) not in c
                    or amount is None or amount <= 0
                    or not _optional_text(doc, "description", 500)):
                continue
            if route == "POST /payments":
                due = _date(doc.get("due_date"))
                if due is not None:
                    text = (doc.get("description") or "").strip() or None
                    add_charge(int(cid), amount, due, text, at)
                    accepted[route] += 1
                continue
            dom = _number(doc.get("day_of_month")) if "day_of_month" in doc else 1
            if dom is None or dom != int(dom) or not 1 <= dom <= 28:
                continue
            accepted[route] += 1
            rid = new_id("r")
            r[rid] = dict(id=rid, customer_id=int(cid), amount=amount,
                          description=doc.get("description"), day_of_month=int(dom),
                          active=True, created_at=at)
            day = at.date()
            month = dt.date(day.year, day.month, 1)
            if day.day > int(dom):
                month = dt.date(month.year + (month.month == 12), month.month % 12 + 1, 1)
            add_charge(int(cid), amount, month.replace(day=int(dom)),
                       doc.get("description") or "Cobrança recorrente", at, rid)
        elif route == "PATCH /customers/:id" and target in c and isinstance(doc, dict):
            for key in ("name", "phone", "email", "document", "notes"):
                if isinstance(doc.get(key), str) and doc[key]:
                    c[target][key] = doc[key]
        elif route == "PATCH /payments/:id/status" and target in p and isinstance(doc, dict):
            if doc.get("status") in STATUSES:
                p[target]["status"] = doc["status"]
                p[target]["paid_at"] = at if doc["status"] == "paid" else None
        elif route == "PATCH /recurrences/:id/toggle" and target in r:
            r[target]["active"] = not r[target]["active"]
        elif route == "DELETE /recurrences/:id":
            r.pop(target, None)
        elif route == "DELETE /payments/:id" and target in p:
            drop_payment(target)
        elif route == "DELETE /customers/:id" and target in c:
            del c[target]
            for k in [k for k, v in r.items() if v["customer_id"] == target]:
                del r[k]
            for k in [k for k, v in p.items() if v["customer_id"] == target]:
                drop_payment(k)
    return c, p, r, links, logs, accepted


def test_replay_equals_one_by_one(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    con = duck(path)
    base = {t: {row[0] for row in con.execute(f"SELECT id FROM {t}").fetchall()}
            for t in ("customers", "payments", "recurrences", "pix_links", "message_logs")}
    c, p, r, links, logs, accepted = _one_by_one(con)
    result = replay.replay_log(load_ledger(spark, path), read_table(spark, path, "api_requests"))
    led = result.ledger
    counted = {row.route: row.accepted for row in result.outcomes.collect()}
    assert {route: counted[route] for route in accepted} == dict(accepted)

    def canon(col, value):
        # Created customers get different (but equally valid) ids on each side.
        if col == "customer_id" and value not in base["customers"]:
            return "created customer"
        return value

    def split(df, key_cols, table):
        old, new = {}, Counter()
        for row in df.collect():
            values = tuple(canon(k, row[k]) for k in key_cols)
            if row.id in base[table]:
                old[row.id] = values
            else:
                new[values] += 1
        return old, new

    def expected(rows, key_cols, table):
        old = {i: tuple(canon(k, v[k]) for k in key_cols) for i, v in rows.items()
               if i in base[table]}
        new = Counter(tuple(canon(k, v[k]) for k in key_cols) for i, v in rows.items()
                      if i not in base[table])
        return old, new

    customer_cols = ["name", "phone", "email", "document", "notes"]
    assert split(led.customers, customer_cols, "customers") == \
        expected(c, customer_cols, "customers")
    payment_cols = ["customer_id", "amount", "due_date", "status", "description", "paid_at"]
    assert split(led.payments, payment_cols, "payments") == expected(p, payment_cols, "payments")
    plan_cols = ["customer_id", "amount", "description", "day_of_month", "active"]
    assert split(led.recurrences, plan_cols, "recurrences") == \
        expected(r, plan_cols, "recurrences")
    assert led.pix_links.count() == len(links)
    assert {row.id for row in led.message_logs.select("id").collect()} == set(logs)
    assert led.payments.where(F.col("recurrence_id").isNotNull()
                              & ~F.col("id").isin(list(base["payments"]))).count() == \
        sum(1 for i, v in p.items() if i not in base["payments"] and v["recurrence_id"])
