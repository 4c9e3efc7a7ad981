"""Small hand-built ledgers for rule tests."""

import datetime as dt
from decimal import Decimal

from receivo import schemas
from receivo.sources.ledger import Ledger

D = dt.date
TS = dt.datetime


def frame(spark, table, rows):
    return spark.createDataFrame(rows, schemas.TABLES[table])


def payment(id, customer_id, amount, due, status, paid_at=None, description=None,
            recurrence_id=None, created_at=None):
    return (id, customer_id, Decimal(str(amount)), due, status, description, paid_at,
            recurrence_id, created_at)


def small_ledger(spark):
    """Three made-up customers with charges on both sides of 2024-03-15, one for each reminder type."""
    customers = frame(spark, "customers", [
        (1, "Padaria Aurora", "(31) 3555-0142", "caixa@aurora.example", None, None, TS(2023, 11, 6)),
        (2, "Escola Horizonte", "(85) 3555-0178", "adm@horizonte.example", None, None, TS(2023, 12, 4)),
        (3, "Oficina Trevo", "(51) 3555-0193", "trevo@oficina.example", None, None, TS(2024, 1, 9)),
    ])
    payments = frame(spark, "payments", [
        payment(1, 2, "310.40", D(2024, 1, 20), "paid", TS(2024, 1, 22, 8, 5)),
        payment(2, 1, "95.00", D(2024, 3, 17), "pending"),
        payment(3, 3, "1210.00", D(2024, 2, 5), "paid", TS(2024, 2, 3, 17, 40)),
        payment(4, 3, "400.00", D(2024, 3, 15), "pending"),
        payment(5, 2, "77.60", D(2024, 3, 2), "pending"),
        payment(6, 1, "640.00", D(2024, 3, 21), "pending"),
        payment(7, 1, "250.00", D(2024, 4, 30), "pending"),
    ])
    return Ledger(customers=customers, payments=payments,
                  recurrences=frame(spark, "recurrences", []),
                  pix_links=frame(spark, "pix_links", []),
                  message_logs=frame(spark, "message_logs", []))
