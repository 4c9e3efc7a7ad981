"""Declared schemas of the ledger snapshots and the raw feeds.

Schemas are always declared, never inferred, so a dirty file cannot change a
column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

_NTZ = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMERS = _schema(
    ("id", T.LongType()), ("name", T.StringType()), ("phone", T.StringType()),
    ("email", T.StringType()), ("document", T.StringType()),
    ("notes", T.StringType()), ("created_at", _NTZ))

PAYMENTS = _schema(
    ("id", T.LongType()), ("customer_id", T.LongType()), ("amount", MONEY),
    ("due_date", T.DateType()), ("status", T.StringType()),
    ("description", T.StringType()), ("paid_at", _NTZ),
    ("recurrence_id", T.LongType()), ("created_at", _NTZ))

RECURRENCES = _schema(
    ("id", T.LongType()), ("customer_id", T.LongType()), ("amount", MONEY),
    ("description", T.StringType()), ("day_of_month", T.IntegerType()),
    ("active", T.BooleanType()), ("created_at", _NTZ))

PIX_LINKS = _schema(
    ("id", T.LongType()), ("payment_id", T.LongType()), ("token", T.StringType()),
    ("url", T.StringType()), ("expires_at", _NTZ),
    ("gateway_charge_id", T.StringType()), ("pix_copy_paste", T.StringType()),
    ("created_at", _NTZ))

MESSAGE_LOGS = _schema(
    ("id", T.LongType()), ("payment_id", T.LongType()), ("type", T.StringType()),
    ("status", T.StringType()), ("message_body", T.StringType()),
    ("sent_at", _NTZ))

GATEWAY_EVENTS = _schema(("received_at", _NTZ), ("body", T.StringType()))

API_REQUESTS = _schema(
    ("seq", T.LongType()), ("route", T.StringType()), ("target_id", T.LongType()),
    ("body", T.StringType()), ("received_at", _NTZ))

CUSTOMER_FILES = _schema(
    ("file_id", T.LongType()), ("file_name", T.StringType()),
    ("body", T.StringType()))

DELIVERY_RECEIPTS = _schema(
    ("payment_id", T.LongType()), ("type", T.StringType()), ("day", T.DateType()),
    ("channel", T.StringType()), ("status", T.StringType()), ("sent_at", _NTZ))

GATEWAY_CUSTOMERS = _schema(("id", T.StringType()), ("name", T.StringType()))

GATEWAY_RESULTS = _schema(
    ("payment_id", T.LongType()), ("charge_id", T.StringType()),
    ("invoice_url", T.StringType()), ("pix_copy_paste", T.StringType()))

MODEL_REPLIES = _schema(
    ("reply_id", T.LongType()), ("kind", T.StringType()),
    ("payment_id", T.LongType()), ("text", T.StringType()),
    ("created_at", _NTZ))

TABLES: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "payments": PAYMENTS,
    "recurrences": RECURRENCES,
    "pix_links": PIX_LINKS,
    "message_logs": MESSAGE_LOGS,
    "gateway_events": GATEWAY_EVENTS,
    "api_requests": API_REQUESTS,
    "customer_files": CUSTOMER_FILES,
    "delivery_receipts": DELIVERY_RECEIPTS,
    "gateway_customers": GATEWAY_CUSTOMERS,
    "gateway_results": GATEWAY_RESULTS,
    "model_replies": MODEL_REPLIES,
}

PAYMENT_COLUMNS = PAYMENTS.fieldNames()
CUSTOMER_COLUMNS = CUSTOMERS.fieldNames()
RECURRENCE_COLUMNS = RECURRENCES.fieldNames()
LINK_COLUMNS = PIX_LINKS.fieldNames()
LOG_COLUMNS = MESSAGE_LOGS.fieldNames()
