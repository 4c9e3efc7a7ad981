"""Intake: validate create requests and append customers, charges and plans.

Requests are validated with column expressions into an ``error`` column
(the first rule that fails), so accepted and rejected rows always add up to
the input.  New rows get stable ids from :mod:`receivo.operators.ids`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receivo.functions import jsonfields as J
from receivo.functions.text import full_trim
from receivo.operators.ids import assign_ids
from receivo.operators.maintenance import RECURRING_DESCRIPTION, billing_due_date

# A simple well-formed address: local@domain.tld, no spaces.
EMAIL_PATTERN = r"^[^\s@]+@[^\s@]+\.[^\s@]+\z"



def _doc() -> Column:
    return F.col("doc")


def first_error(*rules: tuple[str, Column]) -> Column:
    """The code of the first rule whose condition is not true, else NULL."""
    out = None
    for code, ok in rules:
        bad = ~F.coalesce(ok, F.lit(False))
        out = F.when(bad, F.lit(code)) if out is None else out.when(bad, F.lit(code))
    return out


def _len_between(name: str, lo: int, hi: int) -> Column:
    return J.is_string(_doc(), name) & F.length(J.string_value(_doc(), name)).between(lo, hi)


def _optional_text(name: str, max_len: int) -> Column:
    return J.is_absent(_doc(), name) | (J.is_string(_doc(), name)
                                     & (F.length(J.string_value(_doc(), name)) <= max_len))


def _trim_or_null(text: Column) -> Column:
    t = full_trim(text)
    return F.when(t != "", t)


def _positive_cents(name: str) -> Column:
    return J.cents(J.numeric_value(_doc(), name))


def _positive_integer(name: str) -> Column:
    v = J.numeric_value(_doc(), name)
    return F.when(J.is_whole(v) & (v > 0), v.try_cast("bigint"))


def validate_customer_requests(requests: DataFrame) -> DataFrame:
    """Customer create requests with parsed fields and ``error``."""
    email = J.string_value(_doc(), "email")
    due_text = J.string_value(_doc(), "due_date")
    amount = _positive_cents("amount")
    error = first_error(
        ("invalid_json", _doc().isNotNull()),
        ("invalid_name", _len_between("name", 1, 200)),
        ("invalid_phone", _len_between("phone", 1, 50)),
        ("invalid_email", J.is_absent(_doc(), "email")
         | (J.is_string(_doc(), "email") & ((email == "") | (email.rlike(EMAIL_PATTERN)
                                                         & (F.length(email) <= 200))))),
        ("invalid_document", _optional_text("document", 20)),
        ("invalid_notes", _optional_text("notes", 1000)),
        ("invalid_amount", J.is_absent(_doc(), "amount") | (amount > 0)),
        ("invalid_due_date", J.is_absent(_doc(), "due_date")
         | (J.is_string(_doc(), "due_date") & ((due_text == "")
                                            | J.strict_date(due_text).isNotNull()))),
        ("invalid_description", _optional_text("description", 500)),
    )
    return requests.select(
        "seq", "received_at", error.alias("error"),
        full_trim(J.string_value(_doc(), "name")).alias("name"),
        full_trim(J.string_value(_doc(), "phone")).alias("phone"),
        _trim_or_null(email).alias("email"),
        _trim_or_null(J.string_value(_doc(), "document")).alias("document"),
        _trim_or_null(J.string_value(_doc(), "notes")).alias("notes"),
        amount.alias("amount"),
        J.strict_date(due_text).alias("due_date"),
        _trim_or_null(J.string_value(_doc(), "description")).alias("charge_description"))


def onboard_customers(requests: DataFrame, customer_high: int, payment_high: int) -> DataFrame:
    """Accepted customer requests with new customer ids and, when amount and
    due date are both given, a new charge id.  Columns follow the result
    table: seq, customer_id, name, phone, email, document, notes, payment_id,
    amount, due_date, description, received_at."""
    valid = validate_customer_requests(requests).where(F.col("error").isNull())
    with_customer = assign_ids(valid, ["seq"], customer_high, "customer_id")
    has_charge = F.col("amount").isNotNull() & F.col("due_date").isNotNull()
    both = (assign_ids(with_customer, ["seq"], payment_high, "_payment_id")
            .withColumn("payment_id", F.when(has_charge, F.col("_payment_id"))))
    keep = F.col("payment_id").isNotNull()
    return both.select(
        "seq", "customer_id", "name", "phone", "email", "document", "notes", "payment_id",
        F.when(keep, F.col("amount")).alias("amount"),
        F.when(keep, F.col("due_date")).alias("due_date"),
        F.when(keep, F.col("charge_description")).alias("description"),
        "received_at")


def validate_payment_requests(requests: DataFrame) -> DataFrame:
    """Charge create requests with parsed fields and ``error``."""
    due_text = J.string_value(_doc(), "due_date")
    error = first_error(
        ("invalid_json", _doc().isNotNull()),
        ("invalid_customer_id", _positive_integer("customer_id").isNotNull()),
        ("invalid_amount", _positive_cents("amount") > 0),
        ("invalid_due_date", J.is_string(_doc(), "due_date") & J.strict_date(due_text).isNotNull()),
        ("invalid_description", _optional_text("description", 500)),
    )
    return requests.select(
        "seq", "received_at", error.alias("error"),
        _positive_integer("customer_id").alias("customer_id"),
        _positive_cents("amount").alias("amount"),
        J.strict_date(due_text).alias("due_date"),
        _trim_or_null(J.string_value(_doc(), "description")).alias("description"))


def split_known(rows: DataFrame, parents: DataFrame, key: str,
                parent_key: str = "id") -> tuple[DataFrame, DataFrame]:
    """Rows whose parent exists, and the others (requests naming an unknown row)."""
    ids = parents.select(F.col(parent_key).alias(key))
    return rows.join(ids, key, "left_semi"), rows.join(ids, key, "left_anti")


def append_payment_requests(requests: DataFrame, customers: DataFrame,
                            payment_high: int) -> tuple[DataFrame, DataFrame]:
    """(accepted charges, rejects).  Rejects carry ``reason``: 'invalid' or
    'unknown_customer'."""
    checked = validate_payment_requests(requests)
    valid = checked.where(F.col("error").isNull())
    known, unknown = split_known(valid, customers, "customer_id")
    accepted = assign_ids(known, ["seq"], payment_high, "payment_id").select(
        "seq", "payment_id", "customer_id", "amount", "due_date", "description",
        F.lit("pending").alias("status"), F.col("received_at").alias("created_at"))
    rejects = (checked.where(F.col("error").isNotNull())
               .select("seq", F.lit("invalid").alias("reason"), "error")
               .unionByName(unknown.select("seq", F.lit("unknown_customer").alias("reason"),
                                           F.lit(None).cast("string").alias("error"))))
    return accepted, rejects


def validate_recurrence_requests(requests: DataFrame) -> DataFrame:
    """Plan create requests with parsed fields and ``error``."""
    dom = J.numeric_value(_doc(), "day_of_month")
    dom_ok = J.is_absent(_doc(), "day_of_month") | (J.is_whole(dom) & dom.between(1, 28))
    error = first_error(
        ("invalid_json", _doc().isNotNull()),
        ("invalid_customer_id", _positive_integer("customer_id").isNotNull()),
        ("invalid_amount", _positive_cents("amount") > 0),
        ("invalid_description", _optional_text("description", 500)),
        ("invalid_day_of_month", dom_ok),
    )
    return requests.select(
        "seq", "received_at", error.alias("error"),
        _positive_integer("customer_id").alias("customer_id"),
        _positive_cents("amount").alias("amount"),
        J.string_value(_doc(), "description").alias("description"),
        F.coalesce(dom.try_cast("int"), F.lit(1)).alias("day_of_month"))


def add_recurrence_requests(requests: DataFrame, customers: DataFrame, plan_high: int,
                            payment_high: int) -> tuple[DataFrame, DataFrame]:
    """(accepted plans with their first charge, rejects)."""
    checked = validate_recurrence_requests(requests)
    valid = checked.where(F.col("error").isNull())
    known, unknown = split_known(valid, customers, "customer_id")
    plans = assign_ids(known, ["seq"], plan_high, "recurrence_id")
    plans = assign_ids(plans, ["seq"], payment_high, "payment_id")
    first_due = billing_due_date(F.to_date("received_at"), F.col("day_of_month"))
    charge_text = F.coalesce(F.when(F.col("description") != "", F.col("description")),
                             F.lit(RECURRING_DESCRIPTION))
    accepted = plans.select("seq", "recurrence_id", "customer_id", "amount", "description",
                            "day_of_month", "payment_id", first_due.alias("first_due_date"),
                            charge_text.alias("charge_description"), "received_at")
    rejects = (checked.where(F.col("error").isNotNull())
               .select("seq", F.lit("invalid").alias("reason"), "error")
               .unionByName(unknown.select("seq", F.lit("unknown_customer").alias("reason"),
                                           F.lit(None).cast("string").alias("error"))))
    return accepted, rejects


def import_rows(requests: DataFrame, customer_high: int) -> tuple[DataFrame, DataFrame]:
    """Bulk-import requests: (accepted rows with new ids, error lines).

    Element i of ``rows`` is accepted when name and phone are non-empty
    strings; it is numbered ``i + 2`` as in the uploaded file.  A request
    without a non-empty ``rows`` array is rejected whole (line_no NULL).
    """
    rows = F.try_variant_get(_doc(), "$.rows", "array<variant>")
    usable = F.coalesce(F.size(rows) > 0, F.lit(False))
    whole_rejects = requests.where(~usable).select(
        "seq", F.lit(None).cast("int").alias("line_no"),
        F.lit("a requisição não traz linhas").alias("error"))
    elements = (requests.where(usable)
                .select("seq", "received_at", F.posexplode(rows).alias("_i", "_row")))
    el = F.col("_row")

    def text(name: str) -> Column:
        return F.when(J.is_string(el, name), F.variant_get(el, f"$.{name}", "string"))

    def as_sent(name: str) -> Column:
        v = F.variant_get(el, f"$.{name}", "string")
        return F.when(v != "", v)

    ok = F.coalesce((text("name") != "") & (text("phone") != ""), F.lit(False))
    numbered = elements.withColumn("line_no", (F.col("_i") + 2).cast("int"))
    accepted = assign_ids(numbered.where(ok), ["seq", "line_no"], customer_high).select(
        "seq", "line_no", "id", full_trim(text("name")).alias("name"),
        full_trim(text("phone")).alias("phone"), as_sent("email").alias("email"),
        as_sent("document").alias("document"), as_sent("notes").alias("notes"),
        F.col("received_at").alias("created_at"))
    errors = numbered.where(~ok).select(
        "seq", "line_no", F.concat(F.lit("Linha "), F.col("line_no").cast("string"),
                                   F.lit(": falta nome ou telefone")).alias("error"))
    return accepted, whole_rejects.unionByName(errors)
