"""Customers registered more than once: find them, and merge each into one.

Two registrations are the same customer when they share a phone, a document or an e-mail address,
directly or through others.  Registrations that share a value are linked to the smallest id that has
it, so a value that very many share gives one link each, never a pair for every two of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivo import schemas
from receivo.functions.text import full_trim, is_blank, phone_digits, whatsapp_number
from receivo.operators.components import components
from receivo.sources.ledger import Ledger

MERGED_FIELDS = ("name", "phone", "email", "document", "notes")


def contact_values(customers: DataFrame) -> DataFrame:
    """The values that identify each customer: id, kind, value.

    Phones count with 12 or 13 digits, country code 55 included; documents with 11 or 14 digits;
    e-mail addresses with an @, whatever their case.
    """
    phone, document = whatsapp_number(F.col("phone")), phone_digits(F.col("document"))
    email = F.lower(full_trim(F.col("email")))
    values = {"phone": F.when(F.length(phone).isin(12, 13), phone),
              "document": F.when(F.length(document).isin(11, 14), document),
              "email": F.when(email.contains("@"), email)}
    found = F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in values.items()])
    return customers.select("id", F.inline(found)).where(F.col("value").isNotNull())


def registrations(customers: DataFrame) -> DataFrame:
    """The registration that each one belongs to: id, group_id.

    ``group_id`` is the smallest id that a registration is linked with, or its own.
    """
    values = contact_values(customers)
    first = values.groupBy("kind", "value").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    links = (values.join(first.where("first < last"), ["kind", "value"])
             .where("id != first").select("id", "first").distinct())
    groups = components(links).withColumnRenamed("node", "id")
    return customers.select("id").distinct().join(groups, "id", "left").select(
        "id", F.coalesce("root", "id").alias("group_id"))


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Registrations of customers who have more than one: id, group_id, members."""
    found = registrations(customers)
    sizes = found.groupBy("group_id").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    return found.join(sizes, "group_id").select("id", "group_id", "members")


@dataclass(frozen=True)
class Merge:
    """The ledger with one registration per customer, and the id that each old one became."""

    ledger: Ledger
    id_map: DataFrame        # old_id, id
    members: DataFrame       # id, members


def merge_customers(ledger: Ledger, found: DataFrame) -> Merge:
    """Merge the registrations of each group (``found``, see :func:`registrations`).

    The smallest id survives.  Each field keeps its value where there is one, and takes that of the
    next registration where it is empty.  Charges and plans move to the surviving id, none is lost;
    those of unknown customers stay as they are.  Merging the result again changes nothing.
    """
    rows = ledger.customers.join(found, "id")

    def kept(field: str):
        filled = F.min_by(field, F.when(~is_blank(F.col(field)), F.col("id")))
        return F.coalesce(filled, F.min_by(field, "id")).alias(field)

    merged = rows.groupBy("group_id").agg(
        *map(kept, MERGED_FIELDS), F.min("created_at").alias("created_at"), F.count(F.lit(1)).alias("members"))
    merged = merged.withColumnRenamed("group_id", "id")
    moved = found.where("id != group_id").select(F.col("id").alias("customer_id"), "group_id")

    def repointed(table: DataFrame, columns: list[str]) -> DataFrame:
        owner = F.coalesce("group_id", "customer_id")
        return table.join(moved, "customer_id", "left").withColumn("customer_id", owner).select(*columns)

    return Merge(
        ledger.with_tables(customers=merged.select(*schemas.CUSTOMER_COLUMNS),
                           payments=repointed(ledger.payments, schemas.PAYMENT_COLUMNS),
                           recurrences=repointed(ledger.recurrences, schemas.RECURRENCE_COLUMNS)),
        found.select(F.col("id").alias("old_id"), F.col("group_id").alias("id")),
        merged.select("id", "members"))


def merged_accounts(ledger: Ledger, members: DataFrame) -> DataFrame:
    """Each customer after a merge, with the number of registrations, charges and plans and the sum billed."""
    charges = ledger.payments.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("charges"), F.sum("amount").cast("decimal(28,2)").alias("billed"))
    plans = ledger.recurrences.groupBy("customer_id").agg(F.count(F.lit(1)).alias("plans"))
    joined = (ledger.customers.join(members, "id")
              .join(charges.withColumnRenamed("customer_id", "id"), "id", "left")
              .join(plans.withColumnRenamed("customer_id", "id"), "id", "left"))
    return joined.select(
        "id", *MERGED_FIELDS, "created_at", "members", F.coalesce("charges", F.lit(0)).alias("charges"),
        F.coalesce("billed", F.lit(0)).cast("decimal(28,2)").alias("billed"), F.coalesce("plans", F.lit(0)).alias("plans"))
