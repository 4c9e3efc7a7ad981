"""Payment links: liveness, issue and reissue, lookup, and gateway requests."""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivo import schemas
from receivo.functions import predicates as P
from receivo.functions.text import phone_digits
from receivo.operators.ids import assign_ids, high_water

LINK_DAYS = 3
DEFAULT_DESCRIPTION = "Cobrança"


def is_live(now: dt.datetime):
    return F.col("expires_at").isNull() | (F.col("expires_at") >= P.moment(now))


def new_secret() -> str:
    """A random secret for the links of one run."""
    return secrets.token_hex(32)


def link_token(payment_id, issued_at, secret: str):
    """A token that is hard to guess but stable under retries of one issue:
    SHA-256 of the charge id, the issue time and a caller secret."""
    return F.sha2(F.concat_ws("|", payment_id.cast("string"), issued_at.cast("string"),
                              F.lit(secret)), 256)


def issued_url(payment_id, issued_at, base_url: str, secret: str):
    """URL of a link issued without a gateway answer: ``{base}/pix/{token}``."""
    return F.concat(F.lit(f"{base_url}/pix/"), link_token(payment_id, issued_at, secret))


def issue_links(links: DataFrame, targets: DataFrame, now: dt.datetime | None, base_url: str,
                secret: str | None = None, link_high: int | None = None) -> DataFrame:
    """One new link row per target charge.

    Tokens derive from ``secret``; without one, a random secret is drawn for this call.

    ``targets`` has ``payment_id`` and optional gateway answer columns
    ``invoice_url``, ``charge_id``, ``pix_copy_paste``.  An existing link of
    the charge (the highest id) keeps its id and created_at; otherwise a new id
    is assigned.  The URL is the gateway's invoice URL or ``{base}/pix/{token}``.
    Targets may carry their own ``issued_at``; otherwise ``now`` is used.
    """
    if "issued_at" not in targets.columns:
        targets = targets.withColumn("issued_at", P.moment(now))
    for c in ("invoice_url", "charge_id", "pix_copy_paste"):
        if c not in targets.columns:
            targets = targets.withColumn(c, F.lit(None).cast("string"))
    current = (links.groupBy("payment_id")
               .agg(F.max_by(F.struct("id", "created_at"), F.col("id")).alias("_old")))
    high = high_water(links) if link_high is None else link_high
    # Every target gets a candidate new id in the same pass; charges that
    # already have a link keep theirs (new ids may therefore have gaps).
    rows = (assign_ids(targets.join(current, "payment_id", "left"), ["payment_id"], high,
                       "_new_id")
            .withColumn("link_id", F.coalesce(F.col("_old.id"), F.col("_new_id")))
            .withColumn("_created", F.when(F.col("_old").isNotNull(), F.col("_old.created_at"))
                        .otherwise(F.col("issued_at"))))
    token = link_token(F.col("payment_id"), F.col("issued_at"), secret or new_secret())
    return rows.select(
        "payment_id", "link_id",
        token.alias("token"),
        F.coalesce(F.col("invoice_url"), F.concat(F.lit(f"{base_url}/pix/"), token)).alias("url"),
        F.timestamp_add("DAY", F.lit(LINK_DAYS), F.col("issued_at")).alias("expires_at"),
        F.col("_created").alias("created_at"),
        F.col("charge_id").alias("gateway_charge_id"),
        "pix_copy_paste")


def upsert_links(links: DataFrame, issued: DataFrame) -> DataFrame:
    """The links table with issued rows replacing the rows of the same id."""
    new_rows = issued.select(F.col("link_id").alias("id"), "payment_id", "token", "url",
                             "expires_at", "gateway_charge_id", "pix_copy_paste", "created_at")
    kept = links.join(new_rows.select("id"), "id", "left_anti")
    return kept.unionByName(new_rows.select(*schemas.LINK_COLUMNS))


def refresh_targets(payments: DataFrame, links: DataFrame, logs: DataFrame,
                    now: dt.datetime) -> DataFrame:
    """Charges that need a new link: pending ones, and overdue ones not yet
    reminded on the day of ``now``, when they have no live link."""
    reminded_today = (logs.where(F.to_date("sent_at") == F.lit(now.date()))
                      .select("payment_id").distinct())
    pending = payments.where(F.col("status") == "pending").select(F.col("id").alias("payment_id"))
    overdue = (payments.where(F.col("status") == "overdue")
               .select(F.col("id").alias("payment_id"))
               .join(reminded_today, "payment_id", "left_anti"))
    live = links.where(is_live(now)).select("payment_id").distinct()
    return pending.unionByName(overdue).join(live, "payment_id", "left_anti")


def refresh_links(payments: DataFrame, links: DataFrame, logs: DataFrame, now: dt.datetime,
                  base_url: str, secret: str | None = None) -> DataFrame:
    """Reissued links for charges without a live one (see :func:`refresh_targets`)."""
    return issue_links(links, refresh_targets(payments, links, logs, now), now, base_url, secret)


def gateway_answers(results: DataFrame, payments: DataFrame) -> DataFrame:
    """One usable gateway answer per known charge (the smallest charge_id)."""
    usable = (results.where(F.col("charge_id").isNotNull())
              .join(payments.select(F.col("id").alias("payment_id")), "payment_id", "left_semi"))
    return (usable.groupBy("payment_id")
            .agg(F.min_by(F.struct("charge_id", "invoice_url", "pix_copy_paste"),
                          F.col("charge_id")).alias("_a"))
            .select("payment_id", "_a.charge_id", "_a.invoice_url", "_a.pix_copy_paste"))


def resolve_links(tokens: DataFrame, links: DataFrame, payments: DataFrame,
                  customers: DataFrame, now: dt.datetime, default_key: str) -> DataFrame:
    """Token lookups: 'ok' with payer and Pix key, 'expired', or 'not_found'.

    A token resolves when its link's charge and that charge's customer exist;
    charge status is ignored.
    """
    resolved = (links.select("token", "payment_id", "expires_at", "pix_copy_paste")
                .join(payments.select(F.col("id").alias("payment_id"), "customer_id", "amount",
                                      "due_date"), "payment_id")
                .join(customers.select(F.col("id").alias("customer_id"),
                                       F.col("name").alias("customer_name")), "customer_id"))
    joined = tokens.select("token").join(resolved, "token", "left")
    outcome = (F.when(F.col("payment_id").isNull(), "not_found")
               .when(F.col("expires_at") < P.moment(now), "expired").otherwise("ok"))
    ok = outcome == "ok"
    return joined.select(
        "token", outcome.alias("outcome"),
        F.when(ok, F.col("customer_name")).alias("customer_name"),
        F.when(ok, F.col("amount")).alias("amount"),
        F.when(ok, F.col("due_date")).alias("due_date"),
        F.when(ok, F.coalesce(F.col("pix_copy_paste"), F.lit(default_key))).alias("pix_key"))


def gateway_matches(customers: DataFrame, gateway_customers: DataFrame) -> DataFrame:
    """Look customers up at the gateway by exact name; smallest id wins.

    Gateway customers are reduced to one row per name before the join, so
    namesakes on either side never multiply rows.
    """
    by_name = gateway_customers.groupBy("name").agg(F.min("id").alias("gateway_customer_id"))
    joined = customers.select(F.col("id").alias("customer_id"), "name", "phone") \
        .join(by_name, "name", "left")
    return joined.select(
        "customer_id",
        F.when(F.col("gateway_customer_id").isNotNull(), "match").otherwise("create")
        .alias("action"),
        "gateway_customer_id",
        phone_digits(F.col("phone")).alias("mobile_phone"))


def gateway_charge_requests(payments: DataFrame, customers: DataFrame, links: DataFrame,
                            gateway_customers: DataFrame, now: dt.datetime) -> DataFrame:
    """Charge requests for open charges of existing customers without a live link."""
    live = links.where(is_live(now)).select("payment_id").distinct()
    targets = (payments.where(F.col("status").isin("pending", "overdue"))
               .join(live.withColumnRenamed("payment_id", "id"), "id", "left_anti"))
    matches = gateway_matches(customers, gateway_customers)
    joined = targets.join(matches, "customer_id")
    return joined.select(
        F.col("id").alias("payment_id"), "gateway_customer_id",
        F.lit("PIX").alias("billing_type"), F.col("amount").alias("value"), "due_date",
        F.coalesce(F.when(F.col("description") != "", F.col("description")),
                   F.lit(DEFAULT_DESCRIPTION)).alias("description"),
        F.col("id").cast("string").alias("external_reference"))


def gateway_request_bodies(requests: DataFrame) -> DataFrame:
    """The JSON body of each charge request, as sent to the gateway."""
    body = F.to_json(F.struct(
        F.col("gateway_customer_id").alias("customer"), F.col("billing_type").alias("billingType"),
        F.col("value"), F.date_format("due_date", "yyyy-MM-dd").alias("dueDate"),
        F.col("description"), F.col("external_reference").alias("externalReference")))
    return requests.select("payment_id", body.alias("body"))
