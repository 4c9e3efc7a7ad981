"""Dunning: which reminder each charge gets today, its wording and its outbox.

The decision is one scan of the charges with a chain of conditions, joined to
customers; the once-a-day rule is an anti-join against that day's logs on
(payment_id, type), applied before the channel fan-out.  Executors never
send anything: the job ends at an outbox keyed by payment, type, day and
channel, and delivery receipts come back through :func:`log_deliveries`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receivo.functions import formatting as fmt
from receivo.functions import predicates as P
from receivo.functions.text import html_escape, is_blank, whatsapp_number
from receivo.operators.ids import assign_ids, high_water
from receivo.operators.maintenance import mark_overdue

REMINDER_BEFORE = "reminder_before"
DUE_TODAY = "due_today"
OVERDUE = "overdue"
LEAD_DAYS = 2


def reminder_type(as_of: Column, lead_days: int = LEAD_DAYS) -> Column:
    """Type of reminder a charge gets on ``as_of`` (after flagging), or NULL."""
    pending = F.col("status") == "pending"
    return (F.when(pending & (F.col("due_date") == F.date_add(as_of, lead_days)), REMINDER_BEFORE)
            .when(pending & (F.col("due_date") == as_of), DUE_TODAY)
            .when(F.col("status") == "overdue", OVERDUE))


def dunning_candidates(payments: DataFrame, customers: DataFrame, as_of: dt.date,
                       lead_days: int = LEAD_DAYS, flagged: bool = False) -> DataFrame:
    """Charges due a reminder on ``as_of`` with contact fields.

    Late charges are flagged first unless ``flagged`` says that was done.
    """
    p = payments if flagged else mark_overdue(payments, as_of)
    typed = (p.withColumn("type", reminder_type(F.lit(as_of), lead_days))
             .where(F.col("type").isNotNull()))
    contact = customers.select(F.col("id").alias("customer_id"), "name", "phone", "email")
    return (typed.join(contact, "customer_id")
            .select(F.col("id").alias("payment_id"), "type", "customer_id", "name", "phone",
                    "email", "amount", "due_date"))


def logged_on(logs: DataFrame, day: dt.date | Column) -> DataFrame:
    d = day if isinstance(day, Column) else F.lit(day)
    return logs.where(F.to_date("sent_at") == d).select("payment_id", "type").distinct()


def suppress_already_sent(candidates: DataFrame, logs: DataFrame, as_of: dt.date) -> DataFrame:
    """Drop candidates with a log row for the same charge and type on ``as_of``
    (any channel or status)."""
    return candidates.join(logged_on(logs, as_of), ["payment_id", "type"], "left_anti")


def latest_model_messages(replies: DataFrame) -> DataFrame:
    """Per charge, the latest non-blank model-written reminder text."""
    usable = replies.where((F.col("kind") == "message") & F.col("payment_id").isNotNull()
                           & ~is_blank(F.col("text")))
    return (usable.groupBy("payment_id")
            .agg(F.max_by(F.col("text"), F.struct("created_at", "reply_id")).alias("model_text")))


def link_per_charge(links: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """One URL per charge: the highest-id link (live ones only when ``now``)."""
    usable = links
    if now is not None:
        usable = links.where(F.col("expires_at").isNull() | (F.col("expires_at") >= P.moment(now)))
    return (usable.groupBy("payment_id")
            .agg(F.max_by(F.col("url"), F.col("id")).alias("pix_url")))


def template_message(type_: Column, name: Column, amount: Column, due_date: Column,
                     url: Column) -> Column:
    """Reminder wording per type; an unknown type gives ''.

    Inputs are coalesced first so that a missing value never prints as 'null'.
    """
    who = F.coalesce(name, F.lit(""))
    value = fmt.brl(amount)
    due = F.coalesce(fmt.br_date(due_date), F.lit(""))
    link = F.when(url.isNotNull(), F.concat(F.lit(" Pague pelo Pix: "), url)).otherwise(F.lit(""))
    return (F.when(type_ == REMINDER_BEFORE,
                   F.concat(F.lit("Olá, "), who, F.lit(". Lembramos que a cobrança de "), value,
                            F.lit(" vence em "), due, F.lit("."), link))
            .when(type_ == DUE_TODAY,
                  F.concat(F.lit("Olá, "), who, F.lit(". A cobrança de "), value,
                           F.lit(" vence hoje."), link))
            .when(type_ == OVERDUE,
                  F.concat(F.lit("Olá, "), who, F.lit(". A cobrança de "), value,
                           F.lit(" com vencimento em "), due,
                           F.lit(" está em aberto."), link))
            .otherwise(F.lit("")))


def render_messages(candidates: DataFrame, links: DataFrame, replies: DataFrame | None,
                    link_now: dt.datetime | None = None,
                    missing_url: Column | None = None) -> DataFrame:
    """Candidates with ``pix_url``, ``source`` ('model' or 'template') and ``message``.

    ``missing_url``, when given, is the URL of charges without a (live) link,
    for runs that issue those links in the same step.
    """
    out = candidates.join(link_per_charge(links, link_now), "payment_id", "left")
    if missing_url is not None:
        out = out.withColumn("pix_url", F.coalesce(F.col("pix_url"), missing_url))
    if replies is not None:
        out = out.join(latest_model_messages(replies), "payment_id", "left")
    else:
        out = out.withColumn("model_text", F.lit(None).cast("string"))
    template = template_message(F.col("type"), F.col("name"), F.col("amount"),
                                F.col("due_date"), F.col("pix_url"))
    return (out.withColumn("source", F.when(F.col("model_text").isNotNull(), "model")
                           .otherwise("template"))
            .withColumn("message", F.coalesce(F.col("model_text"), template))
            .drop("model_text"))


def build_outbox(messages: DataFrame, company: str, as_of: dt.date) -> DataFrame:
    """One WhatsApp row per message and one e-mail row where there is an address.

    The e-mail body is HTML in which every value from the data is escaped.
    """
    value = fmt.brl(F.col("amount"))
    due = F.coalesce(fmt.br_date(F.col("due_date")), F.lit(""))
    subject = F.when(F.col("type") == DUE_TODAY,
                     F.concat(F.lit(f"{company}: último dia para pagar "), value)) \
        .otherwise(F.concat(F.lit(f"{company}: lembrete de "), value, F.lit(" com data "), due))
    url = F.coalesce(F.col("pix_url"), F.lit(""))
    html = F.concat(
        F.lit("<!DOCTYPE html><html lang=\"pt-BR\"><body><h1>"), F.lit(company),
        F.lit("</h1><p>Olá, <strong>"), html_escape(F.coalesce(F.col("name"), F.lit(""))),
        F.lit("</strong></p><p>Valor: "), value, F.lit("<br>Data: "), due,
        F.lit("</p><div style=\"white-space: pre-line\">"), html_escape(F.col("message")),
        F.lit("</div><p><a href=\""), html_escape(url), F.lit("\">Abrir o link de pagamento</a></p>"),
        F.lit("</body></html>"))
    whatsapp = F.struct(F.lit("whatsapp").alias("channel"),
                        whatsapp_number(F.col("phone")).alias("recipient"),
                        F.lit(None).cast("string").alias("subject"),
                        F.col("message").alias("body"))
    email = F.struct(F.lit("email").alias("channel"), F.col("email").alias("recipient"),
                     subject.alias("subject"), html.alias("body"))
    has_email = F.col("email").isNotNull() & (F.col("email") != "")
    fanned = messages.select(
        "*", F.explode(F.when(has_email, F.array(whatsapp, email))
                       .otherwise(F.array(whatsapp))).alias("_o"))
    return fanned.select("payment_id", "type", "_o.channel", F.lit(as_of).alias("day"),
                         "customer_id", "_o.recipient", "_o.subject", "_o.body",
                         F.col("message"))


def delivery_roundtrip(unsent: DataFrame, receipts: DataFrame, as_of: dt.date) -> DataFrame:
    """Compare the messages of one day's run with their delivery receipts.

    ``unsent`` holds the day's reminders (payment_id, type, email).  A message counts as sent if
    any receipt says so, else as failed if it has one that does, else as missing.  One row for
    each channel, also where nothing was to be sent.
    """
    has_email = F.col("email").isNotNull() & (F.col("email") != "")
    channels = F.when(has_email, F.array(F.lit("whatsapp"), F.lit("email"))).otherwise(
        F.array(F.lit("whatsapp")))
    messages = unsent.select("payment_id", "type", F.explode(channels).alias("channel"))
    answered = (receipts.where(F.col("day") == F.lit(as_of)).groupBy("payment_id", "type", "channel")
                .agg(F.max(F.col("status").isin("sent", "mock")).alias("_sent"),
                     F.max(F.col("status") == "failed").alias("_failed")))
    sent, failed = (F.coalesce(F.col(c), F.lit(False)) for c in ("_sent", "_failed"))
    counts = (messages.join(answered, ["payment_id", "type", "channel"], "left").groupBy("channel")
              .agg(F.count(F.lit(1)).alias("messages"), F.count_if(sent).alias("sent"),
                   F.count_if(~sent & failed).alias("failed"),
                   F.count_if(~sent & ~failed).alias("missing")))
    both = unsent.sparkSession.createDataFrame([("whatsapp",), ("email",)], "channel string")
    return both.join(counts, "channel", "left").na.fill(0)


def dunning_backfill(payments: DataFrame, customers: DataFrame, logs: DataFrame,
                     start: dt.date, end: dt.date, lead_days: int = LEAD_DAYS) -> DataFrame:
    """Replay the daily reminder decision for each day of [start, end].

    Flagging only turns pending into overdue, so a charge's status on a day is
    known in closed form: a pending charge due on d is overdue from d + 1.
    Each charge therefore yields its reminder days directly (one day for the
    two exact-day reminders, a run of days for overdue), and the logs of each
    day are removed by one anti-join on (payment_id, type, day).
    """
    s, e = F.lit(start), F.lit(end)
    pending = F.col("status") == "pending"
    late = pending | (F.col("status") == "overdue")
    first_overdue = F.when(pending, F.greatest(s, F.date_add(F.col("due_date"), 1))).otherwise(s)

    def entry(day, kind: str):
        return F.struct(day.alias("day"), F.lit(kind).alias("type"))

    exact_days = F.when(pending, F.array(
        entry(F.date_sub(F.col("due_date"), lead_days), REMINDER_BEFORE),
        entry(F.col("due_date"), DUE_TODAY)))
    overdue_days = F.when(late & (first_overdue <= e), F.transform(
        F.sequence(first_overdue, e), lambda d: entry(d, OVERDUE)))
    empty = F.array().cast("array<struct<day:date,type:string>>")
    reminders = F.concat(F.coalesce(exact_days, empty), F.coalesce(overdue_days, empty))
    candidates = (payments.where(late)
                  .join(customers.select(F.col("id").alias("customer_id")), "customer_id",
                        "left_semi")
                  .select(F.col("id").alias("payment_id"), F.explode(reminders).alias("_r"))
                  .select("_r.day", "payment_id", "_r.type")
                  .where(F.col("day").between(s, e)))
    sent = (logs.where(F.to_date("sent_at").between(s, e))
            .select(F.to_date("sent_at").alias("day"), "payment_id", "type").distinct())
    return (candidates.join(sent, ["day", "payment_id", "type"], "left_anti")
            .select("day", "payment_id", "type"))


def log_deliveries(logs: DataFrame, receipts: DataFrame, payments: DataFrame,
                   customers: DataFrame, links: DataFrame) -> DataFrame:
    """One new message-log row per successful delivery receipt.

    Failed sends leave no row; exact repeats count once.  The body is the
    delivered reminder text; e-mail bodies start with '[EMAIL] '.
    """
    ok = (receipts.where(F.col("status").isin("sent", "mock")).distinct()
          .join(payments.select(F.col("id").alias("payment_id")), "payment_id", "left_semi"))
    charges = payments.select(F.col("id").alias("payment_id"), "customer_id", "amount",
                              "due_date")
    contact = customers.select(F.col("id").alias("customer_id"), "name")
    detailed = (ok.join(charges, "payment_id", "left").join(contact, "customer_id", "left")
                .join(link_per_charge(links), "payment_id", "left"))
    text = template_message(F.col("type"), F.col("name"), F.col("amount"), F.col("due_date"),
                            F.col("pix_url"))
    body = F.when(F.col("channel") == "email", F.concat(F.lit("[EMAIL] "), text)).otherwise(text)
    keyed = detailed.select("payment_id", "type", "day", "channel", "status", "sent_at",
                            body.alias("message_body"))
    keys = ["payment_id", "type", "day", "channel", "status", "sent_at"]
    return (assign_ids(keyed, keys, high_water(logs))
            .select("id", "payment_id", "type", "status", "channel", "sent_at", "message_body"))
