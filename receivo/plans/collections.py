"""Collections jobs: dunning, reminders, links and gateway requests."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receivo import schemas
from receivo.functions import predicates as P
from receivo.operators import dunning, links
from receivo.operators.maintenance import mark_overdue
from receivo.plans import defaults as D
from receivo.sources.ledger import Ledger, load_ledger, read_table
from receivo.sources.writers import write_snapshot


@dataclass(frozen=True)
class CycleResult:
    """Outputs of one dunning run."""

    payments: DataFrame     # the payments table with late charges flagged
    links: DataFrame        # the links table with reissued links upserted
    reminders: DataFrame    # one row per charge to remind of, with its type
    outbox: DataFrame       # one row per (payment, type, day, channel)
    counts: DataFrame       # one row: flagged, pending_reminders, overdue_reminders


def dunning_cycle(ledger: Ledger, now: dt.datetime, replies: DataFrame | None = None,
                  base_url: str = D.BASE_URL, company: str = D.COMPANY_NAME,
                  secret: str | None = None) -> CycleResult:
    """The hourly collections run as one plan.

    Flag late charges, reissue missing or expired links, select today's
    reminders not yet logged, render them and fan them out per channel.  Link
    tokens derive from ``secret``, or from a random one drawn for the run.
    """
    secret = secret or links.new_secret()
    as_of = now.date()
    flagged = mark_overdue(ledger.payments, as_of)
    candidates = dunning.suppress_already_sent(
        dunning.dunning_candidates(flagged, ledger.customers, as_of, flagged=True),
        ledger.message_logs, as_of)
    # Reissue for the standard targets, and for any candidate still without a
    # live link, so that every message carries one.  A reissued link's URL
    # depends only on the charge, the run time and the secret, so the outbox
    # does not wait for the links table to be rebuilt.
    live = ledger.pix_links.where(links.is_live(now)).select("payment_id").distinct()
    needy = candidates.select("payment_id").join(live, "payment_id", "left_anti")
    targets = (links.refresh_targets(flagged, ledger.pix_links, ledger.message_logs, now)
               .unionByName(needy).distinct())
    issued = links.issue_links(ledger.pix_links, targets, now, base_url, secret)
    new_links = links.upsert_links(ledger.pix_links, issued)
    reissued = links.issued_url(F.col("payment_id"), P.moment(now), base_url, secret)
    messages = dunning.render_messages(candidates, ledger.pix_links, replies, link_now=now,
                                       missing_url=reissued)
    outbox = dunning.build_outbox(messages, company, as_of)
    counts = cycle_counts(ledger.payments, candidates, as_of)
    return CycleResult(flagged, new_links, candidates, outbox, counts)


def write_cycle(spark: SparkSession, result: CycleResult, out_dir: str) -> str:
    """Write one run's tables together: payments, pix_links, the outbox
    (partitioned by day) and the run counts, then the commit marker."""
    return write_snapshot(spark, {"payments": result.payments, "pix_links": result.links,
                                  "outbox": result.outbox, "counts": result.counts},
                          out_dir, partition_by={"outbox": ["day"]})


def cycle_counts(payments: DataFrame, candidates: DataFrame, as_of: dt.date) -> DataFrame:
    """One row: charges flagged, pending-type and overdue reminders to send."""
    flagged = payments.agg(P.count_if(P.lapsed(as_of)).alias("flagged"))
    sends = candidates.agg(
        F.count_if(F.col("type").isin(dunning.REMINDER_BEFORE, dunning.DUE_TODAY))
        .alias("pending_reminders"),
        F.count_if(F.col("type") == dunning.OVERDUE).alias("overdue_reminders"))
    return (flagged.unionByName(sends, allowMissingColumns=True)
            .agg(*[F.max(c).alias(c)
                   for c in ("flagged", "pending_reminders", "overdue_reminders")]))


def hourly_dunning_cycle_job(spark: SparkSession, path: str,
                             now: dt.datetime = D.SNAPSHOT_TIME,
                             use_model_text: bool = False) -> DataFrame:
    """The outbox of one hourly run.

    By default every message is the template wording, which always names the
    customer and carries the charge's live link; ``use_model_text`` prefers
    model-written text where there is some.
    """
    replies = read_table(spark, path, "model_replies") if use_model_text else None
    result = dunning_cycle(_ledger_for_day(spark, path, now.date()), now, replies)
    return result.outbox.select("payment_id", "type", "channel", "day", "customer_id",
                                "recipient", "message")


def dunning_candidates_job(spark: SparkSession, path: str, as_of: dt.date = D.AS_OF) -> DataFrame:
    """Charges due a reminder on a day, after flagging, with contact fields."""
    led = load_ledger(spark, path)
    return dunning.dunning_candidates(led.payments, led.customers, as_of)


def _ledger_for_day(spark: SparkSession, path: str, day: dt.date) -> Ledger:
    """The ledger with only the message logs of ``day`` (enough for the
    once-a-day checks; whole days are skipped when logs are partitioned)."""
    return load_ledger(spark, path).with_tables(
        message_logs=read_table(spark, path, "message_logs", days=(day, day)))


def _unsent(spark: SparkSession, path: str, as_of: dt.date) -> tuple[Ledger, DataFrame]:
    led = _ledger_for_day(spark, path, as_of)
    cands = dunning.dunning_candidates(led.payments, led.customers, as_of)
    return led, dunning.suppress_already_sent(cands, led.message_logs, as_of)


def suppress_already_sent_job(spark: SparkSession, path: str,
                              as_of: dt.date = D.AS_OF) -> DataFrame:
    """Candidates of the day not yet reminded for that charge and type."""
    return _unsent(spark, path, as_of)[1].select("payment_id", "type")


def render_reminders_job(spark: SparkSession, path: str, as_of: dt.date = D.AS_OF) -> DataFrame:
    """Reminder text for each unsent candidate, model-written when available."""
    led, unsent = _unsent(spark, path, as_of)
    rendered = dunning.render_messages(unsent, led.pix_links,
                                       read_table(spark, path, "model_replies"))
    return rendered.select("payment_id", "type", "source", "message")


def build_outbox_job(spark: SparkSession, path: str, as_of: dt.date = D.AS_OF,
                     company: str = D.COMPANY_NAME) -> DataFrame:
    """WhatsApp and e-mail outbox rows for the day's reminders."""
    led, unsent = _unsent(spark, path, as_of)
    rendered = dunning.render_messages(unsent, led.pix_links,
                                       read_table(spark, path, "model_replies"))
    return dunning.build_outbox(rendered, company, as_of).select(
        "payment_id", "type", "channel", "recipient", "subject", "body")


def dunning_backfill_job(spark: SparkSession, path: str, start: dt.date = dt.date(2025, 6, 15),
                         end: dt.date = dt.date(2025, 7, 5)) -> DataFrame:
    """The daily reminder decision replayed over a range of days."""
    led = load_ledger(spark, path)
    logs = read_table(spark, path, "message_logs", days=(start, end))
    return dunning.dunning_backfill(led.payments, led.customers, logs, start, end)


def delivery_receipt_logging_job(spark: SparkSession, path: str) -> DataFrame:
    """New message-log rows for successful delivery receipts."""
    led = load_ledger(spark, path)
    return dunning.log_deliveries(led.message_logs, read_table(spark, path, "delivery_receipts"),
                                  led.payments, led.customers, led.pix_links)


def apply_deliveries(ledger: Ledger, receipts: DataFrame) -> Ledger:
    """The ledger with delivered reminders added to its message log, so that the
    next run of the same day doesn't send them again."""
    new = dunning.log_deliveries(ledger.message_logs, receipts, ledger.payments,
                                 ledger.customers, ledger.pix_links)
    return ledger.with_tables(message_logs=ledger.message_logs.unionByName(
        new.select(*schemas.LOG_COLUMNS)))


def dunning_outbox_receipts_roundtrip_job(spark: SparkSession, path: str, as_of: dt.date = D.AS_OF) -> DataFrame:
    """Per channel: messages of the day's reminder run that were sent, failed or have no receipt."""
    _, unsent = _unsent(spark, path, as_of)
    return dunning.delivery_roundtrip(unsent, read_table(spark, path, "delivery_receipts"), as_of)


def payment_link_refresh_job(spark: SparkSession, path: str, now: dt.datetime = D.SNAPSHOT_TIME,
                             base_url: str = D.BASE_URL, secret: str | None = None) -> DataFrame:
    """Reissued links for charges without a live one."""
    led = _ledger_for_day(spark, path, now.date())
    return links.refresh_links(led.payments, led.pix_links, led.message_logs, now, base_url,
                               secret)


def issue_links_job(spark: SparkSession, path: str, now: dt.datetime = D.LINK_ISSUE_TIME,
                    base_url: str = D.BASE_URL, secret: str | None = None) -> DataFrame:
    """Links built from the gateway's answers to charge requests."""
    led = load_ledger(spark, path)
    answers = links.gateway_answers(read_table(spark, path, "gateway_results"), led.payments)
    return links.issue_links(led.pix_links, answers, now, base_url, secret)


def gateway_customer_matching_job(spark: SparkSession, path: str) -> DataFrame:
    """Each customer matched at the gateway by name, or a create request."""
    return links.gateway_matches(read_table(spark, path, "customers"),
                                 read_table(spark, path, "gateway_customers"))


def gateway_charge_requests_job(spark: SparkSession, path: str,
                                now: dt.datetime = D.SNAPSHOT_TIME) -> DataFrame:
    """Gateway charge requests for open charges without a live link."""
    led = load_ledger(spark, path)
    return links.gateway_charge_requests(led.payments, led.customers, led.pix_links,
                                         read_table(spark, path, "gateway_customers"), now)


def payment_link_lookup(spark: SparkSession, path: str, tokens: DataFrame,
                        now: dt.datetime = D.SNAPSHOT_TIME,
                        default_key: str = D.DEFAULT_PIX_KEY) -> DataFrame:
    """Resolve a table of looked-up tokens against the snapshot."""
    led = load_ledger(spark, path)
    return links.resolve_links(tokens, led.pix_links, led.payments, led.customers, now,
                               default_key)
