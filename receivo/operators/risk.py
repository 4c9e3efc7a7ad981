"""Risk: features for the hosted text model, parsing its replies, prompts,
a portfolio digest, a rule-based portfolio score and a late-payment model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from receivo.functions import formatting as fmt
from receivo.functions import jsonfields as J
from receivo.functions import predicates as P
from receivo.operators import reports
from receivo.operators.listings import latest_payments
from receivo.operators.ranking import with_position

UNAVAILABLE_HEADLINE = "Análise indisponível"
DEFAULT_SCORE = 50.0
DEFAULT_DESCRIPTION = "cobrança geral"


def score_band(score: Column) -> Column:
    return (F.when(score >= 70, "green").when(score >= 40, "amber")
            .when(score.isNotNull(), "red"))


def parse_risk_reports(replies: DataFrame) -> DataFrame:
    """Risk replies to score, band, headline, insights, names and recommendation.

    The whole trimmed text is parsed as JSON, else the span from the first
    '{' to the last '}'.  Without a span the neutral default report is used;
    a span that is not JSON is marked ``parse_error``.
    """
    text = F.trim(F.col("text"))
    whole = J.parse(text)
    span = F.regexp_extract(F.coalesce(text, F.lit("")), r"(?s)\{.*\}", 0)
    doc = F.coalesce(whole, F.when(span != "", J.parse(span)))
    no_span = whole.isNull() & (span == "")
    error = whole.isNull() & (span != "") & doc.isNull()
    score_type = F.schema_of_variant(F.variant_get(doc, "$.score", "variant"))
    score_text = F.variant_get(doc, "$.score", "string")
    numeric = F.coalesce(score_type.isin("BIGINT", "INT", "DOUBLE", "FLOAT")
                         | score_type.startswith("DECIMAL"), F.lit(False))
    numeric_text = (score_type == "STRING") & score_text.rlike(J.NUMERIC_TEXT)
    score = F.when(numeric | numeric_text, score_text.try_cast("double"))

    def strings(name: str) -> Column:
        return F.coalesce(F.try_variant_get(doc, f"$.{name}", "array<string>"),
                          F.array().cast("array<string>"))

    def text_field(name: str) -> Column:
        return F.try_variant_get(doc, f"$.{name}", "string")

    empty = F.array().cast("array<string>")
    null_s, null_a = F.lit(None).cast("string"), F.lit(None).cast("array<string>")

    def pick(default: Column, err: Column, parsed: Column) -> Column:
        return F.when(no_span, default).when(error, err).otherwise(parsed)

    final_score = pick(F.lit(DEFAULT_SCORE), F.lit(None).cast("double"), score)
    return (replies.where(F.col("kind") == "risk")
            .select("reply_id",
                    error.alias("parse_error"),
                    final_score.alias("score"),
                    score_band(final_score).alias("band"),
                    pick(F.lit(UNAVAILABLE_HEADLINE), null_s, text_field("headline"))
                    .alias("headline"),
                    pick(empty, null_a, strings("insights")).alias("insights"),
                    pick(empty, null_a, strings("high_risk_customers"))
                    .alias("high_risk_customers"),
                    pick(F.lit(""), null_s, text_field("recommendation"))
                    .alias("recommendation")))


def _money(amount: Column) -> Column:
    """An amount as shown to people and as a plain number: 'R$ 1.234,50 (1234.50)'."""
    return F.concat(fmt.brl(amount), F.lit(" ("),
                    F.coalesce(amount.cast("string"), F.lit("0")), F.lit(")"))


def _day(day: Column) -> Column:
    """A date as shown to people and in ISO form: '05/01/2025 (2025-01-05)'."""
    return F.concat(F.coalesce(fmt.br_date(day), F.lit("")), F.lit(" ("),
                    F.coalesce(day.cast("string"), F.lit("")), F.lit(")"))


def collection_prompts(payments: DataFrame, customers: DataFrame, links: DataFrame,
                       as_of: dt.date, base_url: str) -> DataFrame:
    """One text-generation input per open charge of an existing customer."""
    link = (links.groupBy("payment_id").agg(F.max_by("url", "id").alias("_url"))
            .withColumnRenamed("payment_id", "id"))
    charges = (payments.where(P.open_())
               .join(customers.select(F.col("id").alias("customer_id"),
                                      F.col("name").alias("customer_name")), "customer_id")
               .join(link, "id", "left"))
    days = F.greatest(F.datediff(F.lit(as_of), F.col("due_date")), F.lit(0))
    description = F.coalesce(F.when(F.col("description") != "", F.col("description")),
                             F.lit(DEFAULT_DESCRIPTION))
    link_url = F.coalesce(F.col("_url"), F.lit(f"{base_url}/pix/demo"))
    prompt = F.concat(
        F.lit("Escreva uma mensagem de cobrança educada para WhatsApp. Cliente: "),
        F.coalesce(F.col("customer_name"), F.lit("")), F.lit(". Valor: "), _money(F.col("amount")),
        F.lit(". Vencimento: "), _day(F.col("due_date")), F.lit(". Dias em atraso: "),
        days.cast("string"), F.lit(". Referente a: "), description,
        F.lit(". Link de pagamento: "), link_url, F.lit("."))
    return charges.select(F.col("id").alias("payment_id"), "customer_name", "amount",
                          "due_date", days.alias("days_overdue"), description.alias("description"),
                          link_url.alias("link"), prompt.alias("prompt"))


def portfolio_context(customers: DataFrame, payments: DataFrame, as_of: dt.date,
                      k: int = 20) -> DataFrame:
    """The assistant's portfolio digest as (section, position, line) rows,
    never one giant string."""
    summary = reports.portfolio_summary(payments, as_of)
    totals = summary.select(F.explode(F.array(
        F.struct(F.lit(1).alias("position"),
                 F.concat(F.lit("Total a receber: "), _money(F.col("total_to_receive"))).alias("line")),
        F.struct(F.lit(2).alias("position"),
                 F.concat(F.lit("Total recebido: "), _money(F.col("total_received"))).alias("line")),
        F.struct(F.lit(3).alias("position"),
                 F.concat(F.lit("Total em atraso: "), _money(F.col("total_overdue"))).alias("line")),
        F.struct(F.lit(4).alias("position"),
                 F.concat(F.lit("Total pendente: "), _money(F.col("total_pending"))).alias("line")),
    )).alias("t")).select(F.lit("totals").alias("section"),
                          F.col("t.position").cast("bigint").alias("position"),
                          F.col("t.line").alias("line"))
    count = customers.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("totals").alias("section"), F.lit(5).cast("bigint").alias("position"),
        F.concat(F.lit("Clientes cadastrados: "), F.col("n").cast("string")).alias("line"))
    paid_totals = reports.customer_paid_totals(customers, payments)
    per_customer = with_position(paid_totals, "id").select(
        F.lit("customers").alias("section"), F.col("position").cast("bigint"),
        F.concat(F.lit("Cliente: "), F.coalesce(F.col("name"), F.lit("")),
                 F.lit(" | cobranças: "), F.col("total_payments").cast("string"),
                 F.lit(" | pago: "), _money(F.col("paid_amount"))).alias("line"))
    latest = latest_payments(payments, customers, k).select(
        F.lit("latest").alias("section"), F.col("rank").cast("bigint").alias("position"),
        F.concat(F.coalesce(F.col("customer_name"), F.lit("")), F.lit(" | "),
                 _money(F.col("amount")), F.lit(" | vence "), _day(F.col("due_date")),
                 F.lit(" | "), F.col("status")).alias("line"))
    return totals.unionByName(count).unionByName(per_customer).unionByName(latest)


def portfolio_risk_score(customers: DataFrame, payments: DataFrame, as_of: dt.date,
                         top: int = 5) -> DataFrame:
    """A rule-based portfolio score 0-100 in the hosted model's report shape.

    score = 100 x (1 - late share of the amount billed and not cancelled),
    where late counts flagged and lapsed charges.  The high-risk customers
    are the ``top`` customers with late charges by amount still owed.
    """
    totals = payments.agg(P.sum_if(P.billed()).alias("billed"),
                          P.sum_if(P.late(as_of)).alias("late"),
                          P.sum_if(P.paid()).alias("received"),
                          P.count_if(P.late(as_of)).alias("late_count"))
    features = reports.customer_risk_features(customers, payments, as_of)
    # Largest amount owed first, ties to the lower id: sort structs keyed by
    # the negated amount, then the id.
    risky = (features.where(F.col("overdue") > 0)
             .orderBy(F.col("total_owed").desc(), F.col("id").asc()).limit(top)
             .agg(F.array_sort(F.collect_list(F.struct(
                 (-F.col("total_owed")).alias("key"), F.col("id"), F.col("name")))).alias("_r"))
             .select(F.transform("_r", lambda x: x["name"]).alias("high_risk_customers")))
    share = F.when(F.col("billed") > 0, F.col("late") / F.col("billed")).otherwise(F.lit(0))
    score = F.round((1 - share) * 100, 1).cast("double")
    report = totals.select(
        score.alias("score"),
        F.concat(F.lit("Inadimplência de "), F.format_number(share * 100, 1),
                 F.lit("% do valor faturado")).alias("headline"),
        F.array(F.concat(F.lit("Recebido: "), fmt.brl(F.col("received"))),
                F.concat(F.lit("Em atraso: "), fmt.brl(F.col("late"))),
                F.concat(F.lit("Cobranças em atraso: "), F.col("late_count").cast("string")))
        .alias("insights"),
        F.when(share > 0.3, "Priorize a cobrança dos maiores devedores e ofereça acordos.")
        .when(share > 0.1, "Reforce os lembretes antes do vencimento.")
        .otherwise("Mantenha a régua de cobrança atual.").alias("recommendation"))
    return (report.unionByName(risky, allowMissingColumns=True)
            .agg(*[F.first(c, ignorenulls=True).alias(c)
                   for c in ("score", "headline", "insights", "high_risk_customers",
                             "recommendation")])
            .select("score", score_band(F.col("score")).alias("band"), "headline", "insights",
                    F.coalesce("high_risk_customers", F.array().cast("array<string>"))
                    .alias("high_risk_customers"), "recommendation"))
