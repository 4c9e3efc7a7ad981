"""Gateway webhook events: parse, validate and name the charge they settle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivo.functions import jsonfields as J

RECEIVED = "PAYMENT_RECEIVED"

# Leading integer of a reference, after leading white space ('12abc' -> 12).
_LEADING_INT = r"^\s*([+-]?[0-9]+)"


def parse_events(events: DataFrame) -> DataFrame:
    """Every event row with its parse: ``valid_json``, ``event``, ``payment_id``
    (NULL unless a received payment names a charge) and ``value``."""
    doc = J.parse(F.col("body"))
    ref_type = F.schema_of_variant(F.variant_get(doc, "$.payment.externalReference", "variant"))
    ref_text = F.variant_get(doc, "$.payment.externalReference", "string")
    is_str = F.coalesce(ref_type == "STRING", F.lit(False))
    is_num = F.coalesce(ref_type.isin("BIGINT", "INT", "DOUBLE", "FLOAT")
                        | ref_type.startswith("DECIMAL"), F.lit(False))
    usable = ((is_str & (ref_text != ""))
              | (is_num & (ref_text.try_cast("double") != 0)))
    charge = F.regexp_extract(ref_text, _LEADING_INT, 1)
    event = F.variant_get(doc, "$.event", "string")
    received = F.coalesce(event == RECEIVED, F.lit(False)) & doc.isNotNull()
    value_text = F.variant_get(doc, "$.payment.value", "string")
    return events.select(
        "received_at", "body",
        doc.isNotNull().alias("valid_json"),
        event.alias("event"),
        F.when(received & usable & (charge != ""), charge.try_cast("bigint")).alias("payment_id"),
        value_text.try_cast("decimal(38,2)").alias("value"))


def received_payments(events: DataFrame) -> DataFrame:
    """Received-payment events that name a charge id: (payment_id, received_at, value)."""
    return (parse_events(events).where(F.col("payment_id").isNotNull())
            .select("payment_id", "received_at", "value"))


def malformed_count(events: DataFrame) -> DataFrame:
    """One row: how many bodies are not valid JSON (counted, never fatal)."""
    return parse_events(events).agg(F.count_if(~F.col("valid_json")).alias("malformed"))
