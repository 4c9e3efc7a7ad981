"""The change-request log: one row per API call, in arrival order (seq).

Copies of a request share its seq, so each route's requests are taken once
per seq.  Bodies are parsed into VARIANT once; field reads check JSON types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivo.functions import jsonfields as J

CREATE_CUSTOMER = "POST /customers"
CREATE_PAYMENT = "POST /payments"
CREATE_RECURRENCE = "POST /recurrences"
IMPORT_CUSTOMERS = "POST /customers/import"
PATCH_CUSTOMER = "PATCH /customers/:id"
CHANGE_STATUS = "PATCH /payments/:id/status"
TOGGLE_RECURRENCE = "PATCH /recurrences/:id/toggle"
DELETE_CUSTOMER = "DELETE /customers/:id"
DELETE_PAYMENT = "DELETE /payments/:id"
DELETE_RECURRENCE = "DELETE /recurrences/:id"

ROUTES = (CREATE_CUSTOMER, CREATE_PAYMENT, CREATE_RECURRENCE, IMPORT_CUSTOMERS,
          PATCH_CUSTOMER, CHANGE_STATUS, TOGGLE_RECURRENCE, DELETE_CUSTOMER,
          DELETE_PAYMENT, DELETE_RECURRENCE)


def route_requests(api_requests: DataFrame, route: str) -> DataFrame:
    """Requests of one route, once per seq, with the parsed body as ``doc``."""
    return (api_requests.where(F.col("route") == route)
            .dropDuplicates(["seq"])
            .withColumn("doc", J.parse(F.col("body"))))


def target_ids(api_requests: DataFrame, route: str) -> DataFrame:
    """Distinct non-null target ids of one route (deletes, toggles)."""
    return (api_requests.where((F.col("route") == route) & F.col("target_id").isNotNull())
            .select(F.col("target_id").alias("id")).distinct())
