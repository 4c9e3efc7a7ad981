"""Merging customers as a job: from one ledger snapshot to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from receivo.operators import identity
from receivo.session import stored
from receivo.sources.ledger import Ledger
from receivo.sources.writers import read_snapshot, write_snapshot


def merge_snapshot(spark: SparkSession, ledger: Ledger, out_dir: str) -> DataFrame:
    """Write the ledger with merged customers to ``out_dir`` and return an overview of its customers.

    The snapshot also holds ``customer_ids``, the map from old to surviving ids, by which other
    systems can follow the merge.  Links and message logs name charges, so they stay as they are.
    """
    found = stored(identity.registrations(ledger.customers), "registrations")
    merge = identity.merge_customers(ledger, found)
    tables = {name: getattr(merge.ledger, name) for name in (
        "customers", "payments", "recurrences", "pix_links", "message_logs")}
    write_snapshot(spark, {**tables, "customer_ids": merge.id_map}, out_dir)
    return identity.merged_accounts(read_snapshot(spark, out_dir), merge.members)
