"""receivo: a Spark-native accounts-receivable engine.

Customers, charges (``payments``), monthly plans (``recurrences``), payment
links (``pix_links``) and reminder logs (``message_logs``) are Parquet
snapshots.  Every job is a DataFrame transformation from snapshots and feeds to
new snapshots, reports and outboxes; nothing is computed row by row in the
Spark driver.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
