"""Bring old-schema extracts to the current schema.

Older ledgers stored dates and timestamps as text (SQLite style
``YYYY-MM-DD HH:MM:SS`` or ISO with ``T`` and ``Z``) and lacked the columns
added later.  Missing columns become NULL, text is parsed back to DATE and
TIMESTAMP (unparseable text becomes NULL) and defaults are filled in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from receivo import schemas

# Defaults the current schema fills in for NULL values.
DEFAULTS = {
    "payments": {"status": "pending"},
    "recurrences": {"day_of_month": 1, "active": True},
    "message_logs": {"status": "sent"},
}


def parse_timestamp(text: Column) -> Column:
    """Both stored forms, 'YYYY-MM-DD HH:MM:SS[.f]' and 'YYYY-MM-DDTHH:MM:SS[.f]Z'."""
    return F.regexp_replace(F.trim(text), "Z$", "").try_cast("timestamp_ntz")


def parse_date(text: Column) -> Column:
    return F.try_to_date(F.substring(F.trim(text), 1, 10), "yyyy-MM-dd")


def _conform(col: Column, source: T.DataType, target: T.DataType) -> Column:
    if source == target:
        return col
    if isinstance(source, T.StringType):
        if isinstance(target, T.TimestampNTZType):
            return parse_timestamp(col)
        if isinstance(target, T.DateType):
            return parse_date(col)
    return col.try_cast(target)


def conform_schema(df: DataFrame, table: str) -> DataFrame:
    """``df`` in the current schema of ``table``."""
    target = schemas.TABLES[table]
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in target.fields:
        if field.name in present:
            col = _conform(F.col(field.name), present[field.name], field.dataType)
        else:
            col = F.lit(None).cast(field.dataType)
        default = DEFAULTS.get(table, {}).get(field.name)
        if default is not None:
            col = F.coalesce(col, F.lit(default).cast(field.dataType))
        cols.append(col.alias(field.name))
    return df.select(*cols)
