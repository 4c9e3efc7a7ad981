"""Uploaded customer spreadsheets (whole files as text) to customer rows.

The format is the upload screen's own, not RFC 4180: both ';' and ',' split
every line, even inside quotes; empty lines are skipped; the first line names
the columns (trimmed, lower-cased, quote marks removed, a repeated name takes
its last position); each value is trimmed and loses one leading and one
trailing quote mark.

Each file is one row.  Where its header puts each field is found in that row
and handed to every line by the explode itself, so a line carries neither a join
nor its file with it.  The numbered lines are then spread over all tasks before
their values are parsed, since one file may hold a large share of all lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receivo.functions import predicates as P
from receivo.functions.text import full_trim
from receivo.operators.ids import assign_ids

SEPARATORS = r"[;,]"

# Header aliases per field, in priority order.
ALIASES = {
    "name": ["nome", "name"],
    "phone": ["telefone", "phone", "whatsapp"],
    "email": ["email"],
    "document": ["cpf", "cnpj", "documento", "document"],
}


def _last_index(names: Column, alias: str) -> Column:
    """0-based index of the last occurrence of ``alias`` in ``names``, else NULL."""
    pos = F.array_position(F.reverse(names), F.lit(alias))
    return F.when(pos > 0, F.size(names) - pos)


def parse_lines(files: DataFrame) -> DataFrame:
    """One row per data line: file_id, line_no (among non-empty lines, header
    1), and the name, phone, email and document picked by the aliases."""
    body = F.regexp_replace(F.col("body"), "^\ufeff", "")
    lines = F.filter(F.split(body, "\r?\n", -1), lambda x: x != "")
    header = F.transform(F.split(F.element_at(F.col("_lines"), 1), SEPARATORS, -1),
                         lambda h: F.regexp_replace(F.lower(full_trim(h)), "['\"]", ""))
    aliases = [alias for names in ALIASES.values() for alias in names]
    staged = files.select("file_id", lines.alias("_lines")).where(F.size("_lines") >= 2)
    staged = staged.select("file_id", F.slice("_lines", 2, 2147483647).alias("_lines"), header.alias("_header"))
    staged = staged.select("file_id", "_lines", F.array(*[_last_index(F.col("_header"), a) for a in aliases]).alias("_at"))
    # Only what is inside the exploded array goes with a line; a column of the file would be copied whole for each.
    line = F.transform("_lines", lambda x: F.struct(x.alias("text"), F.col("_at").alias("at")))
    staged = staged.select("file_id", F.posexplode(line).alias("_i", "_line")).repartition("file_id", "_i")
    values = F.transform(F.split(F.col("_line.text"), SEPARATORS, -1),
                         lambda v: F.regexp_replace(full_trim(v), "^[\"']|[\"']$", ""))
    staged = staged.withColumn("_vals", values)

    def pick(field: str) -> Column:
        found = [F.get(F.col("_vals"), F.get(F.col("_line.at"), F.lit(aliases.index(a)))) for a in ALIASES[field]]
        return F.coalesce(*[F.when(value != "", value) for value in found], F.lit(""))

    return staged.select("file_id", (F.col("_i") + 2).cast("int").alias("line_no"),
                         *[pick(f).alias(f) for f in ALIASES])


def import_customer_files(files: DataFrame, customer_high: int,
                          now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(accepted customers with new ids, rejected lines with a reason)."""
    parsed = parse_lines(files)
    ok = (F.col("name") != "") & (F.col("phone") != "")
    accepted = assign_ids(parsed.where(ok), ["file_id", "line_no"], customer_high).select(
        "file_id", "line_no", "id", full_trim(F.col("name")).alias("name"),
        full_trim(F.col("phone")).alias("phone"),
        F.when(F.col("email") != "", F.col("email")).alias("email"),
        F.when(F.col("document") != "", F.col("document")).alias("document"),
        P.moment(now).alias("created_at"))
    rejects = parsed.where(~ok).select(
        "file_id", "line_no",
        F.when(F.col("name") == "", "missing_name").otherwise("missing_phone").alias("reason"))
    return accepted, rejects


def created_per_file(accepted: DataFrame) -> DataFrame:
    return accepted.groupBy("file_id").agg(F.count(F.lit(1)).alias("created"))
