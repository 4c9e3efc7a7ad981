"""String expressions: trimming, searching and phone forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed by a JavaScript-style trim: ASCII white space, no-break
# space, byte-order mark, the Unicode space separators and line separators.
_WS = r"[\s\x{00A0}\x{FEFF}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def full_trim(col: Column) -> Column:
    """Trim all Unicode white space at both ends (Spark's trim stops at spaces)."""
    return F.regexp_replace(col, f"^{_WS}+|{_WS}+$", "")


def is_blank(col: Column) -> Column:
    return col.isNull() | (full_trim(col) == "")


def ascii_lower(col: Column) -> Column:
    """Lower-case A-Z only; accented capitals stay as they are."""
    return F.translate(col, _UPPER, _LOWER)


def contains_term(col: Column, term: str) -> Column:
    """SQL-LIKE containment with ASCII-only case folding.

    ``%`` in ``term`` matches any run of characters and ``_`` any one
    character, as in a ``LIKE '%term%'`` search.  Backslash has no special
    meaning, so it is escaped for Spark's LIKE.  NULL never matches.
    """
    folded = term.translate(str.maketrans(_UPPER, _LOWER)).replace("\\", "\\\\")
    return F.coalesce(ascii_lower(col).like(f"%{folded}%"), F.lit(False))


def phone_digits(col: Column) -> Column:
    return F.regexp_replace(col, r"[^0-9]", "")


def whatsapp_number(phone: Column) -> Column:
    """Digits of the phone, prefixed by country code 55 unless already there."""
    digits = phone_digits(phone)
    return F.when(digits.startswith("55"), digits).otherwise(F.concat(F.lit("55"), digits))


def phone_display(phone: Column) -> Column:
    """(AA) NNNNN-NNNN for 11 digits, (AA) NNNN-NNNN for 10, else as stored."""
    digits = phone_digits(phone)
    n = F.length(digits)
    return (F.when(n == 11, F.regexp_replace(digits, r"^(\d{2})(\d{5})(\d{4})$", "($1) $2-$3"))
            .when(n == 10, F.regexp_replace(digits, r"^(\d{2})(\d{4})(\d{4})$", "($1) $2-$3"))
            .otherwise(phone))


def html_escape(col: Column) -> Column:
    """Escape &, <, >, " and ' for HTML text."""
    out = F.replace(col, F.lit("&"), F.lit("&amp;"))
    for ch, ent in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(ch), F.lit(ent))
    return out
