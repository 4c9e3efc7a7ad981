"""Typed reads of fields from JSON request bodies.

Bodies are parsed once into Spark's VARIANT type, so a field's JSON type can be
checked (a number sent as text is legal, a number where a string is expected is
not) without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits with an optional fraction,
# optional exponent.  '12,5', '', 'abc' and '1.2.3' do not match.
NUMERIC_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

# A calendar date written exactly YYYY-MM-DD (\z: no trailing newline).
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def parse(body: Column) -> Column:
    """VARIANT of the body, NULL when it is not valid JSON.

    Spark's parser stops after the first value and ignores what follows it.  So the text is parsed
    inside two different wrappers.  Text that goes on after its value may close one of them, but
    then it breaks the other.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    wrapped = F.try_parse_json(F.concat(F.lit('[{"body":'), body, F.lit("}]")))
    return F.when(listed.isNotNull(), F.variant_get(wrapped, "$[0].body", "variant"))


def field(doc: Column, name: str) -> Column:
    return F.variant_get(doc, f"$.{name}", "variant")


def json_type(doc: Column, name: str) -> Column:
    """JSON type of a field: 'STRING', 'BIGINT', 'DECIMAL(p,s)', 'DOUBLE',
    'BOOLEAN', 'VOID' for null, 'OBJECT<..>' or 'ARRAY<..>'; NULL if absent."""
    return F.schema_of_variant(field(doc, name))


def is_absent(doc: Column, name: str) -> Column:
    return field(doc, name).isNull()


def is_string(doc: Column, name: str) -> Column:
    return F.coalesce(json_type(doc, name) == "STRING", F.lit(False))


def is_number(doc: Column, name: str) -> Column:
    t = json_type(doc, name)
    return F.coalesce(t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL"), F.lit(False))


def string_value(doc: Column, name: str) -> Column:
    """The field when it is a JSON string, else NULL."""
    return F.when(is_string(doc, name), F.variant_get(doc, f"$.{name}", "string"))


def numeric_value(doc: Column, name: str, scale: int = 10) -> Column:
    """A JSON number, or a string holding a decimal number, as a decimal.

    Anything else (text, booleans, null, objects, absent) gives NULL.
    """
    as_text = F.variant_get(doc, f"$.{name}", "string")
    usable = is_number(doc, name) | (is_string(doc, name) & as_text.rlike(NUMERIC_TEXT))
    return F.when(usable, F.trim(as_text).try_cast(f"decimal(38,{scale})"))


def cents(value: Column) -> Column:
    """Round half-up to cents (money is kept as DECIMAL(18,2))."""
    return F.round(value, 2).try_cast("decimal(18,2)")


def is_whole(value: Column) -> Column:
    return value == F.floor(value)


def strict_date(text: Column) -> Column:
    """The date when ``text`` is a real calendar date written YYYY-MM-DD."""
    return F.when(text.rlike(ISO_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))
