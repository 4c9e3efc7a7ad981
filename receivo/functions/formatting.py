"""Brazilian display formats for money, dates and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = "\u00a0"

# Portuguese labels of charge statuses; other values are shown unchanged.
STATUS_LABELS = {
    "pending": "Pendente",
    "paid": "Pago",
    "overdue": "Vencido",
    "cancelled": "Cancelado",
}

# Portuguese labels of reminder types; other values are shown unchanged.
MESSAGE_TYPE_LABELS = {
    "reminder_before": "Lembrete",
    "due_today": "Vence hoje",
    "overdue": "Em atraso",
}

# Short pt-BR month names, January to December.
SHORT_MONTHS = ["jan.", "fev.", "mar.", "abr.", "mai.", "jun.",
                "jul.", "ago.", "set.", "out.", "nov.", "dez."]


def _label(col: Column, labels: dict[str, str]) -> Column:
    expr = None
    for key, value in labels.items():
        expr = (F.when(col == key, F.lit(value)) if expr is None
                else expr.when(col == key, F.lit(value)))
    return expr.otherwise(col)


def status_label(col: Column) -> Column:
    return _label(col, STATUS_LABELS)


def message_type_label(col: Column) -> Column:
    return _label(col, MESSAGE_TYPE_LABELS)


def brl(amount: Column) -> Column:
    """'R$ 1.234,50' with a no-break space; '-R$ 1,00' for negatives; NULL as 0.

    The amount is rounded half-up to cents first, because format_number
    rounds half-even.
    """
    value = F.round(F.coalesce(amount.cast("decimal(38,4)"), F.lit(0)), 2)
    body = F.translate(F.format_number(F.abs(value), 2), ",.", ".,")
    text = F.concat(F.lit("R$" + NBSP), body)
    return F.when(value < 0, F.concat(F.lit("-"), text)).otherwise(text)


def decimal_comma(amount: Column) -> Column:
    """Two decimals with a comma and no grouping: 1234.5 -> '1234,50'."""
    return F.replace(F.round(amount, 2).cast("decimal(38,2)").cast("string"),
                     F.lit("."), F.lit(","))


def br_date(col: Column) -> Column:
    """dd/MM/yyyy of a date or timestamp; NULL stays NULL."""
    return F.date_format(col, "dd/MM/yyyy")


def br_datetime(col: Column) -> Column:
    """'dd/MM/yyyy, HH:mm' of a timestamp; NULL stays NULL."""
    return F.date_format(col, "dd/MM/yyyy, HH:mm")


def short_month_label(month_start: Column) -> Column:
    names = F.array(*[F.lit(m) for m in SHORT_MONTHS])
    return F.element_at(names, F.month(month_start))


def month_key(col: Column) -> Column:
    return F.date_format(col, "yyyy-MM")


def csv_quote(col: Column) -> Column:
    """Wrap in double quotes, doubling inner quotes; NULL becomes ''."""
    return F.concat(F.lit('"'), F.replace(F.coalesce(col, F.lit("")), F.lit('"'), F.lit('""')),
                    F.lit('"'))
