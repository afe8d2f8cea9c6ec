"""Parsers for hand-typed catalog cells: liquidity class, loan-to-value ratio and money.

Each parser returns a struct ``(value, error)``; ``error`` is NULL when the cell parses (or is
a blank mark), else a short code. All of them are built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanbook.functions.text import strip_ws

# Cell values that mean "no value", compared case-insensitively.
BLANK_MARKS = ("", "—", "-", "–", "n/a", "нет", "не берём", "не берем")

# Liquidity markers searched in the lower-cased cell, class by class in this order.
LIQUIDITY_MARKERS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("green", ("🟢", "зелёный", "зеленый", "green", "высокая")),
    ("yellow", ("🟡", "жёлтый", "желтый", "yellow", "средняя")),
    ("red", ("🔴", "красный", "red", "стоп")),
)

_WIDE = "decimal(38,12)"


def is_blank_mark(c: Column) -> Column:
    return F.lower(c).isin(*BLANK_MARKS)


def parse_liquidity(cell: Column) -> Column:
    """First class whose marker occurs in the lower-cased, trimmed cell; else 'unrecognised'."""
    text = F.lower(strip_ws(cell))
    value = F.lit(None).cast("string")
    # Build the chain back to front so the first class listed is tested first.
    for cls, markers in reversed(LIQUIDITY_MARKERS):
        hit = F.lit(False)
        for m in markers:
            hit = hit | F.coalesce(text.contains(m), F.lit(False))
        value = F.when(hit, F.lit(cls)).otherwise(value)
    return F.struct(
        value.alias("value"),
        F.when(value.isNull(), F.lit("unrecognised")).otherwise(F.lit(None).cast("string")).alias("error"),
    )


def _number(text: Column) -> tuple[Column, Column]:
    """(decimal value, parses) of a text; infinities and NaN parse but have no decimal value."""
    dec = text.try_cast(_WIDE)
    dbl = text.try_cast("double")
    return dec, dec.isNotNull() | dbl.isNotNull()


def parse_ratio(cell: Column) -> Column:
    """Loan-to-value share: commas to dots, '%' and spaces dropped; above 1 means percent.

    Returns ``(value DECIMAL(9,4), error)`` with errors 'not_a_number' and 'out_of_range'
    (the share must lie in (0, 1]); a blank mark gives NULL without error.
    """
    text = F.regexp_replace(F.regexp_replace(strip_ws(cell), ",", "."), "[% ]", "")
    dec, parses = _number(text)
    scaled = F.when(dec > 1, dec / 100).otherwise(dec)
    in_range = (scaled > 0) & (scaled <= 1)
    blank = is_blank_mark(text)
    error = (
        F.when(blank, F.lit(None).cast("string"))
        .when(~parses, F.lit("not_a_number"))
        .when(~F.coalesce(in_range, F.lit(False)), F.lit("out_of_range"))
    )
    value = F.when(~blank & parses & F.coalesce(in_range, F.lit(False)), F.round(scaled, 4).cast("decimal(9,4)"))
    return F.struct(value.alias("value"), error.alias("error"))


def parse_money(cell: Column) -> Column:
    """Money amount: keep digits and ``, . -``; decide what a comma means; reject negatives.

    With both ',' and '.', commas group thousands. A sole comma whose tail is not three
    characters is a decimal point; any other comma groups thousands. Returns
    ``(value DECIMAL(18,2), error)`` rounded half up to cents, errors 'not_a_number',
    'negative' and 'too_large'; a blank mark gives NULL without error.
    """
    trimmed = strip_ws(cell)
    kept = F.regexp_replace(trimmed, r"[^0-9,.\-]", "")
    commas = F.length(kept) - F.length(F.regexp_replace(kept, ",", ""))
    tail = F.substring_index(kept, ",", -1)
    normalised = (
        F.when(kept.contains(",") & kept.contains("."), F.regexp_replace(kept, ",", ""))
        .when((commas == 1) & (F.length(tail) != 3), F.regexp_replace(kept, ",", "."))
        .otherwise(F.regexp_replace(kept, ",", ""))
    )
    dec, parses = _number(normalised)
    blank = is_blank_mark(trimmed)
    negative = F.coalesce(dec < 0, F.lit(False))
    fitting = F.round(dec, 2).try_cast("decimal(18,2)")
    error = (
        F.when(blank, F.lit(None).cast("string"))
        .when(~parses, F.lit("not_a_number"))
        .when(negative, F.lit("negative"))
        .when(fitting.isNull(), F.lit("too_large"))
    )
    value = F.when(~blank & parses & ~negative, fitting)
    return F.struct(value.alias("value"), error.alias("error"))
