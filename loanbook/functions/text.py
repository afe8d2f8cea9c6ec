"""Text helpers for hand-typed cells and free-text attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as a person types it: ASCII space, tabs, line breaks, and Unicode spaces
# (non-breaking, narrow, ideographic) plus the zero-width no-break space (byte-order mark).
_WS = r"[\s\x{00A0}\x{2000}-\x{200B}\x{202F}\x{205F}\x{3000}\x{FEFF}]"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of every kind."""
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def collapse_ws(c: Column) -> Column:
    """Trim, then collapse every run of inner white space to one space."""
    return F.regexp_replace(strip_ws(c), rf"{_WS}+", " ")


def is_blank(c: Column) -> Column:
    """True for NULL or a value that is empty once white space is stripped; never NULL."""
    return F.coalesce(strip_ws(c) == "", F.lit(True))


def non_blank(c: Column) -> Column:
    return ~is_blank(c)
