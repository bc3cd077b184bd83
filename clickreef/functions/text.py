"""String helpers: blank detection, label normal forms and day-first dates.

Spark's ``trim`` only strips the ASCII space, so blank tests use Java regular
expressions in Unicode mode, where ``\\s`` matches every white space character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLANK = r"(?U)^\s*$"
_LABEL_NOISE = r"(?U)[\s_\-]"
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_DAY_FIRST = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """True for NULL, empty text or text made only of white space."""
    c = _col(c)
    return c.isNull() | c.rlike(_BLANK)


def blank_to_null(c) -> Column:
    """NULL for empty or white-space-only text; other values are kept exactly."""
    c = _col(c)
    return F.when(c.rlike(_BLANK), F.lit(None).cast("string")).otherwise(c)


def label_normal_form(c) -> Column:
    """Lower case with every white space, underscore and hyphen removed.

    ``' Add  to_Cart'`` and ``'ADD-TO-CART'`` both become ``'addtocart'``.
    """
    return F.regexp_replace(F.lower(_col(c)), _LABEL_NOISE, "")


def strip_edges(c) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def day_first_date(c) -> Column:
    """Parse strict ``dd-MM-yyyy`` text (after trimming) to a date, else NULL.

    ISO dates, words, empty text and impossible days such as ``31-02-2025``
    all give NULL.
    """
    s = strip_edges(_col(c))
    return F.when(s.rlike(_DAY_FIRST), F.try_to_date(s, "dd-MM-yyyy"))


def casefold_rtrim(c) -> Column:
    """Key for matching names typed by people: lower case, trailing white space removed."""
    return F.regexp_replace(F.lower(_col(c)), r"(?U)\s+$", "")
