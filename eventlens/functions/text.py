"""Text normalisation used by product and page reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_SET = "(not set)"


def not_set(c: Column) -> Column:
    """NULL or empty becomes ``'(not set)'``; anything else, blanks included, is kept exactly."""
    return F.coalesce(F.when(c != "", c), F.lit(NOT_SET))


def normalize_whitespace(c: Column) -> Column:
    """Trim all leading and trailing white space (Unicode included) and collapse inner runs.

    ``(?U)`` makes ``\\s`` match Unicode white space such as no-break and ideographic spaces.
    """
    collapsed = F.regexp_replace(c, r"(?U)\s+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def page_path(url: Column) -> Column:
    """A URL cut before its first ``?`` or ``#``; case and trailing slash are kept."""
    return F.regexp_extract(url, r"^([^?#]*)", 1)
