"""Column expressions that read typed values out of an event's parameter bag.

The bag is ``ARRAY<STRUCT<key, value STRUCT<string_value, int_value, ...>>>``. It is not a map:
a key may occur more than once, so every lookup filters the array and takes the first entry whose
requested slot is non-NULL. Higher-order functions keep this inside one projection, with no
shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def param_value(params: Column | str, key: str, slot: str = "int_value") -> Column:
    """The first non-NULL ``slot`` value among entries named ``key``; NULL when there is none."""
    bag = F.col(params) if isinstance(params, str) else params
    hits = F.filter(bag, lambda p: (p["key"] == F.lit(key)) & p["value"][slot].isNotNull())
    return F.get(hits, 0)["value"][slot]


def whole_integer(text: Column) -> Column:
    """A string holding a whole base-10 integer (blanks around it allowed) as BIGINT, else NULL.

    ``'1.0'``, ``'true'`` and ``''`` give NULL; so does a value that overflows BIGINT.
    """
    digits = F.regexp_extract(text, r"^\s*([+-]?[0-9]+)\s*$", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def int_or_string_param(params: Column | str, key: str) -> Column:
    """The int slot of ``key``, falling back to a strict integer parse of its string slot."""
    return F.coalesce(param_value(params, key, "int_value"),
                      whole_integer(param_value(params, key, "string_value")))
