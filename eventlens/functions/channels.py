"""Ordered channel grouping from a rule table.

A rule table has one row per (rule_order, channel, match_field, match_type, pattern). Matching is
on the lower-cased field; ``equals`` compares whole values, ``contains`` is an unanchored substring
test and ``otherwise`` matches anything. A rule matches when any of its rows does, and the lowest
matching ``rule_order`` wins. The rules are small configuration, so they are read once on the
driver and compiled into one ``CASE`` expression that stays inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The default grouping, used when no rule table is given: (order, channel, field, type, pattern).
DEFAULT_CHANNEL_RULES = (
    (1, "Direct", "source", "equals", "(direct)"),
    (1, "Direct", "medium", "equals", "(none)"),
    (2, "Email", "medium", "contains", "email"),
    (2, "Email", "medium", "contains", "e-mail"),
    (2, "Email", "medium", "contains", "e_mail"),
    (3, "Paid Search", "medium", "contains", "cpc"),
    (3, "Paid Search", "medium", "contains", "ppc"),
    (3, "Paid Search", "medium", "contains", "paidsearch"),
    (3, "Paid Search", "medium", "contains", "paid_search"),
    (4, "Organic Search", "medium", "equals", "organic"),
    (5, "Paid Social", "medium", "contains", "paid_social"),
    (5, "Paid Social", "medium", "contains", "paidsocial"),
    (5, "Paid Social", "medium", "contains", "social_paid"),
    (6, "Organic Social", "medium", "contains", "social"),
    (6, "Organic Social", "medium", "contains", "social-network"),
    (6, "Organic Social", "medium", "contains", "social-media"),
    (6, "Organic Social", "medium", "contains", "sm"),
    (7, "Display", "medium", "contains", "display"),
    (7, "Display", "medium", "contains", "cpm"),
    (7, "Display", "medium", "contains", "banner"),
    (8, "Referral", "medium", "equals", "referral"),
    (9, "Affiliates", "medium", "contains", "affiliate"),
    (10, "Other", None, "otherwise", None),
)


def collect_rules(rules: DataFrame) -> list[tuple]:
    """Read a rule table into sorted tuples."""
    rows = rules.select("rule_order", "channel", "match_field", "match_type", "pattern").collect()
    return sorted((tuple(r) for r in rows), key=lambda r: (r[0], r[1]))


def channel_expr(source: Column, medium: Column, rules: Iterable[tuple] = DEFAULT_CHANNEL_RULES,
                 fallback: str | None = None) -> Column:
    """A ``CASE`` over the ordered rules; NULL if no rule matches and there is no fallback."""
    fields: Mapping[str, Column] = {"source": F.lower(source), "medium": F.lower(medium)}
    by_order: dict[int, tuple[str, list[Column]]] = {}
    for order, channel, field, kind, pattern in rules:
        if kind == "otherwise":
            test = F.lit(True)
        elif kind == "equals":
            test = fields[field] == F.lit(pattern)
        elif kind == "contains":
            test = fields[field].contains(F.lit(pattern))
        else:
            raise ValueError(f"unknown match_type {kind!r} in channel rules")
        name, tests = by_order.setdefault(int(order), (channel, []))
        tests.append(test)
    expr = None
    for order in sorted(by_order):
        channel, tests = by_order[order]
        cond = tests[0]
        for t in tests[1:]:
            cond = cond | t
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(channel)) if expr is None else expr.when(cond, F.lit(channel))
    if expr is None:
        return F.lit(fallback).cast("string")
    return expr.otherwise(F.lit(fallback)) if fallback is not None else expr
