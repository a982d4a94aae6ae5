"""Column-level building blocks: parameters, keys, channel rules, safe rates and text."""

from eventlens.functions.channels import DEFAULT_CHANNEL_RULES, channel_expr, collect_rules
from eventlens.functions.keys import order_key, order_key_source, session_key, usable_transaction_id
from eventlens.functions.params import int_or_string_param, param_value, whole_integer
from eventlens.functions.rates import count_where, flag, relative_change, safe_rate
from eventlens.functions.text import NOT_SET, normalize_whitespace, not_set, page_path

__all__ = [
    "DEFAULT_CHANNEL_RULES", "NOT_SET", "channel_expr", "collect_rules", "count_where", "flag",
    "int_or_string_param", "normalize_whitespace", "not_set", "order_key", "order_key_source",
    "page_path", "param_value", "relative_change", "safe_rate", "session_key",
    "usable_transaction_id", "whole_integer",
]
