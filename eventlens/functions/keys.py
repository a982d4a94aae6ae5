"""Identity keys shared by staging, facts and checks.

Sessions come from the tracker's own id, scoped to the browser, because the same session id is
reused across browsers. Orders are scoped to the browser too; a purchase without a usable
transaction id falls back to one order per session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CUSTOMER_TRANSACTION = "customer_transaction_id"
SESSION_FALLBACK = "purchase_session_fallback"

# Transaction ids that the tracker writes when it has none.
PLACEHOLDER_TRANSACTION_IDS = ("", "(not set)")


def session_key(user: Column, session_id: Column) -> Column:
    """``user '.' session_id``; NULL when either part is NULL (``concat`` propagates NULL)."""
    return F.concat(user, F.lit("."), session_id.cast("string"))


def usable_transaction_id(raw: Column) -> Column:
    """The transaction id with placeholder values turned into NULL."""
    return F.when(~raw.isin(*PLACEHOLDER_TRANSACTION_IDS), raw)


def order_key(user: Column, transaction_id: Column, session: Column) -> Column:
    """``user '|tx|' id`` when there is an id, else ``session '|purchase-session-fallback'``."""
    return F.when(transaction_id.isNotNull(), F.concat(user, F.lit("|tx|"), transaction_id)) \
        .otherwise(F.concat(session, F.lit("|purchase-session-fallback")))


def order_key_source(transaction_id: Column) -> Column:
    """Which rule produced the order key."""
    return F.when(transaction_id.isNotNull(), F.lit(CUSTOMER_TRANSACTION)) \
        .otherwise(F.lit(SESSION_FALLBACK))
