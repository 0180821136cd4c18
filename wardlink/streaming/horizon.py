"""An upper bound on event dates that stops a mistyped date from advancing the watermark.

A watermark never moves backwards. One row dated a century ahead would permanently close every
window, fire every timer and evict all state. Rows dated after the horizon are kept, but do not
affect the watermark.
"""

from __future__ import annotations

from datetime import date

from wardlink.functions.dates import DAY

TODAY = "today"

Horizon = str | None
"""An ISO date such as '2024-12-31', `TODAY` for each batch's start date, or None for no limit."""


def beyond_horizon_sql(day_expr: str, horizon: Horizon) -> str:
    """Return a SQL predicate for whether a day number is after the horizon (false for null).

    Spark logs each batch's timestamp, so a replayed batch resolves `TODAY` to the same UTC date.
    Raises `ValueError` if the horizon is not a valid date.
    """
    if horizon is None:
        return "false"
    if horizon == TODAY:
        return f"(({day_expr} > unix_seconds(current_timestamp()) div {DAY}) IS TRUE)"
    return f"(({day_expr} > {(date.fromisoformat(horizon) - date(1970, 1, 1)).days}) IS TRUE)"
