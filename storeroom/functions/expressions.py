"""Column expressions shared by the store's reports and rules.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import calendar
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(10, 2)
MONEY_SUM = DecimalType(20, 2)

# Spending segments of a shopper by lifetime value, highest first (inclusive bounds).
SEGMENT_BOUNDS = (("VIP", 50000), ("Premium", 20000), ("Regular", 5000))
SEGMENT_DEFAULT = "New"

# Value tiers of the customer ranking (strictly greater than the bound).
TIER_BOUNDS = (("VIP", 50000), ("Regular", 20000))
TIER_DEFAULT = "New"

# Shipping statuses in pipeline order, for the shipping overview.
SHIPPING_ORDER = ("Pending", "Shipped", "Delivered", "Returned")

# Return statuses a decision may set (exact, case-sensitive).
RETURN_STATUSES = ("Requested", "Approved", "Rejected", "Refunded")

LOW_STOCK_THRESHOLD = 10


def as_datetime(value: str | date | datetime) -> datetime:
    """A parameter given as text, date or datetime, as a datetime."""
    if isinstance(value, datetime):
        return value
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    return datetime.fromisoformat(str(value).strip())


def ts_lit(value: str | date | datetime) -> Column:
    """A TIMESTAMP_NTZ literal (store wall-clock time)."""
    return F.lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def day_start(value: str | date | datetime) -> datetime:
    moment = as_datetime(value)
    return datetime(moment.year, moment.month, moment.day)


def minus_months(moment: datetime, months: int) -> datetime:
    """``moment`` minus whole months, clamping to the end of a shorter month."""
    total = moment.year * 12 + (moment.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    day = min(moment.day, calendar.monthrange(year, month)[1])
    return moment.replace(year=year, month=month, day=day)


def range_lower(bound: str | date | datetime) -> datetime:
    """Start of a report range given as 'YYYY-MM' (first day) or a date."""
    text = str(bound).strip() if not isinstance(bound, (date, datetime)) else None
    if text is not None and len(text) == 7:
        return datetime(int(text[:4]), int(text[5:7]), 1)
    return day_start(bound)


def range_upper(bound: str | date | datetime, whole_last_day: bool = False) -> datetime:
    """End of a report range given as 'YYYY-MM' (its last day) or a date.

    The bound is midnight at the start of the last day, so orders later that day
    fall outside, as the store's reports have always behaved; ``whole_last_day``
    extends it to the end of that day.
    """
    text = str(bound).strip() if not isinstance(bound, (date, datetime)) else None
    if text is not None and len(text) == 7:
        year, month = int(text[:4]), int(text[5:7])
        last = datetime(year, month, calendar.monthrange(year, month)[1])
    else:
        last = day_start(bound)
    if whole_last_day:
        return last + timedelta(days=1) - timedelta(microseconds=1)
    return last


def spend_segment(value: Column) -> Column:
    """VIP from 50,000, Premium from 20,000, Regular from 5,000, otherwise New."""
    expr = None
    for name, bound in SEGMENT_BOUNDS:
        cond = value >= F.lit(bound)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(SEGMENT_DEFAULT)


def value_tier(value: Column) -> Column:
    """VIP above 50,000, Regular above 20,000, otherwise New."""
    expr = None
    for name, bound in TIER_BOUNDS:
        cond = value > F.lit(bound)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(TIER_DEFAULT)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY_SUM)


def sum_money(col: str | Column) -> Column:
    """Exact decimal sum; NULL when every value is NULL."""
    return F.sum(col).cast(MONEY_SUM)


def sum_money_or_zero(col: str | Column) -> Column:
    return F.coalesce(F.sum(col).cast(MONEY_SUM), zero_money())


def mean_double(col: str | Column) -> Column:
    """Mean of the non-null values as a double: exact decimal sum over count."""
    column = F.col(col) if isinstance(col, str) else col
    return F.try_divide(F.sum(column).cast("double"), F.count(column).cast("double"))


def mean_double_or_zero(col: str | Column) -> Column:
    return F.coalesce(mean_double(col), F.lit(0.0))


def month_text(col: str | Column) -> Column:
    return F.date_format(col, "yyyy-MM")


def rupees(amount: Column) -> Column:
    """'₹' and the amount with comma thousands separators and two decimals."""
    return F.concat(F.lit("₹"), F.format_number(amount, 2))


def is_blank(col: Column) -> Column:
    """NULL, or nothing but white space (spaces, tabs, newlines)."""
    return col.isNull() | F.regexp_like(col, F.lit(r"^\s*$"))


def html_escape(col: Column) -> Column:
    """Escape text for an HTML body: &, <, >, double and single quotes."""
    out = F.replace(col, F.lit("&"), F.lit("&amp;"))
    for raw, escaped in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(escaped))
    return out


def half_up_ratio(numerator: str, denominator: str, places: int) -> Column:
    """``numerator / denominator`` rounded half-up (away from zero) to ``places``.

    Exact: both sides are turned into integers and divided with integral
    ``div``, so no binary float or intermediate decimal rounding is involved.
    ``numerator`` may be a count or a decimal money amount (at most two
    decimals); NULL when the denominator is 0 or NULL.
    """
    scale = 10 ** (places + 2)
    num = f"CAST(({numerator}) * 100 AS DECIMAL(38,0))"
    den = f"CAST(({denominator}) * 100 AS DECIMAL(38,0))"
    mag = (f"((2 * abs({num}) * {scale // 100} + {den}) div (2 * {den}))")
    signed = f"(CASE WHEN {num} < 0 THEN -{mag} ELSE {mag} END)"
    return F.expr(f"CASE WHEN ({den}) = 0 THEN NULL "
                  f"ELSE CAST({signed} AS DECIMAL(38,0)) / {10 ** places} END")
