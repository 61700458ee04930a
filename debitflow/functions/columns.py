"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from debitflow.schema import WEEKDAYS

ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(text: Column | str) -> Column:
    """ISO ``yyyy-MM-dd`` text of a real calendar day to DATE, anything else to null.

    Never raises (ANSI mode would raise on a plain cast of bad text).
    """
    t = col_(text)
    # The pattern fixes the layout; the cast rejects impossible days (2025-02-30) with null.
    return F.when(t.rlike(ISO_DATE_PATTERN), t.try_cast("date"))


def cents(amount: Column | str) -> Column:
    """Amount in whole cents as a long: exact integer arithmetic for money sums."""
    return F.round(col_(amount) * F.lit(100.0)).cast("long")


def money_sum(amount: Column | str) -> Column:
    """Exact, order-independent sum of 2-dp amounts (summed as cents)."""
    return F.sum(cents(amount)) / F.lit(100.0)


def money_mean_rounded(amount: Column | str, digits: int = 2) -> Column:
    """Mean of 2-dp amounts rounded half away from zero, from the exact cent total.

    One division of an exact integer total gives the double nearest the true
    mean, whose shortest decimal form is what ``round`` sees.
    """
    a = col_(amount)
    return F.round(F.sum(cents(a)) / (F.count(a) * F.lit(100.0)), digits)


def ratio_rounded(num: Column, den: Column, digits: int, scale: int = 1) -> Column:
    """``round(scale * num / den, digits)`` half away from zero on the exact ratio.

    Counts are divided as decimals so that exact halves round upwards as on
    paper, then the result is returned as a double.  Null when ``den`` is 0.
    """
    n = (num.cast("decimal(20,0)") * F.lit(scale).cast("decimal(10,0)"))
    d = F.nullif(den.cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)"))
    return F.round(n / d, digits).cast("double")


def round_half_up(x: Column, digits: int) -> Column:
    """Half-away-from-zero rounding of a double to ``digits`` places.

    The value is first fixed to 9 decimals so that floating noise around an
    exact half (27.249999999999996 for 27.25) rounds as the exact value does.
    """
    return F.round(x.cast("decimal(38,9)"), digits).cast("double")


def safe_div(num: Column, den: Column) -> Column:
    """num / den as double; null when den is 0 or null."""
    return num.cast("double") / F.nullif(den.cast("double"), F.lit(0.0))


def div_or_zero(num: Column, den: Column) -> Column:
    """num / den as double; 0 when den is 0 (the metrics' zero-division rule)."""
    return F.coalesce(safe_div(num, den), F.lit(0.0))


def flag(cond: Column) -> Column:
    """1 when ``cond`` is true, 0 when false or null."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def clip(x: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(x, F.lit(lo)), F.lit(hi))


def weekday_index(d: Column | str) -> Column:
    """0 for Monday .. 6 for Sunday."""
    return (F.dayofweek(col_(d)) + F.lit(5)) % F.lit(7)


def day_name(d: Column | str) -> Column:
    """Full English weekday name of a date."""
    return F.date_format(col_(d), "EEEE")


def weekday_order(name: Column | str) -> Column:
    """1..7 for Monday..Sunday names, null for anything else."""
    expr = None
    for i, day in enumerate(WEEKDAYS, start=1):
        expr = (F.when(col_(name) == day, F.lit(i)) if expr is None
                else expr.when(col_(name) == day, F.lit(i)))
    return expr


def skip_to_tuesday(d: Column) -> Column:
    """Move Saturday, Sunday and Monday forward to the next Tuesday."""
    wd = weekday_index(d)
    return (F.when(wd == 5, F.date_add(d, 3))
            .when(wd == 6, F.date_add(d, 2))
            .when(wd == 0, F.date_add(d, 1))
            .otherwise(d))


def move_to_midweek(d: Column) -> Column:
    """Move Friday..Monday forward to the next Tuesday (Tue/Wed/Thu stay)."""
    wd = weekday_index(d)
    return (F.when(wd == 4, F.date_add(d, 4))
            .when(wd == 5, F.date_add(d, 3))
            .when(wd == 6, F.date_add(d, 2))
            .when(wd == 0, F.date_add(d, 1))
            .otherwise(d))


def year_month(d: Column | str) -> Column:
    return F.date_format(col_(d), "yyyy-MM")


def mandate_band_model(age: Column | str) -> Column:
    """Model band: new 0..30, young 31..90, mature 91..365, established above; else null."""
    a = col_(age)
    return (F.when((a >= 0) & (a <= 30), "new")
            .when((a > 30) & (a <= 90), "young")
            .when((a > 90) & (a <= 365), "mature")
            .when(a > 365, "established"))


def mandate_band_report(age: Column | str) -> Column:
    """Report band; null and negative ages fall in the open-ended last band."""
    a = col_(age)
    return (F.when((a >= 0) & (a <= 30), "0-30 days")
            .when((a > 30) & (a <= 90), "31-90 days")
            .when((a > 90) & (a <= 365), "91-365 days")
            .otherwise("365+ days"))


def mandate_band_dashboard(age: Column | str) -> Column:
    """Dashboard band labels; null and negative ages have no band."""
    a = col_(age)
    return (F.when((a >= 0) & (a <= 30), "0-30 days")
            .when((a > 30) & (a <= 90), "31-90")
            .when((a > 90) & (a <= 365), "91-365")
            .when(a > 365, "365+"))


# Eight mandate-age bins: right-closed, the first closed on both ends.
MANDATE_AGE_BINS = ((0, 30, "0-30"), (30, 90, "31-90"), (90, 180, "91-180"),
                    (180, 365, "181-365"), (365, 730, "366-730"), (730, 1095, "731-1095"),
                    (1095, 1460, "1096-1460"), (1460, 1825, "1461-1825"))


def mandate_age_bin(age: Column | str) -> Column:
    a = col_(age)
    expr = F.when((a >= 0) & (a <= 30), "0-30")
    for lo, hi, label in MANDATE_AGE_BINS[1:]:
        expr = expr.when((a > lo) & (a <= hi), label)
    return expr


def utc_midnight(d: Column | str) -> Column:
    """The instant 00:00 UTC of a date, independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(col_(d)).cast("long") * F.lit(86400))
