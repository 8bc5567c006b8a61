"""Column expressions that read numbers, hours and dates out of free-text answers.

All of them stay inside Spark's expression engine (no Python per row) and turn anything
unreadable into NULL (or a stated default) instead of raising.
"""

from __future__ import annotations

from collections.abc import Sequence
import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A plain decimal: optional sign, digits, optional point and digits, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_decimal(col: Column | str) -> Column:
    """The trimmed text read as a double when it is a plain decimal, else NULL."""
    t = F.trim(_c(col))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def bedtime_hour(col: Column | str) -> Column:
    """Integer from the one or two characters just before the first ':'; 0 when unreadable.

    '23:30' -> 23, '1:05' -> 1, 'at 9:00' -> 9, '11pm' -> 0 (no colon), 'ab:00' -> 0.
    No am/pm handling.
    """
    s = _c(col)
    before = F.substring_index(s, ":", 1)
    tail = F.trim(F.when(F.length(before) > 2, F.substring(before, -2, 2)).otherwise(before))
    value = F.when(tail.rlike(r"^[+-]?[0-9]+$"), tail.try_cast("int"))
    return F.when(F.instr(s, ":") > 0, F.coalesce(value, F.lit(0))).otherwise(F.lit(0))


def _dotted_date(text: Column, pattern: str, order: str) -> Column:
    """Match ``pattern`` whole and build a real calendar date from groups in ``order`` ('dmy', 'mdy', 'ymd')."""
    parts = {k: F.regexp_extract(text, pattern, i + 1) for i, k in enumerate(order)}
    iso = F.concat_ws("-", parts["y"], F.lpad(parts["m"], 2, "0"), F.lpad(parts["d"], 2, "0"))
    return F.when(text.rlike(pattern), F.try_to_date(iso, "yyyy-MM-dd"))


def parse_dotted_date(col: Column | str) -> Column:
    """First real date among day.month.year, month.day.year and year.month.day, else NULL."""
    t = F.trim(_c(col))
    dm = r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})$"
    ymd = r"^([0-9]{4})\.([0-9]{1,2})\.([0-9]{1,2})$"
    return F.coalesce(_dotted_date(t, dm, "dmy"), _dotted_date(t, dm, "mdy"), _dotted_date(t, ymd, "ymd"))


def age_in_years(birth: Column | str, as_of: _dt.date) -> Column:
    """Whole years from ``birth`` to ``as_of``: the year difference, less one before the birthday."""
    b = _c(birth)
    before_birthday = (F.lit(as_of.month) < F.month(b)) | (
        (F.lit(as_of.month) == F.month(b)) & (F.lit(as_of.day) < F.dayofmonth(b))
    )
    return (F.lit(as_of.year) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def band_right_closed(col: Column | str, edges: Sequence[float]) -> Column:
    """Number of ``edges`` strictly below the value (right-closed bands 0..len(edges)); NULL stays NULL."""
    v = _c(col)
    count = sum((F.when(v > F.lit(e), 1).otherwise(0) for e in edges), F.lit(0))
    return F.when(v.isNotNull(), count).cast("int")


def round_half_up_to(col: Column | str, step: float) -> Column:
    """Nearest multiple of ``step`` with halves up: floor(x / step + 0.5) * step."""
    return F.floor(_c(col) / F.lit(step) + F.lit(0.5)) * F.lit(step)
