"""Date parsing with fallbacks; never raises under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def watch_date(c: Column | str) -> Column:
    """ISO date or datetime (YYYY-MM-DD, optional time), else DD/MM/YYYY, else null."""
    col = _c(c)
    iso = col.rlike(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?([+-]\d{2}:?\d{2}|Z)?)?$")
    dmy = col.rlike(r"^\d{2}/\d{2}/\d{4}$")
    return (F.when(iso, F.try_to_date(F.substring(col, 1, 10), "yyyy-MM-dd"))
            .when(dmy, F.try_to_date(col, "dd/MM/yyyy")))


def iso_timestamp(c: Column | str) -> Column:
    """ISO-8601 text (offset honoured, UTC otherwise) to timestamp; null when bad."""
    return F.try_to_timestamp(_c(c))


def year_month(c: Column | str) -> tuple[Column, Column]:
    """(year, month) from text starting with YYYY-MM-DD; nulls otherwise."""
    col = _c(c)
    ok = F.coalesce(col.rlike(r"^\d{4}-\d{2}-\d{2}"), F.lit(False))
    return (F.when(ok, F.substring(col, 1, 4).cast("int")),
            F.when(ok, F.substring(col, 6, 2).cast("int")))


ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"


def iso_instant(c: Column | str) -> Column:
    """ISO-8601 date-time with seconds and an offset (or Z) as a UTC instant; else null."""
    col = _c(c)
    return F.when(F.coalesce(col.rlike(ISO_WITH_OFFSET), F.lit(False)), F.try_to_timestamp(col))
