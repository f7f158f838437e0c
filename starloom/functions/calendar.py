"""Calendar attributes of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(date_col: str) -> dict[str, Column]:
    """Calendar attributes of ``date_col``.

    day_of_week counts 1 = Sunday to 7 = Saturday, week_of_year is the ISO-8601
    week, month_name the full English name.
    """
    d = F.col(date_col)
    return {
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "day_of_month": F.dayofmonth(d),
        "day_of_week": F.dayofweek(d),
        "week_of_year": F.weekofyear(d),
        "is_weekend": F.dayofweek(d).isin(1, 7),
    }
