"""Column expressions for retail weeks, date parts and event flags."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Retail weeks run from Tuesday to Monday.
WEEK_START_DAY = "TUE"


def week_start(date_col: Column | str, first_weekday: str = WEEK_START_DAY) -> Column:
    """Return the latest ``first_weekday`` on or before the given date."""
    return F.date_sub(F.next_day(date_col, first_weekday), 7)


def date_parts(date_col: Column | str) -> dict[str, Column]:
    """Return seasonal features for a date, using the calendar year and the ISO week number."""
    return {
        "year": F.year(date_col),
        "month": F.month(date_col),
        "week_of_year": F.weekofyear(date_col),
        "quarter": F.quarter(date_col),
        "is_q4": (F.quarter(date_col) == 4).cast("int"),
    }


def event_flag(*event_names: Column | str) -> Column:
    """Return 1 if any event name is non-null and non-empty, else 0."""
    return (F.concat_ws("", *event_names) != "").cast("int")
