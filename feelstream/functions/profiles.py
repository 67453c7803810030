"""Column expressions for the users file: dates, id forms and age bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy, yyyy-M or yyyy-M-d (one- or two-digit month and day), optionally followed by a blank or
# 'T' and further text.
_PROFILE_DATE_RE = r"(?s)^(\d{4}(?:-\d{1,2}){0,2})(?:[ T].*)?\z"

# Age bands by completed years, lower bounds inclusive.
AGE_BANDS = (("under_18", 0, 18), ("18_24", 18, 25), ("25_34", 25, 35), ("35_44", 35, 45), ("45_54", 45, 55))


def profile_date(text: Column) -> Column:
    """A profile date field as a date: blanks trimmed, missing month/day taken as 1, else null."""
    head = F.regexp_extract(F.trim(text), _PROFILE_DATE_RE, 1)
    return F.when(head != "", head.try_cast("date"))


def is_ascii_digits(text: Column) -> Column:
    return F.coalesce(text.rlike(r"^[0-9]+\z"), F.lit(False))


def canonical_id(text: Column) -> Column:
    """Id with blanks (space, tab) trimmed at both ends and leading zeros removed (one char kept)."""
    trimmed = F.regexp_replace(text, r"^[ \t]+|[ \t]+$", "")
    return F.regexp_replace(trimmed, r"^0+(?=.)", "")


def age_in_years(birthday: Column, on_date: Column) -> Column:
    """Whole years completed between two dates; 29 February birthdays count from 1 March.

    Null when either date is null or the result is negative.
    """
    years = F.year(on_date) - F.year(birthday)
    had_birthday = (F.month(on_date) > F.month(birthday)) | (
        (F.month(on_date) == F.month(birthday)) & (F.dayofmonth(on_date) >= F.dayofmonth(birthday))
    )
    age = years - F.when(had_birthday, 0).otherwise(1)
    return F.when(birthday.isNotNull() & on_date.isNotNull() & (age >= 0), age)


def age_band(age: Column) -> Column:
    expr = F.when(age.isNull(), F.lit(None).cast("string"))
    for name, lo, hi in AGE_BANDS:
        expr = expr.when((age >= lo) & (age < hi), F.lit(name))
    return expr.otherwise(F.lit("55_plus"))
