"""Date and time expressions: file dates, ages, school years, date repair."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date stamp in a delivered file name: _yyyyMMdd or _yyyy-MM-dd.
FILE_DATE_PATTERN = r"^.*_(\d{4})-?(\d{2})-?(\d{2})"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def parse_timestamp(text: Column, pattern: str) -> Column:
    """A timestamp without a zone, exactly as written; NULL if the text does not match the pattern.

    The text is read as UTC and turned into seconds, so no time is moved by the session zone's daylight saving.
    """
    instant = F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit(f"{pattern}xxx"))
    seconds = (F.unix_micros(instant).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def file_date(path, *, whole_path: bool = False) -> Column:
    """Midnight of the last ``_yyyyMMdd`` / ``_yyyy-MM-dd`` stamp in a file name.

    Only the part after the last ``/`` is searched unless ``whole_path``
    (for writers that name folders, not files, by date).  NULL when there is
    no stamp or it is not a real date.
    """
    name = _c(path) if whole_path else F.substring_index(_c(path), "/", -1)
    y = F.regexp_extract(name, FILE_DATE_PATTERN, 1)
    m = F.regexp_extract(name, FILE_DATE_PATTERN, 2)
    d = F.regexp_extract(name, FILE_DATE_PATTERN, 3)
    ok = name.rlike(r"_\d{4}-?\d{2}-?\d{2}")
    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            y.try_cast("int"), m.try_cast("int"), d.try_cast("int"), F.lit(0), F.lit(0), F.lit(0)
        ),
    )


def completed_years(start, end) -> Column:
    """Whole years from ``start`` to ``end``; a birthday on ``end`` counts."""
    s, e = F.to_date(_c(start)), F.to_date(_c(end))
    years = F.year(e) - F.year(s)
    before_birthday = (F.month(e) < F.month(s)) | (
        (F.month(e) == F.month(s)) & (F.dayofmonth(e) < F.dayofmonth(s))
    )
    return (years - F.when(before_birthday, 1).otherwise(0)).cast("int")


def age_exact(date_of_birth, at) -> Column:
    """Completed years; NULL when the birth date is missing or after ``at``."""
    dob, ref = F.to_date(_c(date_of_birth)), F.to_date(_c(at))
    return F.when(dob <= ref, completed_years(dob, ref))


def age_approx(date_of_birth, at) -> Column:
    """floor(days / 365.25); NULL when the birth date is missing or after ``at``."""
    dob, ref = F.to_date(_c(date_of_birth)), F.to_date(_c(at))
    return F.when(dob <= ref, F.floor(F.datediff(ref, dob) / F.lit(365.25)).cast("int"))


def days_between(start, end) -> Column:
    """Whole days between the calendar dates of two timestamps."""
    return F.datediff(F.to_date(_c(end)), F.to_date(_c(start)))


# School calendar per country: term start (month, day) and birthday cut-off
# (month, day) that moves a child into the following school year.
SCHOOL_CALENDAR = {
    "England": ((9, 1), (9, 1)),
    "Wales": ((9, 1), (9, 1)),
    "Scotland": ((8, 15), (3, 1)),
    "Northern Ireland": ((9, 1), (7, 2)),
}


def school_start(date_of_birth, country, calendar=SCHOOL_CALENDAR) -> Column:
    """First day of the first school year.

    School starts in the term of (birth year + 4), or + 5 when born on or
    after that year's birthday cut-off.
    """
    dob, ctry = F.to_date(_c(date_of_birth)), _c(country)
    term_m = F.lit(None).cast("int")
    term_d = F.lit(None).cast("int")
    cut_m = F.lit(None).cast("int")
    cut_d = F.lit(None).cast("int")
    for name, ((tm, td), (cm, cd)) in calendar.items():
        hit = ctry == F.lit(name)
        term_m = F.when(hit, F.lit(tm)).otherwise(term_m)
        term_d = F.when(hit, F.lit(td)).otherwise(term_d)
        cut_m = F.when(hit, F.lit(cm)).otherwise(cut_m)
        cut_d = F.when(hit, F.lit(cd)).otherwise(cut_d)
    by = F.year(dob)
    cutoff = F.make_date(by, cut_m, cut_d)
    return F.make_date(by + F.when(dob >= cutoff, 5).otherwise(4), term_m, term_d)


def school_year_since(start, at) -> Column:
    """Completed years since the first term start; NULL outside 0-13."""
    years = completed_years(start, at)
    return F.when(years.between(0, 13), years)


def school_year(date_of_birth, at, country, calendar=SCHOOL_CALENDAR) -> Column:
    """School year at a date, from birth date and the country's calendar; NULL outside 0-13."""
    return school_year_since(school_start(date_of_birth, country, calendar), at)


def with_year(ts, year) -> Column:
    """Replace the year, keeping month, time and day (clamped to month end)."""
    return _set_ym(_c(ts), _c(year) if not isinstance(year, int) else F.lit(year), F.month(_c(ts)))


def _set_ym(ts: Column, year: Column, month: Column) -> Column:
    first = F.make_date(year, month, F.lit(1))
    day = F.least(F.dayofmonth(ts), F.dayofmonth(F.last_day(first)))
    midnight = F.make_date(year, month, day).cast("timestamp_ntz")
    return midnight + (ts - F.to_date(ts).cast("timestamp_ntz"))


def add_months_clamped(ts, months: int) -> Column:
    """Add months keeping the time of day; the day is clamped to the month end."""
    t = _c(ts)
    idx = F.year(t) * 12 + F.month(t) - 1 + F.lit(months)
    y = F.floor(idx / 12).cast("int")
    m = (idx - y * 12 + 1).cast("int")
    return _set_ym(t, y, m)


def hours_between(start, end) -> Column:
    """Fractional hours from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)) / F.lit(3_600_000_000.0)


def outside_interval_flag(value, low, high) -> Column:
    """1 when a value lies outside inclusive bounds, otherwise NULL."""
    v = _c(value)
    return F.when((v < F.lit(low)) | (v > F.lit(high)), F.lit(1))


def assemble_timestamp(date, am_pm=None, hour=None, minute=None, second=None) -> Column:
    """Timestamp from a date and 12-hour clock parts; omitted parts are 0.

    12 AM is hour 0 and 12 PM hour 12 (``hour % 12``, plus 12 for PM).
    """
    h = F.coalesce(_c(hour).cast("int"), F.lit(0)) if hour is not None else F.lit(0)
    if am_pm is not None:
        pm = F.upper(F.trim(_c(am_pm))) == "PM"
        h = (h % 12) + F.when(pm, 12).otherwise(0)
    m = F.coalesce(_c(minute).cast("int"), F.lit(0)) if minute is not None else F.lit(0)
    s = F.coalesce(_c(second).cast("int"), F.lit(0)) if second is not None else F.lit(0)
    d = F.to_date(_c(date))
    return F.try_make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), h, m, s)


def format_dates(columns, fmt: str = "yyyy-MM-dd", *, lower_case: bool = False) -> dict[str, Column]:
    """``{column}_string`` renderings of timestamp columns, for ``withColumns``."""
    out = {}
    for c in columns:
        txt = F.date_format(F.col(c), fmt)
        out[f"{c}_string"] = F.lower(txt) if lower_case else txt
    return out


def placeholder_day(column, days=(1,)) -> Column:
    """True when the day of month is a placeholder day (for example the 1st)."""
    return F.dayofmonth(_c(column)).isin(list(days))


def elapsed_periods(start, end, unit: str = "days") -> Column:
    """Days, floored weeks or floored fortnights between the dates of two timestamps."""
    d = days_between(start, end)
    if unit == "days":
        return d
    if unit == "weeks":
        return F.floor(d / 7).cast("int")
    if unit == "fortnights":
        return F.floor(d / 14).cast("int")
    raise ValueError(f"unknown unit {unit!r}")
