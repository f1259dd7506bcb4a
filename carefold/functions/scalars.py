"""Column expressions shared by the jobs: cleaning text, dates and codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_all_space(c: str | Column) -> Column:
    """Remove every white-space character, inside and around the text."""
    return F.regexp_replace(col(c), r"\s+", "")


def squeeze_blanks(c: str | Column) -> Column:
    """Trim and collapse inner runs of blanks to one space."""
    return F.regexp_replace(F.trim(col(c)), r" +", " ")


def digits_as_long(c: str | Column) -> Column:
    """Trimmed text as an integer when it is all digits, else NULL."""
    t = F.trim(col(c))
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))


def parse_decimal_text(c: str | Column) -> Column:
    """Text holding a decimal number (stray blanks allowed) as a double, else NULL."""
    t = F.trim(col(c))
    return F.when(t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), t.try_cast("double"))


def to_day(c: str | Column) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(col(c))


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(col(c)), "month")


def whole_years(start: str | Column, end: str | Column) -> Column:
    """Completed years from ``start`` to ``end`` (an age)."""
    s, e = F.to_date(col(start)), F.to_date(col(end))
    years = F.year(e) - F.year(s)
    before_birthday = (F.month(e) < F.month(s)) | ((F.month(e) == F.month(s)) & (F.dayofmonth(e) < F.dayofmonth(s)))
    return (years - F.when(before_birthday, 1).otherwise(0)).cast("int")


def whole_months(start: str | Column, end: str | Column) -> Column:
    """Completed calendar months from ``start`` to ``end``.

    A month is complete when its day of month is reached; when the end month
    is too short for that day, its last day counts.
    """
    s, e = F.to_date(col(start)), F.to_date(col(end))
    months = (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))
    short = (F.dayofmonth(e) < F.dayofmonth(s)) & (e != F.last_day(e))
    return (months - F.when(short, 1).otherwise(0)).cast("int")


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Calendar days from ``earlier`` to ``later``."""
    return F.datediff(F.to_date(col(later)), F.to_date(col(earlier)))


def decode(c: str | Column, mapping: dict, default=None) -> Column:
    """Map codes to labels; unmapped codes give ``default``."""
    expr = None
    for code, label in mapping.items():
        expr = (F.when(col(c) == code, F.lit(label)) if expr is None
                else expr.when(col(c) == code, F.lit(label)))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def true_or_null(cond: Column) -> Column:
    """A flag that is TRUE or NULL, never FALSE (row-local clinical flags)."""
    return F.when(cond, F.lit(True))


def sorted_distinct(c: str | Column) -> Column:
    """Aggregate: sorted distinct non-null values."""
    return F.array_sort(F.collect_set(col(c)))


def parse_date(c: str | Column, formats: tuple[str, ...] = ("yyyy-MM-dd", "M/d/yyyy")) -> Column:
    """Text to a date using the first format that parses; anything invalid is NULL."""
    t = F.trim(col(c))
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(f)).cast("date") for f in formats])


def date_shift(c: str | Column, n: int | Column, unit: str = "day") -> Column:
    """Move a timestamp by ``n`` days, weeks, months or years, keeping the time of day."""
    amount = n if isinstance(n, Column) else F.lit(n)
    if unit == "week":
        unit, amount = "day", amount * 7
    return F.timestamp_add(unit.upper(), amount, col(c))


def age(birth: str | Column, at: str | Column, method: str = "years") -> Column:
    """Age at a date.

    ``years``: completed years; ``months``: completed months;
    ``year_diff``: difference of calendar years; ``days_30``: days divided by
    30.25, truncated (an age in months used by paediatric rules).
    """
    if method == "years":
        return whole_years(birth, at)
    if method == "months":
        return whole_months(birth, at)
    if method == "year_diff":
        return (F.year(col(at)) - F.year(col(birth))).cast("int")
    if method == "days_30":
        return (days_between(at, birth) / 30.25).cast("int")
    raise ValueError(f"unknown age method {method!r}")


OBS_SLOTS = ("value_coded", "value_numeric", "value_datetime", "value_boolean", "value_text", "value_drug",
             "value_modifier")


def obs_value(o=None) -> Column:
    """The first populated answer slot of an observation, as text.

    ``o`` is a struct column (an element of a packed array); without it the
    row's own columns are used.
    """
    def slot(name: str) -> Column:
        return o[name] if o is not None else F.col(name)
    return F.coalesce(slot("value_coded").cast("string"), slot("value_numeric").cast("string"),
                      F.date_format(slot("value_datetime"), "yyyy-MM-dd HH:mm:ss"),
                      slot("value_boolean").cast("string"), slot("value_text"), slot("value_drug").cast("string"),
                      slot("value_modifier"))


def match_rules(rules: list[tuple]) -> Column:
    """OR of observation rules: ``(concepts, test, values)``.

    ``test`` is ``"in"`` / ``"not_in"`` (coded answer in or not in
    ``values``), ``"positive"`` (numeric answer above 0), ``"set"`` (any
    answer) or ``"date_on_or_after"`` (date answer not before the obs date).
    """
    out = F.lit(False)
    for concepts, test, values in rules:
        c = F.col("concept_id").isin(list(concepts))
        if test == "in":
            t = F.col("value_coded").isin(list(values))
        elif test == "not_in":
            t = F.col("value_coded").isNotNull() & ~F.col("value_coded").isin(list(values))
        elif test == "positive":
            t = F.col("value_numeric") > 0
        elif test == "set":
            t = F.greatest(*[F.col(s).isNotNull() for s in OBS_SLOTS[:-1]])
        elif test == "date_on_or_after":
            t = F.to_date("value_datetime") >= F.to_date("obs_datetime")
        else:
            raise ValueError(f"unknown rule test {test!r}")
        out = out | (c & t)
    return out


def row_sum(*cols: str | Column) -> Column:
    """Sum across columns ignoring NULLs; NULL when all are NULL."""
    arr = F.array_compact(F.array(*[col(c).cast("double") for c in cols]))
    return F.when(F.size(arr) > 0, F.aggregate(arr, F.lit(0.0), lambda a, x: a + x))


def site_from_identifier(c: str | Column, patterns: list[tuple[str, str]]) -> Column:
    """The site named by the first ``(substring, site)`` pattern found in the identifier, case-insensitively.

    Patterns are tried in the order given, so a more specific code must come
    before a shorter one it contains; NULL when none matches.
    """
    ident = F.upper(col(c))
    out = None
    for needle, site in patterns:
        hit = ident.contains(needle.upper())
        out = F.when(hit, F.lit(site)) if out is None else out.when(hit, F.lit(site))
    return out
