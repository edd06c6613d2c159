"""Column expressions shared by the builders, reports and checks.

Everything here is a native Spark expression, so it stays inside
whole-stage code generation; there is no Python evaluation per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder texts the quality checks and reports treat as "no value".
SENTINELS = ("NONE", "Adjustment")

# The page value that marks a song play in the event log.
PLAY_PAGE = "NextSong"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_filled(c: str | Column) -> Column:
    """True when the text is neither NULL nor ''; white space alone passes."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def all_filled(*cols: str | Column) -> Column:
    """Conjunction of is_filled over several columns."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_filled(c)
    return cond


def not_sentinel(c: str | Column) -> Column:
    """True for non-NULL values other than the placeholder texts.

    Numbers and timestamps are compared through their text form, so the test
    works on any column type; NULL is dropped like a placeholder.
    """
    text = _col(c).cast("string")
    return text.isNotNull() & ~text.isin(*SENTINELS)


def is_play(page: str | Column = "page") -> Column:
    """A log line is a play when its page is exactly 'NextSong' (case matters).

    A plain equality, so the filter reaches the Parquet scan; a NULL page
    gives NULL, which a filter or count_if treats as not a play.
    """
    return _col(page) == F.lit(PLAY_PAGE)


def not_play(page: str | Column = "page") -> Column:
    """True for every line that is not a play, NULL page included."""
    return ~_col(page).eqNullSafe(F.lit(PLAY_PAGE))


def parse_user_id(c: str | Column = "userId") -> Column:
    """Decimal text to bigint: '07' gives 7, anything but digits (a sign, a line break) or an overflow gives NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint"))


def event_time(ts_millis: str | Column = "ts") -> Column:
    """Epoch milliseconds to a timestamp, keeping the milliseconds."""
    return F.timestamp_millis(_col(ts_millis))


def weekday_name(ts: str | Column) -> Column:
    """Full English weekday name, 'Monday' to 'Sunday', in the session time zone."""
    return F.date_format(_col(ts), "EEEE")


def half_hour(ts: str | Column) -> Column:
    """Half-hour label of a time of day: 'HH:00' for minutes 0-30, 'HH:30' for 31-59.

    Minute 30 belongs to the lower half: the label rounds minute/60 half to
    even, so 15:30:59 is '15:00' while 15:31:00 is '15:30'.  Seconds are
    ignored and the hour never changes.
    """
    ts = _col(ts)
    return F.concat(
        F.date_format(ts, "HH"),
        F.when(F.minute(ts) > 30, F.lit(":30")).otherwise(F.lit(":00")),
    )


def calendar_parts(ts: str | Column) -> dict[str, Column]:
    """Calendar parts of the time dimension.

    week is the ISO-8601 week number paired with the calendar year (so
    2018-12-31 is week 1 of 2018); weekday is '1' for Sunday to '7' for
    Saturday, as text.
    """
    ts = _col(ts)
    return {
        "hour": F.hour(ts),
        "day": F.dayofmonth(ts),
        "week": F.weekofyear(ts),
        "month": F.month(ts),
        "year": F.year(ts),
        "weekday": F.dayofweek(ts).cast("string"),
    }


def order_key(*cols: str | Column, descending: tuple[str, ...] = ()) -> Column:
    """A struct whose natural ascending order is the given column order, NULLs last.

    Each column contributes (is NULL, value): non-NULL values sort first.
    Columns named in `descending` sort largest first by negating them, so
    they must be numeric.  min() of this struct picks the first row of a
    group without a window, which lets the aggregate combine map-side.
    """
    fields = []
    for i, c in enumerate(cols):
        name = c if isinstance(c, str) else f"c{i}"
        value = _col(c)
        if isinstance(c, str) and c in descending:
            value = -value
        fields.append(value.isNull().alias(f"n{i}"))
        fields.append(value.alias(f"v{i}_{name}"))
    return F.struct(*fields)
