"""Column functions for exchange-local times, session minutes and week windows.

Exchange times carry no zone. Ticks hold a ``trade_date`` and a ``time``
text ``HH:mm:ss``; minute bars hold a ``TIMESTAMP_NTZ``. Broker and arrival
times are instants (``TIMESTAMP``). Every function here is independent of
the session time zone: local wall-clock values stay ``TIMESTAMP_NTZ`` and
instants are built from epoch microseconds.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.parsing import TIME_OF_DAY_PATTERN, _col

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400
# The exchange's offset from UTC, in hours.
EXCHANGE_UTC_OFFSET_HOURS = 7
# The continuous session opens at 09:15, i.e. minute 555 of the day.
SESSION_OPEN_MINUTE = 9 * 60 + 15


def seconds_of_day(time_text) -> Column:
    """``HH:mm:ss`` text to seconds since midnight; NULL when not a valid time of day."""
    t = _col(time_text)
    ok = t.rlike(TIME_OF_DAY_PATTERN)
    # A text that matches has its digits at fixed places.
    h, m, s = (F.substring(t, at, 2).try_cast("int") for at in (1, 4, 7))
    return F.when(ok, h * 3600 + m * 60 + s)


def local_timestamp(trade_date, time_text) -> Column:
    """Trade date plus ``HH:mm:ss`` as an exchange-local ``TIMESTAMP_NTZ``."""
    secs = seconds_of_day(time_text)
    return _col(trade_date).cast("timestamp_ntz") + F.make_dt_interval(secs=secs.cast("decimal(18,6)"))


def local_minute(trade_date, time_text) -> Column:
    """Trade date plus ``HH:mm:ss`` truncated to the minute, exchange-local ``TIMESTAMP_NTZ``."""
    secs = seconds_of_day(time_text)
    minute_secs = secs - secs % 60
    return _col(trade_date).cast("timestamp_ntz") + F.make_dt_interval(secs=minute_secs.cast("decimal(18,6)"))


def event_instant(trade_date, time_text, offset_hours: int = EXCHANGE_UTC_OFFSET_HOURS) -> Column:
    """Trade date plus ``HH:mm:ss`` in exchange time, as a UTC instant (``TIMESTAMP``)."""
    secs = seconds_of_day(time_text)
    epoch_secs = F.unix_date(_col(trade_date)).cast("long") * SECONDS_PER_DAY + secs - offset_hours * 3600
    return F.timestamp_micros(epoch_secs * MICROS_PER_SECOND)


def utc_date(instant) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(instant)) / F.lit(MICROS_PER_SECOND * SECONDS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def instant_to_local(instant, offset_hours: int = EXCHANGE_UTC_OFFSET_HOURS) -> Column:
    """An instant as exchange-local wall-clock ``TIMESTAMP_NTZ``."""
    micros = F.unix_micros(_col(instant)) + F.lit(offset_hours * 3600 * MICROS_PER_SECOND)
    days = F.floor(micros / F.lit(MICROS_PER_SECOND * SECONDS_PER_DAY))
    rest = micros - days * F.lit(MICROS_PER_SECOND * SECONDS_PER_DAY)
    return F.date_from_unix_date(days.cast("int")).cast("timestamp_ntz") + F.make_dt_interval(
        secs=(rest / F.lit(MICROS_PER_SECOND)).cast("decimal(18,6)")
    )


def local_to_instant(local_ts, offset_hours: int = EXCHANGE_UTC_OFFSET_HOURS) -> Column:
    """An exchange-local ``TIMESTAMP_NTZ`` as a UTC instant."""
    t = _col(local_ts)
    secs = F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    epoch_secs = F.unix_date(F.to_date(t)).cast("long") * SECONDS_PER_DAY + secs - offset_hours * 3600
    return F.timestamp_micros(epoch_secs * MICROS_PER_SECOND)


def session_minute(time_text, opens_minute: int = SESSION_OPEN_MINUTE) -> Column:
    """Whole minutes since the session opens at 09:15; negative earlier, seconds ignored."""
    secs = seconds_of_day(time_text)
    return ((secs - secs % 60) / 60).cast("long") - F.lit(opens_minute)


def normalise_time_of_day(time_text) -> Column:
    """Re-render a valid ``HH:mm:ss`` text; anything else is NULL."""
    t = _col(time_text)
    return F.when(t.rlike(TIME_OF_DAY_PATTERN), t)


def format_bar_time(ts) -> Column:
    """A timestamp rendered ``yyyy-MM-dd HH:mm:ss``; NULL stays NULL."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss")


def week_start(d) -> Column:
    """The Monday of the week holding a date or timestamp, as a DATE."""
    return F.trunc(F.to_date(_col(d)), "week")


def week_window(as_of, back: int = 0, span: int = 0) -> tuple[Column, Column]:
    """Start and end dates of a window: the Monday of ``as_of``'s week minus ``back``
    days, and that start plus ``span`` days, both inclusive."""
    start = F.date_sub(week_start(as_of), back)
    return start, F.date_add(start, span)
