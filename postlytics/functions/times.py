"""Time expressions: feed timestamps, local wall clock and labels.

Instants are TIMESTAMP columns; local times are TIMESTAMP_NTZ. Conversions use
``convert_timezone`` so that named zones with daylight saving work, and labels are
formatted from the local wall clock.
"""

from __future__ import annotations

import datetime as _dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed creation time, e.g. 'Wed May 13 19:30:05 +0000 2015': the whole value must have
# this shape, always in UTC. Spark cannot parse the weekday name, so it is cut off (not
# checked) and the rest parsed with FEED_TIME_REST.
FEED_TIME_SHAPE = r"^\S{3} \S{3} \d{2} \d{2}:\d{2}:\d{2} \+0000 \d{4}$"
FEED_TIME_REST = "MMM dd HH:mm:ss Z yyyy"
# Local minute text written by the scoring run, e.g. '2024-03-20 06:25:00'.
LOCAL_MINUTE_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_feed_time(created_at: Column) -> Column:
    """Instant of a feed time string; null for null, empty or malformed values."""
    rest = F.substr(created_at, F.lit(5))
    return F.when(created_at.rlike(FEED_TIME_SHAPE), F.try_to_timestamp(rest, F.lit(FEED_TIME_REST)))


def parse_local_time(text: Column, fmt: str = LOCAL_MINUTE_FORMAT) -> Column:
    """Zone-less local time of a wall-clock string in format ``fmt``; null when it does
    not parse. The text is read through the session time zone, which is exact with a UTC
    session; for the counts table's fixed format ``operators.series.parse_minute`` reads
    the fields directly."""
    return F.try_to_timestamp(text, F.lit(fmt)).cast("timestamp_ntz")


def utc_wall_clock(ts: Column) -> Column:
    """Zone-less UTC wall clock of instant ``ts``, computed from its epoch microseconds so
    the session time zone plays no part."""
    micros = F.unix_micros(ts)
    day_micros = F.lit(86_400_000_000)
    days = F.floor(micros / day_micros)
    rest = (micros - days * day_micros).cast("decimal(18,0)") / F.lit(1_000_000)
    midnight = F.date_from_unix_date(days.cast("int")).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(secs=rest.cast("decimal(18,6)"))


def local_time(ts: Column, tz: str) -> Column:
    """Wall-clock time in ``tz`` (zone name or fixed offset) of instant ``ts``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_clock(ts))


def local_date(ts: Column, tz: str) -> Column:
    """Local calendar date in ``tz`` of instant ``ts``."""
    return F.to_date(local_time(ts, tz))


def utc_offset_minutes(ts: Column, tz: str) -> Column:
    """UTC offset of ``tz`` at instant ``ts`` in minutes."""
    utc = local_time(ts, "UTC")
    return F.timestamp_diff("MINUTE", utc, local_time(ts, tz))


def offset_text(minutes: Column) -> Column:
    """'+HHMM' text of an offset in minutes."""
    sign = F.when(minutes < 0, F.lit("-")).otherwise(F.lit("+"))
    m = F.abs(minutes)
    return F.format_string("%s%02d%02d", sign, (m / 60).cast("int"), (m % 60).cast("int"))


def zone_name_changes(tz: str) -> dict[int, list[tuple[int, str]]]:
    """Short names of ``tz`` by UTC offset in minutes, each with the epoch second from
    which it holds for that offset, e.g. {300: [(..., 'PKT')]}.

    Read from the IANA database on the driver at every month's start from 1900 to 2100,
    the change itself found by halving; a fixed offset has no names.
    """
    try:
        zone = ZoneInfo(tz)
    except Exception:
        return {}

    def at(second: int) -> tuple[int, str]:
        moment = (_dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc) + _dt.timedelta(seconds=second)).astimezone(zone)
        return int(moment.utcoffset().total_seconds() // 60), moment.tzname()

    epoch = _dt.datetime(1970, 1, 1)
    months = [int((_dt.datetime(year, month, 1) - epoch).total_seconds()) for year in range(1900, 2101) for month in range(1, 13)]
    offset, name = at(months[0])
    names: dict[int, list[tuple[int, str]]] = {offset: [(months[0], name)]}
    for low, high in zip(months, months[1:]):
        if at(low) == at(high):
            continue
        before = at(low)
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if at(middle) == before else (low, middle)
        offset, name = at(high)
        known = names.setdefault(offset, [])
        if not known or known[-1][1] != name:
            known.append((high, name))
    return names


def zone_abbreviation(ts: Column, tz: str) -> Column:
    """Short zone name of ``tz`` at instant ``ts`` ('PKT'; 'EET' or 'EEST')."""
    minutes, second = utc_offset_minutes(ts, tz), F.unix_seconds(ts)
    expr = offset_text(minutes)
    for offset, changes in zone_name_changes(tz).items():
        name = F.lit(changes[0][1])
        for start, later in changes[1:]:
            name = F.when(second >= start, F.lit(later)).otherwise(name)
        expr = F.when(minutes == offset, name).otherwise(expr)
    return expr


def export_label(ts: Column, tz: str) -> Column:
    """'EEE MMM dd HH:mm:ss +HHMM yyyy' in ``tz``, e.g. 'Thu May 14 00:30:05 +0500 2015'."""
    local = local_time(ts, tz)
    label = F.concat_ws(" ", F.date_format(local, "EEE MMM dd HH:mm:ss"),
                        offset_text(utc_offset_minutes(ts, tz)), F.date_format(local, "yyyy"))
    return F.when(ts.isNotNull(), label)


def first_seen_label(ts: Column, tz: str) -> Column:
    """'EEE MMM-dd, yyyy  HH:mm:ss ZONE' in ``tz`` (two spaces before the time)."""
    local = local_time(ts, tz)
    return F.concat(F.date_format(local, "EEE MMM-dd, yyyy  HH:mm:ss "), zone_abbreviation(ts, tz))


def hour_label(ts: Column, tz: str) -> Column:
    """'MMM-dd, hha' in ``tz``, e.g. 'May-14, 12AM'."""
    return F.date_format(local_time(ts, tz), "MMM-dd, hha")


def local_first_seen_label(local: Column, abbreviation: str) -> Column:
    """First-seen label of a wall-clock value with a fixed zone name."""
    return F.concat(F.date_format(local, "EEE MMM-dd, yyyy  HH:mm:ss "), F.lit(abbreviation))


def trunc_local(unit: str, local: Column) -> Column:
    """Truncate a zone-less local time to 'minute', 'hour' or 'day', staying zone-less.
    Built from the value's own fields, so the session time zone plays no part."""
    if unit not in ("minute", "hour", "day"):
        raise ValueError(f"unsupported unit {unit!r}")
    hour = F.hour(local) if unit in ("minute", "hour") else F.lit(0)
    minute = F.minute(local) if unit == "minute" else F.lit(0)
    return F.make_timestamp_ntz(F.year(local), F.month(local), F.dayofmonth(local), hour, minute, F.lit(0))


def floor_local(local: Column, minutes: int) -> Column:
    """Floor a zone-less local time to a multiple of ``minutes`` since midnight."""
    since_midnight = F.hour(local) * 60 + F.minute(local)
    step = F.floor(since_midnight / minutes) * minutes
    return trunc_local("day", local) + F.make_dt_interval(mins=step.cast("int"))
