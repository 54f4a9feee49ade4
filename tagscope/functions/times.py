"""Parsing of the collector's local-time text into UTC wall time."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, January first.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Fixed zone offsets in hours; no daylight time.
ZONE_OFFSETS = {"UTC": 0, "GMT": 0, "EST": -5, "CST": -6, "MST": -7, "PST": -8}

_WEEKDAYS = "Mon|Tue|Wed|Thu|Fri|Sat|Sun"
LOCAL_FORM = (rf"^(?:{_WEEKDAYS}) ({'|'.join(MONTHS)}) (\d{{2}}) (\d{{2}}):(\d{{2}}):(\d{{2}}) "
              rf"({'|'.join(ZONE_OFFSETS)}) (\d{{4}})\z")
ISO_FORM = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?Z\z"


def _grab(col: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(col, pattern, idx)


def post_time(col: str | Column = "timestamp") -> Column:
    """UTC post time as TIMESTAMP_NTZ, or null when the text cannot be read.

    Two forms are read: ``Tue Mar 03 09:15:00 PST 2026`` (weekday not checked,
    zone one of ZONE_OFFSETS) and ``2026-03-03T17:15:00[.fff]Z``. Impossible dates
    and times, including second 60, give null.
    """
    ts = F.col(col) if isinstance(col, str) else col
    t = F.coalesce(ts, F.lit(""))

    local_ok = t.rlike(LOCAL_FORM)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), _grab(t, LOCAL_FORM, 1)).cast("int")
    day = _grab(t, LOCAL_FORM, 2).cast("int")
    hour = _grab(t, LOCAL_FORM, 3).cast("int")
    minute = _grab(t, LOCAL_FORM, 4).cast("int")
    sec = _grab(t, LOCAL_FORM, 5).cast("int")
    zone = _grab(t, LOCAL_FORM, 6)
    year = _grab(t, LOCAL_FORM, 7).cast("int")
    offsets = F.create_map(*[x for z, o in ZONE_OFFSETS.items() for x in (F.lit(z), F.lit(o))])
    local = F.try_make_timestamp_ntz(year, month, day, hour, minute, sec.cast("decimal(8,6)"))
    local_utc = F.timestamp_add("HOUR", -F.element_at(offsets, zone), local)

    iso_ok = t.rlike(ISO_FORM)
    frac = F.substring(F.concat(F.regexp_replace(_grab(t, ISO_FORM, 7), r"^\.", ""), F.lit("000000")), 1, 6)
    iso_sec = F.concat(_grab(t, ISO_FORM, 6), F.lit("."), frac).cast("decimal(8,6)")
    iso = F.try_make_timestamp_ntz(_grab(t, ISO_FORM, 1).cast("int"), _grab(t, ISO_FORM, 2).cast("int"),
                                   _grab(t, ISO_FORM, 3).cast("int"), _grab(t, ISO_FORM, 4).cast("int"),
                                   _grab(t, ISO_FORM, 5).cast("int"), iso_sec)
    iso_sec_ok = _grab(t, ISO_FORM, 6).cast("int") < 60

    return (F.when(local_ok & (sec < 60), local_utc)
             .when(iso_ok & iso_sec_ok, iso)
             .otherwise(F.lit(None).cast("timestamp_ntz")))


def hour_start(col: str | Column) -> Column:
    """Start of the UTC hour holding a TIMESTAMP_NTZ value."""
    t = F.col(col) if isinstance(col, str) else col
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
