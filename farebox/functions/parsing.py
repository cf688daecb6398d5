"""Strict parsing of the text fields the feeds carry.

Every parser is a plain Spark expression, so it runs inside whole-stage
code generation; nothing here calls back into Python per row. Text that does
not have exactly the expected shape yields NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ride times: 'yyyy-MM-dd HH:mm:ss', taken as UTC.
RIDE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
RIDE_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Fleet trip times: the same followed by a literal ' UTC'.
FLEET_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss 'UTC'"
FLEET_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC\z"

# Click event times on the wire: 'dd-MM-yyyy HH:mm:ss:SSS' on a 24-hour clock.
CLICK_TIME_FORMAT = "dd-MM-yyyy HH:mm:ss:SSS"
CLICK_TIME_SHAPE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}:[0-9]{3}\z"

INTEGER_SHAPE = r"^[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _iso_text(c: Column, fmt: str) -> Column | None:
    """The same instant as 'yyyy-MM-dd HH:mm:ss' text, for the ride and fleet formats.

    Click times ('dd-MM-yyyy HH:mm:ss:SSS') would need their fields
    reordered; that measured slower than the pattern parser, so they keep it.
    """
    if fmt == RIDE_TIME_FORMAT:
        return c
    if fmt == FLEET_TIME_FORMAT:
        return F.substring(c, 1, 19)
    return None


def strict_time(c, fmt: str = RIDE_TIME_FORMAT, shape: str = RIDE_TIME_SHAPE) -> Column:
    """Parse text to a timestamp only when it has exactly the given shape.

    Impossible dates and times (month 13, February 30, hour 24) give NULL.
    For the ride and fleet formats the checked text is cast directly (about
    twice as fast as a pattern parser on large inputs); other patterns go
    through ``try_to_timestamp``.
    """
    c = _col(c)
    iso = _iso_text(c, fmt)
    parsed = iso.try_cast("timestamp") if iso is not None else F.try_to_timestamp(c, F.lit(fmt))
    return F.when(c.rlike(shape), parsed)


def fleet_time(c) -> Column:
    """Parse a fleet trip time such as '2021-03-04 10:15:00 UTC'."""
    return strict_time(c, FLEET_TIME_FORMAT, FLEET_TIME_SHAPE)


def decode_utf8(c) -> Column:
    """Message bytes as text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))


def click_document(value) -> Column:
    """A click message as ``struct<timestamp string, page string>``, NULL unless it is one JSON object.

    The value is read as the only element of a JSON array: a parser of single
    objects would stop after the first and accept whatever follows it. A value
    that might close the array itself must also leave room for a second element.
    """
    text = decode_utf8(value)

    def elements(more: str) -> Column:
        array = F.concat(F.lit("["), text, F.lit(more + "]"))
        return F.from_json(array, "array<struct<timestamp:string,page:string>>", {"allowSingleQuotes": "false"})

    # Through a one-element array, so that the value is parsed once.
    only = F.get(F.filter(F.array(elements("")), lambda items: F.size(items) == 1), F.lit(0))
    is_object = text.rlike(r"^\s*\{") & (~text.contains("]") | (F.size(elements(",{}")) == 2))
    return F.when(is_object, F.get(only, F.lit(0)))


def click_time(text, ts_format: str = CLICK_TIME_FORMAT) -> Column:
    """The event time of a click; NULL for text of any other shape."""
    return strict_time(text, ts_format, CLICK_TIME_SHAPE if ts_format == CLICK_TIME_FORMAT else r".+")


def spend_fields(value) -> Column:
    """Decode a transaction message 'account, amount, yyyy-MM-dd HH:mm:ss'.

    Returns ``struct<valid boolean, account_id bigint, amount bigint,
    event_time timestamp>``. A message is valid with exactly three
    comma-separated fields, two integers and a time; spaces around fields
    are ignored. The three values are NULL for invalid messages.
    """
    parts = F.split(decode_utf8(value), ",", -1)
    account = F.trim(F.get(parts, 0))
    amount = F.trim(F.get(parts, 1))
    when = F.trim(F.get(parts, 2))
    account_id = F.when(account.rlike(INTEGER_SHAPE), account.try_cast("bigint"))
    amount_v = F.when(amount.rlike(INTEGER_SHAPE), amount.try_cast("bigint"))
    event_time = strict_time(when)
    valid = (
        (F.size(parts) == 3)
        & account_id.isNotNull()
        & amount_v.isNotNull()
        & event_time.isNotNull()
    )
    valid = F.coalesce(valid, F.lit(False))
    return F.struct(
        valid.alias("valid"),
        F.when(valid, account_id).alias("account_id"),
        F.when(valid, amount_v).alias("amount"),
        F.when(valid, event_time).alias("event_time"),
    )


def double_text(c) -> Column:
    """A double in shortest decimal form with at least one decimal digit ('5.0')."""
    return _col(c).cast("double").cast("string")


def month_text(ts) -> Column:
    """'yyyy-MM' of a timestamp, NULL for NULL."""
    return F.date_format(_col(ts), "yyyy-MM")
