"""Typing of invoice text: timestamps, amounts, identifiers and money sums.

All of these are built-in column expressions, so they run vectorised and
code-generated on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schema import AMOUNT_LIMIT, INVOICE_ID_MAX, MISSING_TOKENS, MONEY, VENUE_ID_MAX

# Accepted invoice time forms, each matching the whole text:
#   YYYY-MM-DD, YYYY-MM-DD HH:MM:SS (or T for the space), optional 1-6 digit
#   fraction, optional Z or +HH:MM / -HH:MM;  MM/DD/YYYY, MM/DD/YYYY HH:MM:SS.
ISO_TIME = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,6}))?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)
US_TIME = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})(?: ([0-9]{2}):([0-9]{2}):([0-9]{2}))?\z"

# A decimal number: sign, digits with optional point and fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
INTEGER_NUMBER = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_invoice_time(raw: Column | str) -> Column:
    """Zone-free UTC timestamp of an invoice time text, null when not a valid time.

    A bare date means midnight; a ``Z`` or an offset is converted to UTC; a
    time without zone is taken as UTC. Impossible dates and times give null.
    The text is validated by one regular expression per form; the fields are
    then read at their fixed positions, which keeps the expression cheap.
    """
    raw = _col(raw)
    iso = raw.rlike(ISO_TIME)
    us = ~iso & raw.rlike(US_TIME)
    n = F.length(raw)

    def at(pos: int, length: int) -> Column:
        return F.substring(raw, pos, length).try_cast("int")

    year = F.when(iso, at(1, 4)).when(us, at(7, 4))
    month = F.when(iso, at(6, 2)).when(us, at(1, 2))
    day = F.when(iso, at(9, 2)).when(us, at(4, 2))
    # Both forms put the clock, when present, at the same place: HH:MM:SS from 12.
    has_clock = n > 10
    hour = F.when(has_clock, at(12, 2)).otherwise(F.lit(0))
    minute = F.when(has_clock, at(15, 2)).otherwise(F.lit(0))
    second = F.when(has_clock, at(18, 2)).otherwise(F.lit(0))

    # After the seconds (position 20) an ISO time may carry .fraction and a zone.
    zulu = iso & raw.endswith("Z")
    offset_sign = F.substring(raw, n - 5, F.lit(1))
    has_offset = iso & (n >= 25) & offset_sign.isin("+", "-")
    zone_len = F.when(zulu, F.lit(1)).when(has_offset, F.lit(6)).otherwise(F.lit(0))
    has_fraction = iso & (F.substring(raw, 20, 1) == ".")
    fraction = F.when(has_fraction, F.substring(raw, F.lit(21), n - F.lit(20) - zone_len)).otherwise(F.lit(""))
    micros = F.rpad(fraction, 6, "0").try_cast("bigint")
    offset_minutes = F.when(
        has_offset,
        F.when(offset_sign == "-", F.lit(-1)).otherwise(F.lit(1))
        * (F.substring(raw, n - 4, F.lit(2)).try_cast("int") * 60 + F.substring(raw, n - 1, F.lit(2)).try_cast("int")),
    ).otherwise(F.lit(0))

    local = F.try_make_timestamp_ntz(year, month, day, hour, minute, second.cast("decimal(8,6)"))
    in_range = (hour <= 23) & (minute <= 59) & (second <= 59)
    shift = micros - offset_minutes.cast("bigint") * F.lit(60_000_000)
    utc = F.timestamp_add("MICROSECOND", shift, local)
    return F.when((iso | us) & in_range, utc).cast("timestamp_ntz")


def trimmed(raw: Column | str) -> Column:
    """Text without surrounding white space."""
    return F.regexp_replace(_col(raw), r"^\s+|\s+$", "")


def is_missing_token(raw: Column | str) -> Column:
    """True for null, empty or a missing-value token (after trimming)."""
    t = trimmed(raw)
    return _col(raw).isNull() | (t == "") | t.isin(*MISSING_TOKENS)


def amount_decimal(raw: Column | str) -> Column:
    """Decimal number text rounded half away from zero to 4 decimals, null otherwise."""
    t = trimmed(raw)
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast(MONEY))


def amount_status(raw: Column | str, has_money_column: Column | None = None) -> Column:
    """``missing``, ``ok`` or ``invalid`` for a money text."""
    missing = is_missing_token(raw)
    if has_money_column is not None:
        missing = missing | ~has_money_column
    value = amount_decimal(raw)
    ok = value.isNotNull() & (F.abs(value) < F.lit(AMOUNT_LIMIT))
    return F.when(missing, F.lit("missing")).when(ok, F.lit("ok")).otherwise(F.lit("invalid"))


def money(amount: Column | str) -> Column:
    """A stored double amount as exact money: rounded half away from zero to 4 decimals."""
    return _col(amount).cast(MONEY)


def money_sum(amount: Column | str) -> Column:
    """Exact sum of amounts rounded per row, returned as the nearest double."""
    return F.sum(money(amount)).cast("double")


def venue_ok(venue_id: Column | str) -> Column:
    v = _col(venue_id)
    return v.isNull() | (F.char_length(v) <= VENUE_ID_MAX)


def invoice_ok(invoice_id: Column | str) -> Column:
    v = _col(invoice_id)
    return v.isNull() | (F.char_length(v) <= INVOICE_ID_MAX)


def ntz_literal(value) -> Column:
    """A zone-free timestamp literal, independent of the process and session time zones."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def day_of(ts: Column | str) -> Column:
    """Calendar date of a zone-free timestamp."""
    return F.to_date(_col(ts))


def midnight(ts: Column | str) -> Column:
    """Midnight of the timestamp's calendar date, still without zone."""
    return F.to_date(_col(ts)).cast("timestamp_ntz")


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's calendar month."""
    return F.trunc(F.to_date(_col(ts)), "month")
