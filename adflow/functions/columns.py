"""Reusable built-in column expressions (all JVM-side)."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def resolved_user(user_id: str | Column, buyeruid: str | Column) -> Column:
    """Frequency identity: user.id if present (even ''), else user.buyeruid, else 'anonymous'."""
    return F.coalesce(col(user_id), col(buyeruid), F.lit("anonymous"))


def user_source(user_id: str | Column, buyeruid: str | Column) -> Column:
    """Which field the identity came from: 'user_id', 'buyeruid' or 'anonymous'."""
    return (
        F.when(col(user_id).isNotNull(), F.lit("user_id"))
        .when(col(buyeruid).isNotNull(), F.lit("buyeruid"))
        .otherwise(F.lit("anonymous"))
    )


def slot_size(w: str | Column, h: str | Column) -> Column:
    """Slot size written as '{w}x{h}'."""
    return F.concat_ws("x", col(w).cast("string"), col(h).cast("string"))


def floor_to(ms: str | Column, step: int) -> Column:
    """Round epoch milliseconds down to a multiple of ``step``."""
    return (F.floor(col(ms) / F.lit(step)) * F.lit(step)).cast("bigint")


def window_end(ts: str | Column, window_ms: int) -> Column:
    """End of the tumbling window [k*w, (k+1)*w) holding ``ts``."""
    return floor_to(ts, window_ms) + F.lit(window_ms)


def utc_day(ms: str | Column) -> Column:
    """UTC calendar date of epoch milliseconds, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(col(ms) / F.lit(MS_PER_DAY)).cast("int"))


def epoch_ms(ts: str | Column) -> Column:
    """Epoch milliseconds of a timestamp, rounded down."""
    return F.floor(F.unix_micros(col(ts)) / F.lit(1000)).cast("bigint")


def in_list(arr: str | Column, value: str | Column) -> Column:
    """Exact membership that is false, never null, for a missing list or a miss."""
    return F.coalesce(F.array_contains(col(arr), col(value)), F.lit(False))


def label(labels: str | Column, key: str) -> Column:
    """Value of one key in an array<struct<key, value>> label list, null if absent."""
    return F.try_element_at(F.filter(col(labels), lambda kv: kv["key"] == F.lit(key)), F.lit(1))["value"]


def _decimal_digit_tables() -> tuple[str, str]:
    """Every Unicode decimal digit and its ASCII equivalent, built from the character database."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd" and not ("0" <= ch <= "9"):
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _decimal_digit_tables()


def ascii_digits(s: str | Column) -> Column:
    """Replace decimal digits of any script by ASCII digits."""
    return F.translate(col(s), _DIGITS_FROM, _DIGITS_TO)


def strict_int(s: str | Column) -> Column:
    """Read text as a 32-bit signed integer: optional sign and decimal digits of any script,
    nothing else (no spaces, no point). Unreadable text or overflow gives null."""
    t = ascii_digits(s)
    return F.when(t.rlike(r"\A[+-]?[0-9]+\z"), t.try_cast("int"))
