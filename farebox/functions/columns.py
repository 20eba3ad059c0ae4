"""Scalar column expressions.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``,
so it stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Payment codes of the trip records and their labels; any other value
# (0, NULL, unknown codes) is labelled EMPTY.
PAYMENT_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
PAYMENT_OTHER = "EMPTY"

# Full-precision text forms used wherever values are hashed or compared as text.
ISO_NTZ_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
ISO_LTZ_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: ColumnOrName, text: bool = True) -> Column:
    """Read a code or count as a long.

    Text is trimmed and read as a number, then rounded half away from zero,
    so ``' 48 '`` is 48 and ``'2.0'`` is 2; text that is not a number (and
    NaN or out-of-range values) gives NULL instead of failing. Numeric
    input is rounded the same way.
    """
    c = _col(c)
    number = F.trim(c).try_cast("double") if text else c.try_cast("double")
    return F.round(number, 0).try_cast("bigint")


def trip_id(vendor_id: ColumnOrName, pickup: ColumnOrName,
            null_text: str | None = None) -> Column:
    """Surrogate trip key: hex MD5 of ``vendor-pickup``.

    The pickup is written as ``yyyy-MM-dd HH:mm:ss``. With ``null_text``
    a NULL part is replaced by that marker; otherwise a NULL part gives a
    NULL key.
    """
    parts = [_col(vendor_id).cast("string"),
             F.date_format(_col(pickup), "yyyy-MM-dd HH:mm:ss")]
    if null_text is not None:
        parts = [F.coalesce(p, F.lit(null_text)) for p in parts]
    return F.md5(F.concat(parts[0], F.lit("-"), parts[1]))


def _canonical(c: Column) -> Column:
    # Doubles: -0.0 and 0.0 compare equal, so they must hash equal too.
    return F.when(c == 0, F.lit(0.0)).otherwise(c)


def _fingerprint_text(columns: list[str], doubles: set[str]) -> Column:
    fields = [(_canonical(F.col(c)) if c in doubles else F.col(c)).alias(c)
              for c in columns]
    return F.to_json(F.struct(*fields), {
        "ignoreNullFields": "false",
        "timestampNTZFormat": ISO_NTZ_MICROS,
        "timestampFormat": ISO_LTZ_MICROS,
    })


def row_fingerprint(columns: list[str], doubles: set[str] = frozenset()) -> Column:
    """32-digit hex MD5 that is equal exactly for equal field values.

    The fields are serialised as a JSON object (names, quoted text, NULL as
    null, timestamps to the microsecond), so different values never share
    an input text; NULL equals NULL. Columns named in ``doubles`` treat
    -0.0 as 0.0.
    """
    return F.md5(_fingerprint_text(columns, set(doubles)))


def binary_fingerprint(columns: list[str], doubles: set[str] = frozenset()) -> Column:
    """The 16-byte binary MD5 digest of the same serialisation."""
    return F.unhex(row_fingerprint(columns, doubles))


def payment_description(code: ColumnOrName) -> Column:
    """Label of a payment code; anything outside 1-6 is EMPTY."""
    code = _col(code)
    expr = F.when(code == 1, F.lit(PAYMENT_LABELS[1]))
    for k in range(2, 7):
        expr = expr.when(code == k, F.lit(PAYMENT_LABELS[k]))
    return expr.otherwise(F.lit(PAYMENT_OTHER))


def location_label(borough: ColumnOrName, zone: ColumnOrName) -> Column:
    """``borough / zone``; a NULL part counts as empty text."""
    return F.concat(F.coalesce(_col(borough), F.lit("")), F.lit(" / "),
                    F.coalesce(_col(zone), F.lit("")))


def minute_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (may be negative)."""
    return F.timestamp_diff("MINUTE", F.date_trunc("minute", _col(start)),
                            F.date_trunc("minute", _col(end)))


def month_start(ts: ColumnOrName) -> Column:
    """First instant of the timestamp's month, as a zone-less timestamp."""
    return F.trunc(F.to_date(_col(ts)), "month").cast("timestamp_ntz")


def utc_instant(text: ColumnOrName, iso: bool = False) -> Column:
    """Parse time text as a UTC instant; unreadable text gives NULL.

    ``iso`` texts look like ``2009-06-01T02:12:07Z`` (optional fraction);
    otherwise the text is ``yyyy-MM-dd HH:mm:ss`` without a zone, read as UTC.
    """
    t = _col(text)
    if iso:
        return F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))
    return F.try_to_timestamp(F.concat(t, F.lit(" +00:00")),
                              F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS] XXX"))


def strip_gz(c: ColumnOrName) -> Column:
    """File name without a trailing ``.gz``."""
    return F.regexp_replace(_col(c), r"\.gz$", "")


_WORD_START = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")


def snake_case(name: str) -> str:
    """``Trip_Dropoff_DateTime`` -> ``trip_dropoff_date_time``.

    A capital that starts a word gets an underscore before it, runs of
    underscores collapse, and the result is lower-cased.
    """
    out = _WORD_START.sub("_", name)
    out = re.sub(r"[^0-9A-Za-z_]+", "_", out)
    out = re.sub(r"_+", "_", out).strip("_")
    return out.lower()


def assemble_timestamp(date_part: ColumnOrName | None = None, time_part: ColumnOrName | None = None,
                       unix_seconds: ColumnOrName | None = None) -> Column:
    """One UTC timestamp from Unix seconds, or from separate date and time texts.

    Date text is ``yyyy-MM-dd``, time text ``HH:mm:ss``; unreadable parts
    give NULL.
    """
    if unix_seconds is not None:
        return F.timestamp_seconds(_col(unix_seconds))
    return utc_instant(F.concat_ws(" ", _col(date_part), _col(time_part)))
