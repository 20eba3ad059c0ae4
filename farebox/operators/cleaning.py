"""Cleaning of raw monthly trip files (renames, whole-number columns).

One ``select`` per service, driven by the layout in ``farebox.schemas``:
whole-number columns become long (text trimmed, read as a number, rounded
half away from zero, non-numbers NULL), the fixed renames are applied and
everything else passes through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import whole_number
from farebox.schemas import ServiceSpec

# Largest drop-off a nanosecond-based timestamp (pandas, many loaders) can
# hold: 2262-04-11 23:47:16.854775807, kept to the microsecond.
NANOSECOND_TIMESTAMP_MAX = "2262-04-11 23:47:16.854775"


def clean_trips(raw: DataFrame, spec: ServiceSpec, repair_payment: bool = False,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Renamed, typed trip rows of one service (``source_file`` dropped).

    With ``repair_payment`` a missing payment code becomes 6 (voided), as the
    database loads do: yellow files write it as 0, green files as NULL.
    Columns named in ``keep`` pass through unchanged at the end.
    """
    cols = []
    for name, dtype in spec.columns:
        c = F.col(name)
        if name in spec.whole_numbers:
            c = whole_number(c, text=isinstance(dtype, T.StringType))
        cols.append(c.alias(spec.clean_name(name)))
    out = raw.select(*cols, *keep)
    if repair_payment and "payment_type" in out.columns:
        out = out.withColumn("payment_type", repaired_payment(F.col("payment_type"), spec))
    return out


def repaired_payment(code, spec: ServiceSpec):
    """Yellow: 0 becomes 6. Green: NULL becomes 6. Other values unchanged."""
    if spec.name == "yellow":
        return F.when(code == 0, F.lit(6).cast("bigint")).otherwise(code)
    if spec.name == "green":
        return F.coalesce(code, F.lit(6).cast("bigint"))
    return code


def drop_unrepresentable_dropoffs(df: DataFrame, column: str = "dropoff_datetime") -> DataFrame:
    """Keep rows whose drop-off is set and fits a nanosecond timestamp."""
    bound = F.lit(NANOSECOND_TIMESTAMP_MAX).cast("timestamp_ntz")
    return df.filter(F.col(column).isNotNull() & (F.col(column) <= bound))
