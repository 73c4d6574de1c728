"""Calendar parts of a date, in ISO conventions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_dow(d: Column) -> Column:
    """ISO day of week: Monday 1 to Sunday 7 (``long``)."""
    return (F.weekday(d) + F.lit(1)).cast("long")


def day_label(d: Column) -> Column:
    """ISO day number, a hyphen and the full English name, e.g. ``1-Monday``."""
    return F.concat(iso_dow(d).cast("string"), F.lit("-"), F.date_format(d, "EEEE"))


def is_weekend(d: Column) -> Column:
    """True on ISO days 6 and 7."""
    return iso_dow(d).isin(6, 7)
