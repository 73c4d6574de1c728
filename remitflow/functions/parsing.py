"""Lenient parsing of raw invoice-line fields.

Raw extracts carry dates as text in two layouts and customer numbers written
like ``20417.0``. Parsing never throws: a value that does not parse becomes
null, and the cleaning rules then drop the line.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two accepted layouts of InvoiceDate: ISO 'yyyy-MM-dd HH:mm:ss', and
# 'M/d/yyyy H:mm' with one- or two-digit month, day and hour.
ISO_LAYOUT = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
US_LAYOUT = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"

# The same two layouts as patterns; others are passed in this form.
DEFAULT_LAYOUTS = ("yyyy-MM-dd HH:mm:ss", "M/d/yyyy H:mm")

# Text a raw extract uses for "no customer".
MISSING_CUSTOMER_TOKENS = ("NA",)

# Every white-space character, no-break spaces and line breaks included.
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def _by_layout(text: Column, layout: str) -> Column:
    """Parse text that fits ``layout`` from end to end; null otherwise.

    A layout is made of yyyy, MM, dd, HH, mm and ss, or M, d and H where one digit may do, and of
    characters that stand for themselves.
    """
    pattern, places = "", {}
    for piece in re.findall(r"yyyy|MM?|dd?|HH?|mm|ss|.", layout):
        if piece[0] in "yMdHms":
            places[piece[0]] = len(places) + 1
            pattern += f"([0-9]{{{'1,2' if len(piece) == 1 else len(piece)}}})"
        else:
            pattern += re.escape(piece)
    missing = set("yMd") - set(places)
    if missing:
        raise ValueError(f"date layout {layout!r} lacks {', '.join(sorted(missing))}")

    def part(letter: str) -> Column:
        if letter not in places:
            return F.lit(0)
        return F.regexp_extract(text, f"^{pattern}\\z", places[letter]).try_cast("int")

    return F.try_make_timestamp_ntz(*map(part, "yMdHm"), part("s").cast("decimal(16,6)"))


def parse_line_timestamp(text: Column, layouts: Sequence[str] = DEFAULT_LAYOUTS) -> Column:
    """Parse text in one of ``layouts`` to ``timestamp_ntz``; null otherwise.

    The first layout that fits counts. For the two default ones there is a faster way:

    The layout is recognised by a regular expression. ISO text then casts
    straight to ``timestamp_ntz``; the other layout splits on its separators
    and ``try_make_timestamp_ntz`` assembles the parts. Impossible dates
    (month 31, Feb 30) give null, and no session time zone is involved.
    """
    if tuple(layouts) != DEFAULT_LAYOUTS:
        return F.coalesce(*(_by_layout(text, layout) for layout in layouts))
    # a text that matches the strict ISO layout casts directly; impossible
    # dates such as Feb 30 give null
    iso = text.try_cast("timestamp_ntz")
    parts = F.split(text, "[/ :]")

    def part(i: int) -> Column:
        return F.element_at(parts, i).try_cast("int")

    us = F.try_make_timestamp_ntz(part(3), part(1), part(2), part(4), part(5),
                                  F.lit(0).cast("decimal(16,6)"))
    return F.when(text.rlike(ISO_LAYOUT), iso).when(text.rlike(US_LAYOUT), us)


def _stripped(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_missing_customer(customer_id: Column) -> Column:
    """Null, empty, blank or a missing-value token."""
    trimmed = _stripped(customer_id)
    return (customer_id.isNull() | (trimmed == F.lit(""))
            | trimmed.isin(*MISSING_CUSTOMER_TOKENS))


def canonical_customer_id(customer_id: Column) -> Column:
    """The customer number truncated to a whole number, without decimals.

    ``20417.0`` and ``20417`` both give ``'20417'``. A value that is not a
    number is kept as written (trimmed).
    """
    # through a decimal, as a double merges neighbouring numbers above 2^53;
    # the cast to long truncates toward zero
    written = _stripped(customer_id)
    whole = written.try_cast("decimal(38, 9)").try_cast("long").cast("string")
    return F.coalesce(whole, written)
