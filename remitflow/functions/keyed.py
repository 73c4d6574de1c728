"""Stable pseudo-random draws keyed by text.

A draw depends only on its key and seed, never on row order or on which other
rows exist, so results are the same on every run and every partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Residues of 2^96, 2^64, 2^32 and 2^0 modulo 10,000: they reduce a 128-bit
# MD5 digest, split into four 32-bit words (most significant first), modulo
# 10,000 without 128-bit arithmetic.
_WORD_WEIGHTS_MOD_10000 = (336, 1616, 7296, 1)


def _hex_word(hex_digest: Column, index: int) -> Column:
    """32-bit word ``index`` (0 = most significant) of a hex digest."""
    return F.conv(F.substring(hex_digest, 8 * index + 1, 8), 16, 10).cast("long")


def keyed_bucket(key_text: Column, modulus: int = 10_000) -> Column:
    """MD5 of the UTF-8 key read as an unsigned 128-bit integer, mod 10,000."""
    if modulus != 10_000:
        raise ValueError("only modulus 10,000 is supported")
    digest = F.md5(key_text)
    total = None
    for i, weight in enumerate(_WORD_WEIGHTS_MOD_10000):
        term = _hex_word(digest, i) * F.lit(weight)
        total = term if total is None else total + term
    return F.pmod(total, F.lit(modulus))


def keyed_uniform(key: Column, lo: float, hi: float, seed: int = 42) -> Column:
    """``lo + b / 10,000 * (hi - lo)`` with ``b`` the keyed bucket of ``'<seed>:<key>'``.

    The result lies in ``[lo, hi)`` before any rounding.
    """
    text = F.concat(F.lit(f"{seed}:"), key)
    b = keyed_bucket(text).cast("double")
    return F.lit(float(lo)) + b / F.lit(10_000.0) * (F.lit(float(hi)) - F.lit(float(lo)))


def keyed_unit(key_text: Column) -> Column:
    """First 8 hex digits of the MD5 of the key as an unsigned integer / 2^32.

    A uniform draw in ``[0, 1)``.
    """
    return _hex_word(F.md5(key_text), 0).cast("double") / F.lit(float(2 ** 32))
