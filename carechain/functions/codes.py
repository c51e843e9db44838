"""Derived identifiers: standardised codes, vendor and facility codes, hashed keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def std_upper(col: Column | str) -> Column:
    """Upper-case and strip surrounding spaces (tabs are kept)."""
    return F.upper(F.trim(_c(col)))


def std_lower(col: Column | str) -> Column:
    """Lower-case and strip surrounding spaces, used for e-mail addresses."""
    return F.lower(F.trim(_c(col)))


def vendor_code(col: Column | str) -> Column:
    """``SUP-`` plus the first six digits of the absolute 32-bit Murmur3 hash.

    The text is hashed as given (Spark's ``hash``: Murmur3 x86 32-bit, seed 42,
    over UTF-8 bytes), so case and padding change the code.  The hash is
    widened to 64 bits before ``abs`` so the smallest integer cannot overflow.
    NULL text gives NULL.
    """
    c = _c(col)
    code = F.concat(F.lit("SUP-"), F.substring(F.abs(F.hash(c).cast("long")).cast("string"), 1, 6))
    return F.when(c.isNotNull(), code)


def facility_code(col: Column | str) -> Column:
    """``HOSP-`` plus the first four ASCII letters of the place, upper-cased.

    Every character outside A-Z and a-z is removed first, so ``Côte d'Ivoire``
    gives ``HOSP-CTED`` and Niger and Nigeria share ``HOSP-NIGE``.  NULL stays NULL.
    """
    letters = F.regexp_replace(_c(col), "[^A-Za-z]", "")
    return F.concat(F.lit("HOSP-"), F.upper(F.substring(letters, 1, 4)))


def md5_key(*cols: Column | str, sep: str = "-") -> Column:
    """Lower-case hex MD5 of the texts joined by ``sep``."""
    return F.md5(F.concat_ws(sep, *[_c(c).cast("string") for c in cols]))
