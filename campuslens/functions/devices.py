"""Device strings of launch logs.

``device_type`` is space separated: ``OS os_version model... app_version``, for
example ``iOS 10.2.1 iPhone 6s Plus 1.1.8``.  The operating system is the first
token, the OS version the last of the first two, the app version the last token
and the model the last two of the first four tokens.  These are built from
``substring_index`` so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Address characters (province, city, district, county, road) that show a place
# name was logged into a device field.
ADDRESS_CHARS_SHORT = ("省", "市", "区", "县")
ADDRESS_CHARS = ("省", "市", "区", "县", "路")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def os_of(device: Column | str = "device_type") -> Column:
    return F.substring_index(_c(device), " ", 1)


def app_version_of(device: Column | str = "device_type") -> Column:
    return F.substring_index(_c(device), " ", -1)


def os_version_of(device: Column | str = "device_type") -> Column:
    return F.substring_index(F.substring_index(_c(device), " ", 2), " ", -1)


def model_of(device: Column | str = "device_type") -> Column:
    return F.substring_index(F.substring_index(_c(device), " ", 4), " ", -2)


def not_blank(col: Column | str) -> Column:
    c = _c(col)
    return c.isNotNull() & (c != F.lit(""))


def not_null_text(col: Column | str) -> Column:
    return _c(col) != F.lit("null")


def has_none_of(col: Column | str, chars) -> Column:
    cond = F.lit(True)
    for ch in chars:
        cond = cond & ~_c(col).contains(ch)
    return cond
