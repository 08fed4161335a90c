"""Place cleaning for launch logs.

Place names come from the client as text.  The reports treat a place as usable
when none of its three parts is null, empty or the literal text ``null``; the
strict rule also rejects provinces holding ``-``, ``.`` or the replacement
character U+FFFD, which mark coordinates and garbled text.  All comparisons are
exact: no trimming and no case folding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLACE_COLUMNS = ("province", "city", "area")

# Characters that disqualify a province under the strict rule: hyphen, full stop
# and the Unicode replacement character.
STRICT_PROVINCE_BANNED = ("-", ".", "�")


def usable_text(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c != F.lit("")) & (c != F.lit("null"))


def basic_place_ok() -> Column:
    cond = F.lit(True)
    for name in PLACE_COLUMNS:
        cond = cond & usable_text(name)
    return cond


def strict_place_ok() -> Column:
    cond = basic_place_ok()
    for ch in STRICT_PROVINCE_BANNED:
        cond = cond & ~F.col("province").contains(ch)
    return cond


def place_ok(strict: bool) -> Column:
    return strict_place_ok() if strict else basic_place_ok()
