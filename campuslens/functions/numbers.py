"""Exact rates.

Rates are rounded half up on the exact fraction, not on a binary double, so that
29/200 gives 0.15.  With ``n >= 0`` and ``d > 0`` the rounded rate with ``p``
places is ``floor((2 * 10^p * n + d) / (2 * d)) / 10^p``.  For counts below
2^53 the floor of the double quotient is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_rate(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """``num / den`` rounded half up to ``places`` decimals; null when ``den`` is 0 or null."""
    n = (F.col(num) if isinstance(num, str) else num).cast("long")
    d = (F.col(den) if isinstance(den, str) else den).cast("long")
    scale = 10 ** places
    q = F.floor((F.lit(2 * scale) * n + d) / (F.lit(2) * d))
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(
        q.cast("double") / F.lit(float(scale))
    )
