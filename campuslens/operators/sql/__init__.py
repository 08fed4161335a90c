"""Reference SQL of the reports, written for DuckDB over the same tables.

Each ``<report>.sql`` states what the report of the same name returns, as
plain SQL over views named after the tables.  The tests run both and compare
the rows.  Dates are placeholders filled in from the run date ``T``.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def date_placeholders(run_date: dt.date) -> dict[str, str]:
    first = run_date.replace(day=1)
    prev_month = (first - dt.timedelta(days=1)).replace(day=1)
    values = {"T": run_date, "D": run_date - dt.timedelta(days=1), "M": prev_month}
    for n in (1, 7, 14, 21, 30, 84):
        values[f"T{n}"] = run_date - dt.timedelta(days=n)
    return {k: v.isoformat() for k, v in values.items()}


def reference_sql(name: str, run_date: dt.date) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    for key, value in date_placeholders(run_date).items():
        text = text.replace("{" + key + "}", value)
    return text
