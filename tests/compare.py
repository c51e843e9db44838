"""Order-insensitive comparison of query results with a float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _numeric(v) -> bool:
    return v is None or (isinstance(v, (int, float)) and not isinstance(v, bool))


def _as_date(v, other):
    """A midnight datetime compared with a date is read as that date."""
    if isinstance(v, dt.datetime) and isinstance(other, dt.date) and not isinstance(other, dt.datetime):
        return v.date()
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, round(float(v), 1)))
        elif isinstance(v, dt.datetime):
            out.append((2, str(v.date()) if v.time() == dt.time(0) else str(v)))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return tuple(out)


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in rec) for rec in df[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=_key)


def same_rows(left: pd.DataFrame, right: pd.DataFrame, tol: float = 1e-6) -> tuple[bool, str]:
    """Whether two results hold the same rows (any order); floats may differ by ``tol``."""
    if list(left.columns) != list(right.columns):
        return False, f"columns differ: {list(left.columns)} vs {list(right.columns)}"
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    cols = list(left.columns)
    a, b = rows_of(left, cols), rows_of(right, cols)
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            x, y = _as_date(x, y), _as_date(y, x)
            if _numeric(x) and _numeric(y) and (isinstance(x, float) or isinstance(y, float)):
                if x is None or y is None:
                    if x is not y:
                        return False, f"column {c}: {ra} vs {rb}"
                elif abs(float(x) - float(y)) > tol * max(1.0, abs(float(y)) * 1e-6):
                    return False, f"column {c}: {x} vs {y} in {ra} vs {rb}"
            elif isinstance(x, dt.date) and isinstance(y, dt.date) and not isinstance(x, dt.datetime):
                if x != y:
                    return False, f"column {c}: {ra} vs {rb}"
            elif x != y:
                return False, f"column {c}: {x!r} vs {y!r} in {ra} vs {rb}"
    return True, ""
