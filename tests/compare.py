"""Comparing a Spark result with a reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pandas as pd


def _norm(v, float_places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, float_places) + 0.0
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v else None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, float_places) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x, float_places) for x in v.tolist())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of_spark(df, columns=None):
    columns = columns or df.columns
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(row[i] for i in idx) for row in rel.fetchall()]


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_same_rows(actual, expected, float_places: int = 6, max_show: int = 5):
    a = sorted((tuple(_norm(v, float_places) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v, float_places) for v in r) for r in expected), key=_key)
    if a != e:
        sa, se = set(a), set(e)
        only_a = [r for r in a if r not in se][:max_show]
        only_e = [r for r in e if r not in sa][:max_show]
        raise AssertionError(f"rows differ: {len(a)} vs {len(e)}\nonly in actual: {only_a}\nonly in expected: {only_e}")
