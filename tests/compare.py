"""Order-free comparison of result tables (Spark vs. a reference) with float tolerance."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def rows_of(records, columns):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c]) for c in columns))
    return sorted(out, key=repr)


def assert_same(spark_df, ref: pd.DataFrame, columns=None, tol=1e-6):
    cols = columns or list(spark_df.columns)
    got = rows_of([r.asDict(recursive=True) for r in spark_df.collect()], cols)
    exp = rows_of(ref.to_dict("records"), cols)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        for c, a, b in zip(cols, g, e):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (c, g, e)
                else:
                    assert abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b))), (c, g, e)
            else:
                assert a == b, (c, g, e)
