"""Comparing a Spark result with an expected result, as multisets of rows.

Rows are compared as collected (Spark `Row`s and DuckDB tuples), so SQL NULL
and NaN stay apart. Doubles compare to six decimals; NaN equals NaN.
"""

from __future__ import annotations

import datetime
import decimal
import json
import math


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, (bytes, bytearray, memoryview)):
        return "0x" + bytes(v).hex()
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    return v


def canon(rows) -> list:
    out = [tuple(norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: json.dumps(r, default=str))


def assert_same_rows(actual, expected) -> None:
    a, e = canon(actual), canon(expected)
    if a != e:
        sa, se = set(a), set(e)
        raise AssertionError(
            f"{len(a)} rows vs {len(e)} expected; {len(sa - se)} unexpected, e.g. {sorted(sa - se, key=str)[:3]}; "
            f"{len(se - sa)} missing, e.g. {sorted(se - sa, key=str)[:3]}")


def json_norm(v):
    """A JSON object text as a canonical string: keys sorted, null
    properties dropped, numbers compared by value."""
    if not isinstance(v, str):
        return v
    try:
        obj = json.loads(v)
    except ValueError:
        return v
    if isinstance(obj, dict):
        obj = {k: (round(x, 6) + 0.0 if isinstance(x, float) else x) for k, x in obj.items() if x is not None}
        return json.dumps(obj, sort_keys=True, ensure_ascii=False)
    return v


def with_json(rows, cols, json_cols=("key", "value")):
    idx = [i for i, c in enumerate(cols) if c in json_cols]
    out = []
    for r in rows:
        r = list(r)
        for i in idx:
            r[i] = json_norm(r[i])
        out.append(tuple(r))
    return out
