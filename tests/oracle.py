"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import decimal
import glob
import json
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def duck(tables_dir: str, sql: str, **params) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every table of ``tables_dir`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    for key, value in params.items():
        sql = sql.replace("$" + key, value)
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, str) and v[:1] in "{[":
        try:
            doc = json.loads(v, parse_int=float, parse_float=float)
            return json.dumps(doc, sort_keys=True, ensure_ascii=False)
        except ValueError:
            return v
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _rows(frame: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in frame.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(round(v, 3)) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, _dt.datetime) and isinstance(b, _dt.date) and not isinstance(b, _dt.datetime):
        return a.date() == b
    if isinstance(b, _dt.datetime) and isinstance(a, _dt.date) and not isinstance(a, _dt.datetime):
        return b.date() == a
    return a == b


def assert_same(
    result: DataFrame, expected: pd.DataFrame, ordered: bool = False, ignore: tuple[str, ...] = ()
) -> None:
    """Assert that ``result`` holds the same rows as ``expected`` (as a multiset by default).

    JSON text is compared as parsed JSON; ``ignore`` names columns whose value is left open.
    """
    if ignore:
        result = result.drop(*ignore)
        expected = expected.drop(columns=list(ignore))
    got_frame = result.toPandas()
    assert list(got_frame.columns) == list(expected.columns), (list(got_frame.columns), list(expected.columns))
    got, want = _rows(got_frame), _rows(expected)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w)
        for name, a, b in zip(expected.columns, g, w):
            assert _close(a, b), f"row {i} column {name}: {a!r} != {b!r}\n got {g}\nwant {w}"
