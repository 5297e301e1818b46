"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import math
import os

import duckdb

TABLES = ("tweet_lines", "word_lines", "count_lines", "cleaned_lines", "post_labels")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, tol):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v / tol) * tol if tol else v
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(v)
    return v


def _sort_key(row):
    # Sort on the non-float columns; float columns may differ in the last bits.
    return tuple((x is None, "" if isinstance(x, float) else str(_norm(x, 0))) for x in row)


def rows_of_spark(df):
    return [tuple(r) for r in df.collect()]


def assert_same(spark_df, base_dir: str, sql: str, tol: float = 0.0, ordered: bool = False,
                require_rows: bool = True):
    """Spark rows equal DuckDB rows (as a multiset, or in order); floats within ``tol``."""
    got = rows_of_spark(spark_df)
    want = [tuple(r) for r in duck(base_dir).sql(sql).fetchall()]
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)}"
    if require_rows:
        assert got, "both results are empty"
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (g, w)
                else:
                    assert abs(a - b) <= max(tol, 1e-12 * max(abs(a), abs(b), 1.0)), (g, w)
            else:
                assert _norm(a, 0) == _norm(b, 0), (g, w)
