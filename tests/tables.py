"""Test tables, and comparison of a job's rows with those of its reference SQL."""

import math
import os

import duckdb

TABLES = ["starts", "subs_meta", "video_views", "classes", "comments", "discussions",
          "projects", "reviews", "follows", "visits", "word_valence", "payments"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _sort_key(t):
    return tuple((x is None, str(type(x)) if not isinstance(x, (int, float)) else "num",
                  round(x, 4) if isinstance(x, float) else (x if x is not None else 0))
                 for x in t)


def rows_of(records, columns):
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=_sort_key)


def _same(a, b, rel, abs_):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df, duck_sql, data_dir, rel=1e-7, abs_=1e-9):
    con = duck(data_dir)
    expected_rel = con.sql(duck_sql)
    cols = spark_df.columns
    exp_cols = expected_rel.columns
    assert [c.lower() for c in cols] == [c.lower() for c in exp_cols], (cols, exp_cols)
    got = rows_of([r.asDict() for r in spark_df.collect()], cols)
    exp_records = [dict(zip(exp_cols, r)) for r in expected_rel.fetchall()]
    exp = rows_of([{c: rec[e] for c, e in zip(cols, exp_cols)} for rec in exp_records], cols)
    assert len(got) == len(exp), (len(got), len(exp))
    mismatches = [(g, e) for g, e in zip(got, exp)
                  if len(g) != len(e) or not all(_same(x, y, rel, abs_) for x, y in zip(g, e))]
    assert not mismatches, mismatches[:5]
