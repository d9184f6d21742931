import math
from collections import Counter


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def bag(rows, cols=None):
    if cols is None:
        return Counter(tuple(norm(x) for x in r) for r in rows)
    return Counter(tuple(norm(r[c]) for c in cols) for r in rows)


def same_as_sql(df, con, sql):
    got = df.collect()
    rel = con.sql(sql)
    exp = rel.fetchall()
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert bag(got, df.columns) == bag(exp)
    return got
