import math
from collections import Counter

import pandas as pd


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def multiset(rows):
    return Counter(repr(tuple(norm(x) for x in r)) for r in rows)


def duck(data_dir):
    import duckdb

    con = duckdb.connect()
    for t in ("customers", "products", "transactions", "uploaded_files"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con
