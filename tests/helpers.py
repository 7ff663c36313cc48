import math


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def rows(df_or_rows):
    """Rows as a sorted list of tuples, floats rounded for comparison."""
    rs = df_or_rows.collect() if hasattr(df_or_rows, "collect") else df_or_rows
    out = [tuple(norm(x) for x in r) for r in rs]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def duck_rows(con, sql):
    res = con.execute(sql).fetchall()
    return rows(res)
