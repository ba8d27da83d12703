"""Row-set comparison between Spark results and DuckDB results."""

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("host_hw", "vm_inventory", "tag_assignment", "capacity_feed", "host_dim",
          "storage_dim", "date_dim", "chargeback_fact", "vm_storage", "vm_cluster",
          "vm_placement_log")


def norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def norm_rows(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(spark_df, root: str, sql: str):
    cols, expected = duck(root, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = norm_rows(spark_df.collect())
    exp = norm_rows(expected)
    if got != exp:
        gs, es = set(got), set(exp)
        only_g = [r for r in got if r not in es][:5]
        only_e = [r for r in exp if r not in gs][:5]
        raise AssertionError(f"{len(got)} rows vs {len(exp)} expected\n"
                             f"only spark: {only_g}\nonly oracle: {only_e}")
