import datetime
import math

import duckdb


def norm(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def oracle_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in ("trips", "zones", "study_grids", "report_requests"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [c[0] for c in rel.description]
    return cols, sorted((tuple(norm(v) for v in r) for r in rel.fetchall()), key=repr)
