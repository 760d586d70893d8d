"""Every job with a reference statement returns the same rows as DuckDB on the same tables.

Runs on the smallest scale and on the folder of odd rows (NULLs, repeats,
repeated keys). Floats are compared with a relative tolerance of 1e-9.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pytest
from pyspark.sql import types as T

from isobar import jobs
from isobar.plans.reference_sql import reference_sql_all

REFERENCES = reference_sql_all()


def _norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)),
                  float(f"{x:.6g}") if isinstance(x, float) else (x if x is not None else 0))
                 for x in row)


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(got, want):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_same(x, y) for x, y in zip(g, w)), (g, w)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for t in ("daily_forecasts", "hourly_forecasts", "three_hourly_forecasts"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


LARGE = 20_000


def _projection(df) -> str:
    """Select list rounding floating-point columns to nine places."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(f'round("{f.name}", 9) AS "{f.name}"')
        else:
            cols.append(f'"{f.name}"')
    return ", ".join(cols)


def compare(df, con, sql, scratch):
    """Rows of ``df`` equal the rows of ``sql`` as multisets.

    Small outputs are compared in Python with a relative tolerance on floats.
    Large ones are written to Parquet and compared inside DuckDB with EXCEPT
    ALL both ways (floats rounded to nine places).
    """
    want_rows = con.execute(f"SELECT count(*) FROM ({sql.rstrip().rstrip(';')})").fetchall()[0][0]
    result = con.execute(sql)
    assert df.columns == [c[0] for c in result.description]
    if want_rows <= LARGE:
        assert_same_rows(_rows(df.collect()), _rows(result.fetchall()))
        return
    path = f"{scratch}/result.parquet"
    df.write.mode("overwrite").parquet(path)
    cols = _projection(df)
    got = f"SELECT {cols} FROM read_parquet('{path}/*.parquet')"
    want = f"SELECT {cols} FROM ({sql.rstrip().rstrip(';')})"
    assert con.execute(f"SELECT count(*) FROM ({got})").fetchall() == \
        con.execute(f"SELECT count(*) FROM ({want})").fetchall()
    assert con.execute(f"SELECT count(*) FROM ({got} EXCEPT ALL {want})").fetchall()[0][0] == 0
    assert con.execute(f"SELECT count(*) FROM ({want} EXCEPT ALL {got})").fetchall()[0][0] == 0


@pytest.mark.parametrize("name", sorted(REFERENCES))
def test_job_matches_reference(spark, tables, name, scratch):
    folder, con = tables
    compare(getattr(jobs, name)(spark, folder), con, REFERENCES[name], scratch)
