"""Compare a Spark result with expected-result SQL run by DuckDB over the same tables.

The Spark result is written to a scratch Parquet folder and compared inside
DuckDB as bags of rows (``EXCEPT ALL`` both ways), by column name, with
doubles rounded so summation order cannot matter.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
from pyspark.sql.types import ArrayType, DoubleType, FloatType

FEEDS = (
    "user_behavior",
    "access_log",
    "marketing_events",
    "ad_click_log",
    "login_log",
    "sensor_feed",
    "text_lines",
)


def connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(source_dir: str, sql: str) -> list[tuple]:
    return connect(source_dir).execute(sql).fetchall()


def _projection(schema, digits: int) -> str:
    exprs = []
    for f in schema.fields:
        name = f'"{f.name}"'
        if isinstance(f.dataType, (DoubleType, FloatType)):
            exprs.append(f"round({name}, {digits}) AS {name}")
        elif isinstance(f.dataType, ArrayType) and isinstance(f.dataType.elementType, (DoubleType, FloatType)):
            exprs.append(f"list_transform({name}, lambda x: round(x, {digits})) AS {name}")
        else:
            exprs.append(name)
    return ", ".join(exprs)


def assert_matches_sql(df, source_dir: str, sql: str, digits: int = 6) -> int:
    """Assert the DataFrame holds the same bag of rows as the SQL; returns the row count."""
    scratch = tempfile.mkdtemp(prefix="tidepool-sqlcheck-")
    df.write.parquet(f"{scratch}/got")
    con = connect(source_dir)
    con.execute(f"CREATE VIEW got AS SELECT * FROM read_parquet('{scratch}/got/*.parquet')")
    con.execute(f"CREATE VIEW want AS {sql}")
    proj = _projection(df.schema, digits)
    missing = con.execute(f"SELECT {proj} FROM want EXCEPT ALL SELECT {proj} FROM got").fetchall()
    extra = con.execute(f"SELECT {proj} FROM got EXCEPT ALL SELECT {proj} FROM want").fetchall()
    assert not missing and not extra, (
        f"{len(missing)} missing, e.g. {missing[:3]}; {len(extra)} extra, e.g. {extra[:3]}"
    )
    return con.execute("SELECT count(*) FROM want").fetchall()[0][0]
