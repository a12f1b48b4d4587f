"""The Spark text readers and their SQL statements agree on random junk text."""

from __future__ import annotations

import math
import random

import duckdb
from pyspark.sql import functions as F

from tripworks.functions import text
from tripworks.plans import expected_sql

# Made-up fragments of the damaged text an old export holds.
PIECES = list("0123456789") * 3 + list("+-.eE ,$T:") + ["NaN", "x", "1e400", "Inf", "-"]
EDGES = [
    "1.", ".5", "+.5", "-.5e3", "00012", "1e400", "1E5", " 1 ", "1 2", "2147483647", "2147483648",
    "-2147483648", "-0", "0.0e0", "2016-06-14 14:56:58", "2016-06-14T14:56:58.123456", "2016-06-14 14:56:58.",
    "2016-13-01 00:00:00", "2016-02-29 00:00:00", "2015-02-29 00:00:00", "2016-06-14 24:00:00",
    "2016-06-14 23:60:00", "9999-12-31 23:59:59", " 2016-06-14 14:56:58 ", "06/29/2016 01:02",
    "12.5\n", "1\n", "2016-06-14 14:56:58\n", "2016-06-14 14:56:58.1234567891",
]


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def test_readers_agree_with_sql(spark):
    rng = random.Random(7)
    values = {"".join(rng.choice(PIECES) for _ in range(rng.randint(0, 7))) for _ in range(5000)} | set(EDGES)
    rows = [(v,) for v in sorted(values)]
    got = {
        r["t"]: (r["n"], r["w"], r["ts"])
        for r in spark.createDataFrame(rows, "t string").select(
            "t",
            text.read_number(F.col("t")).alias("n"),
            text.read_whole_number(F.col("t")).alias("w"),
            F.unix_micros(text.read_time(F.col("t"))).alias("ts"),
        ).collect()
    }
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute("CREATE TABLE v (t VARCHAR)")
    con.executemany("INSERT INTO v VALUES (?)", rows)
    sql = (f"SELECT t, {expected_sql._number('t')}, {expected_sql._whole('t')}, "
           f"epoch_us({expected_sql._time('t')}) FROM v")
    want = {r[0]: r[1:] for r in con.execute(sql).fetchall()}
    differ = [(k, got[k], want[k]) for k in got if not all(_same(a, b) for a, b in zip(got[k], want[k]))]
    assert not differ, differ[:10]
