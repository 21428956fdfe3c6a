"""Line splitting against a brute-force character walk, on hand-picked and generated lines."""

import time

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillflow.functions.csvtext import split_csv_names, split_csv_values, strip_byte_order_mark, strip_carriage_return


def walk_split(line: str) -> list[str]:
    """Reference splitter: commas outside quotes split; a fully quoted field
    loses its quotes and "" inside it is one quote; other quotes are dropped."""
    fields, current, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            current.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(current))
            current = []
        else:
            current.append(ch)
    fields.append("".join(current))
    out = []
    for f in fields:
        inner = f[1:-1]
        fully = len(f) >= 2 and f[0] == '"' and f[-1] == '"' and '"' not in inner.replace('""', "")
        out.append(inner.replace('""', '"') if fully else f.replace('"', ""))
    return out


# Deliberately malformed and awkward lines, made up for the test.
ODD_LINES = [
    "",
    ",",
    "a,b,c",
    'a,"b,c",d',
    '"x""y",z',
    '"",""',
    ' 42 , 7 ',
    '"[1, 2, 3]",88.00',
    'a,"unterminated,still one',
    "é,ü,日本",
    "trailing,",
    '"quoted name","another"',
]


def _split_all(spark, lines, fn):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    rows = df.select("i", fn(F.col("line")).alias("v")).collect()
    return {r.i: r.v for r in rows}


def test_names_match_walk(spark):
    got = _split_all(spark, ODD_LINES, split_csv_names)
    for i, line in enumerate(ODD_LINES):
        assert got[i] == walk_split(line), line


def test_values_turn_empty_into_null(spark):
    got = _split_all(spark, ['1,,"",x'], split_csv_values)
    assert got[0] == ["1", None, None, "x"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet='ab ,"é', max_size=12), min_size=1, max_size=8))
def test_generated_lines_match_walk(spark, parts):
    lines = [",".join(parts)]
    got = _split_all(spark, lines, split_csv_names)
    assert got[0] == walk_split(lines[0])


def test_cr_and_bom(spark):
    df = spark.createDataFrame([("a,b\r",), ("﻿x\r\r",), ("mid\rdle",)], "line string")
    rows = df.select(strip_carriage_return(F.col("line")).alias("c"), strip_byte_order_mark(F.col("line")).alias("b")).collect()
    assert [r.c for r in rows] == ["a,b", "﻿x\r", "mid\rdle"]
    assert rows[1].b == "x\r\r"


def test_quoted_field_of_any_length(spark):
    for size in (2_000, 1_000_000):
        line = '1,"' + "x" * size + ',""",2'
        row = spark.createDataFrame([(line,)], "line string").select(split_csv_values(F.col("line"))).first()[0]
        assert row == ["1", "x" * size + ',"', "2"]


def test_lines_without_quotes_skip_the_quoting_rules(spark):
    lines = spark.range(100_000).select(F.concat_ws(",", *[F.col("id")] * 30).alias("line"))
    quoted = lines.select(F.concat(F.lit('"",'), "line").alias("line"))

    def seconds(frame):
        times = []
        for _ in range(3):
            start = time.perf_counter()
            assert frame.select(F.size(split_csv_values(F.col("line"))).alias("n")).agg(F.min("n")).first()[0] >= 30
            times.append(time.perf_counter() - start)
        return min(times)

    assert seconds(lines) < 0.8 * seconds(quoted)
