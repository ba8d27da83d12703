"""Scalar functions: name splits, number parsing and exact binary-unit rounding."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from poolscope.functions.names import short_hostname, site_bucket, split_base, split_suffix
from poolscope.functions.units import bytes_to_unit, format_bytes, mb_to_tb, parse_number


def one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("x", dtype)]))


def test_split_and_names(spark):
    df = one_col(spark, ["a-b-c", "a", "a-", None, "-x"], T.StringType())
    got = df.select(split_base("x"), split_suffix("x"), site_bucket(split_base("x"))).collect()
    assert [tuple(r) for r in got] == [("a", "b-c", "other"), ("a", None, "other"), ("a", "", "other"),
                                       (None, None, "other"), ("", "x", "other")]
    hosts = one_col(spark, ["ESX1.A.example", "esx2", None], T.StringType())
    assert [r[0] for r in hosts.select(short_hostname("x")).collect()] == ["esx1", "esx2", None]
    sites = one_col(spark, ["KC01", "LS", "kc1", "K"], T.StringType())
    assert [r[0] for r in sites.select(site_bucket("x")).collect()] == ["KC", "LS", "other", "other"]


def test_parse_number(spark):
    texts = ["1", " 2.5 ", "-3e2", "+.5", "5.", "1,5e11", "N/A", "err", "", "   ", None, "1e", "0x10",
             "Infinity", "nan"]
    got = [r[0] for r in one_col(spark, texts, T.StringType()).select(parse_number("x")).collect()]
    assert got == [1.0, 2.5, -300.0, 0.5, 5.0, None, None, None, None, None, None, None, None, None,
                   None]


def sample_bytes():
    rnd = random.Random(7)
    vals = [rnd.randrange(-2**45, 2**47) for _ in range(3000)]
    # Exact ties at two decimals: odd multiples of 2**27 bytes are n/8 GB.
    vals += [(2 * rnd.randrange(0, 2**18) + 1) * 2**27 for _ in range(500)]
    vals += [-(2 * k + 1) * 2**27 for k in range(200)]
    vals += [0, 1, -1, 2**53 - 1, 5 * 2**40, 2**50 + 7]
    return vals


@pytest.mark.parametrize("unit,k", [("KB", 1), ("MB", 2), ("GB", 3), ("TB", 4)])
def test_units_match_python_formatting(spark, unit, k):
    vals = sample_bytes()
    df = one_col(spark, [float(v) for v in vals], T.DoubleType())
    got = df.select(bytes_to_unit("x", unit), format_bytes("x", unit)).collect()
    for v, (num, text) in zip(vals, got):
        expected = "{0:.2f}".format(float(v) / float(1024 ** k))
        assert text == expected, (v, text, expected)
        assert num == float(expected), (v, num, expected)


def test_bytes_plain_and_null(spark):
    df = one_col(spark, [430548903450.0, None, -2.5], T.DoubleType())
    got = df.select(format_bytes("x", "B"), bytes_to_unit("x", "GB")).collect()
    assert [tuple(r) for r in got] == [("430548903450.0", 400.98), (None, None), ("-2.5", -0.0)]
    with pytest.raises(ValueError):
        format_bytes("x", "PB")


def test_mb_to_tb_half_up(spark):
    df = one_col(spark, [32768, 1000000, 5, None, 52428], T.LongType())
    got = [r[0] for r in df.select(mb_to_tb("x")).collect()]
    assert got == [0.0313, 0.9537, 0.0, None, 0.05]


def test_relational_helpers(spark):
    from poolscope.operators.relational import (blank_to_null, distinct_keys, exclude_equal,
                                                exclude_like, exclude_names, top_per_group)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("g", "a", "b")])
    df = spark.createDataFrame([("x", "1", "p"), ("x", "2", "q"), ("y", None, "r"), ("y", "3", ""),
                                (None, "4", "ESXc-9")], schema)
    assert sorted(map(tuple, distinct_keys(df, ["g", "a"]).collect())) == \
        [("x", "1"), ("x", "2"), ("y", "3")]
    top = top_per_group(df.where(F.col("g").isNotNull()), "g", [F.desc("a")])
    assert sorted(map(tuple, top.collect())) == [("x", "2", "q"), ("y", "3", "")]
    assert blank_to_null(df, ["b"]).where(F.col("b").isNull()).count() == 1
    assert exclude_like(df, "b", ["esxc"]).count() == 4
    assert exclude_equal(df, "b", "P").count() == 4
    assert exclude_names(df, "g", ["x"]).count() == 3


def test_unit_rounding_matches_python_at_every_size(spark):
    # Ties, near ties and byte counts far beyond 64 bits.
    values = [0.0, 5368709.0, 1.5 * 2**30 / 100, 2.0**29 * 0.01, 2.0**30 * 1.125, -2.0**30 * 2.375,
              9.0e16, 9.1e16 + 2.0**27, 1.0e20, 2.0**70]
    rows = spark.createDataFrame([(v,) for v in values], "v double") \
        .select("v", bytes_to_unit("v", "GB").alias("gb"), format_bytes("v", "GB").alias("text"))
    for r in rows.collect():
        assert r.text == f"{r.v / 2**30:.2f}" and r.gb == float(r.text), r


def test_huge_amounts_as_text(spark):
    from poolscope.functions.units import format_bytes

    rows = spark.createDataFrame([(1e60,), (-1e40,), (1.5 * 2**30,), (float("inf"),), (None,), (1e300,)], "v double")
    text = [r[0] for r in rows.select(format_bytes("v", "GB")).collect()]
    assert text[2:5] == ["1.50", None, None]
    assert float(text[0]) == 1e60 / 2**30 and float(text[1]) == -1e40 / 2**30 and float(text[5]) == 1e300 / 2**30
    assert all(t[-3] == "." for t in text if t)
    assert float(rows.select(format_bytes("v", "B")).first()[0]) == 1e60
