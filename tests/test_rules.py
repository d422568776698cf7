"""Hand-written cases for the column rules and operators."""

import datetime as dt

from autolien.functions import (brand_canonical, cohort_label, date_from_parts, file_report_date,
                                flag_is, market_report_date, parse_tax_id, sheet_name_date, strip_ascii_whitespace,
                                tax_id_text)
from autolien.operators.dedup import keep_first
from autolien.operators.joins import bounded_broadcast, lookup


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_parse_tax_id(spark):
    # Made-up tax id texts in the forms the sheets use.
    cases = {
        "8.60123456E8": 860123456, " 12 ": 12, "860123456": 860123456, "12.0": 12, "+5": 5,
        "1.5": None, "860.123.456": None, "N/A": None, "SIN DATO": None, "-": None, "": None,
        "0": 0, "9223372036854775807": 9223372036854775807, "9223372036854775808": None,
        "1e30": None, "\t12": None, "12a": None, None: None,
        "000000000000000000000000012": 12, "-0007": -7, "00.5e1": 5,
        "1e-19": None, "1.0000000000000000001": None, "123\n": None, "120e-2": None, "1200e-2": 12, "0.00": 0,
        "0e99999": 0, "1e99999": None, "-9223372036854775808": -9223372036854775808, ".": None, "12.50": None,
    }
    df = one_col(spark, list(cases), "s string").select("s", parse_tax_id("s").alias("v"))
    got = {r["s"]: r["v"] for r in df.collect()}
    assert got == cases


def test_tax_id_text_never_exponent(spark):
    df = spark.createDataFrame([(900000000,), (None,)], "v bigint").select(tax_id_text("v").alias("t"))
    assert [r["t"] for r in df.collect()] == ["900000000", None]


def test_date_from_parts(spark):
    rows = [(2022, 2, 30), (2022, 2, 28), (2024, 2, 29), (2023, 2, 29), (2022, 4, 31), (2022, 13, 1),
            (2022, 0, 1), (None, 1, 1), (2022, None, 1), (2022, 1, None), (2000, 2, 29), (1900, 2, 29)]
    df = spark.createDataFrame(rows, "y int, m int, d int").select(date_from_parts("y", "m", "d").alias("x"))
    assert [r["x"] for r in df.collect()] == [
        None, dt.date(2022, 2, 28), dt.date(2024, 2, 29), None, None, None, None, None, None, None,
        dt.date(2000, 2, 29), None]


def test_file_dates(spark):
    names = ["01.032022-00.xlsx", "15.022022.xlsx", "anual 2021-00.xlsx", "01.132022.xlsx", "ab.cdefgh"]
    df = one_col(spark, names, "f string").select(file_report_date("f").alias("ledger"),
                                                   market_report_date("f").alias("market"))
    got = [(r["ledger"], r["market"]) for r in df.collect()]
    assert got == [(dt.date(2022, 3, 1), dt.date(2022, 3, 1)), (dt.date(2022, 2, 1), dt.date(2022, 2, 15)),
                   (None, None), (None, None), (None, None)]


def test_flags_are_exact_and_never_null(spark):
    df = one_col(spark, ["SI", "Si", "NO", None], "f string").select(flag_is("f").alias("x"))
    assert [r["x"] for r in df.collect()] == [True, False, False, False]


def test_brand_aliases_exact_and_idempotent(spark):
    raw = ["MERCEDES BENZ", "MITSUBISHI FUSO", "SINOTRUK SITRAK", "CAN AM", "CAN-AM", "renault",
           "KIA ", None, "MERCEDES-BENZ"]
    df = one_col(spark, raw, "b string").select(brand_canonical("b").alias("once"))
    df = df.select("once", brand_canonical("once").alias("twice"))
    rows = df.collect()
    assert [r["once"] for r in rows] == ["MERCEDES-BENZ", "MITSUBISHI", "SINOTRUK", "fizz", "fizz",
                                         "renault", "KIA ", None, "MERCEDES-BENZ"]
    assert all(r["once"] == r["twice"] for r in rows)


def test_strip_keeps_no_break_space(spark):
    df = one_col(spark, [" V1 ", "V\t1\n", "V 1", "V\x0b1"], "s string")
    got = [r[0] for r in df.select(strip_ascii_whitespace("s")).collect()]
    assert got == ["V1", "V1", "V 1", "V1"]


def test_cohort_label_pads_without_truncating(spark):
    df = spark.createDataFrame([(2022, 5), (2022, 12), (2022, 123)], "y int, m int")
    assert [r[0] for r in df.select(cohort_label("y", "m")).collect()] == ["2022 05", "2022 12", "2022 123"]


def test_keep_first_uses_order_and_null_key(spark):
    rows = [(1, "a", 2), (1, "b", 1), (None, "x", 5), (None, "y", 3), (2, "c", 1)]
    df = spark.createDataFrame(rows, "k int, v string, o int")
    for parts in (1, 3, 7):
        got = {r["k"]: r["v"] for r in keep_first(df.repartition(parts), ["k"], ["o"], ["v"]).collect()}
        assert got == {1: "b", None: "y", 2: "c"}


def test_null_safe_lookup_matches_null(spark):
    # Made-up ids and names.
    left = spark.createDataFrame([(None,), (1,), (3,)], "id bigint")
    right = spark.createDataFrame([(None, "nulls"), (1, "one")], "tax_id bigint, name string")
    got = {r["id"]: r["name"] for r in lookup(left, right, [("id", "tax_id")], ["name"]).collect()}
    assert got == {None: "nulls", 1: "one", 3: None}


def test_bounded_broadcast_respects_bound(spark, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        spark.range(5).join(bounded_broadcast(spark.range(10), 100), "id").explain()
        small = capsys.readouterr().out
        spark.range(5).join(bounded_broadcast(spark.range(1000), 10), "id").explain()
        big = capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10485760")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "BroadcastHashJoin" in small
    assert "BroadcastHashJoin" not in big


def test_spread_null_left_join_equals_plain_join(spark):
    from collections import Counter

    from autolien.operators.joins import spread_null_left_join
    left = spark.createDataFrame([(None, 1), (None, 2), (None, 2), ("a", 3), ("b", 4), ("c", 5)],
                                 "k string, v int")
    right = spark.createDataFrame([(None, "n"), ("a", "x"), ("a", "y"), ("b", "z")], "rk string, w string")
    safe = spread_null_left_join(left, right, "k", "rk", spread=4)
    plain = left.join(right, left["k"].eqNullSafe(right["rk"]), "left").drop("rk")
    assert Counter(map(tuple, safe.collect())) == Counter(map(tuple, plain.collect()))
    strict = spread_null_left_join(left, right, "k", "rk", nulls_match=False, spread=4)
    plain = left.join(right, left["k"] == right["rk"], "left").drop("rk")
    assert Counter(map(tuple, strict.collect())) == Counter(map(tuple, plain.collect()))
    assert safe.columns == ["k", "v", "w"]


def test_hot_keys_are_spread_and_joined_once(spark):
    from collections import Counter

    from autolien.operators.joins import sample_hot_keys, spread_null_left_join
    # Made-up keys: 'hot' holds most rows.
    left = spark.createDataFrame([("hot", i) for i in range(300)] + [("a", 1), (None, 2), ("b", 3)],
                                 "k string, v int")
    right = spark.createDataFrame([("hot", "h"), ("a", "x"), (None, "n")], "rk string, w string")
    hot = sample_hot_keys(left, "k", min_share=0.2, fraction=0.5)
    assert hot == ["hot"]
    got = spread_null_left_join(left, right, "k", "rk", spread=8, hot_keys=hot)
    want = left.join(right, left["k"].eqNullSafe(right["rk"]), "left").drop("rk")
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_dates_of_workbook_names(spark):
    # Made-up file names, with months as numbers and as English and Spanish names.
    cases = {"01.032022-00.xlsx": "2022-03-01", "15.Ene2022-00.xlsx": "2022-01-01", "15.Jan.xlsx": "2021-01-15", "03.ago.xlsx": "2021-08-03",
             "05.2022 registry-00.xlsx": "2022-05-01", "anual 2021-00.xlsx": None, "01.Foo.xlsx": None, "31.Feb.xlsx": None, None: None}
    df = one_col(spark, list(cases), "s string").select("s", sheet_name_date("s", 2021).cast("string").alias("d"))
    assert {r["s"]: r["d"] for r in df.collect()} == cases
    assert one_col(spark, ["02.Abr.xlsx"], "s string").select(market_report_date("s", 2022)).first()[0] == dt.date(2022, 4, 2)
