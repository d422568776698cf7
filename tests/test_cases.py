"""Hand-written cases for the financing labels, reconciliation and the
registry window, on small made-up sheets."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from autolien.plans import bases, dashboard, jobs, market_v1
from autolien.plans.lenders import lender_name_map

REG_DDL = ("vehicle_id string, reg_year int, reg_month int, reg_day int, brand string, line string, "
           "family string, fuel string, market_type string, department string, zone string, "
           "municipality string, pledge1 string, leasing string, creditor_id string, source_file string, "
           "source_row bigint")


def regs(spark, rows):
    # Made-up registration rows: (vehicle_id, pledge1, leasing, creditor_id).
    full = [(v, 2022, 3, 5, "KIA", "L1", "F1", "GAS", "VP", "dep", "zona", "TOWN", p, l, c, "01.032022-00.xlsx", i)
            for i, (v, p, l, c) in enumerate(rows, start=2)]
    return spark.createDataFrame(full, REG_DDL)


def maps(spark, creditors, lessors):
    ddl = "tax_id bigint, entity string, sheet_row bigint"
    cm = spark.createDataFrame([(t, e, i) for i, (t, e) in enumerate(creditors)], ddl)
    lm = spark.createDataFrame([(t, e, i) for i, (t, e) in enumerate(lessors)], ddl)
    return lender_name_map(cm, lm)


def test_dashboard_labels(spark):
    df = regs(spark, [("V1", "NO", "SI", "999"),      # unmapped lease
                      ("V2", "SI", "NO", "999"),      # unmapped pledge
                      ("V3", "SI", "SI", "100"),      # lease wins
                      ("V4", "Si", None, "100"),      # flags are exact
                      ("V5", None, None, None)])      # null id finds the null-key name
    names = maps(spark, [(100, "Banco A"), (None, "Sin NIT")], [])
    out = {r["vehicle_id"]: r for r in bases.financed_registrations_v2(df, names).collect()}
    assert (out["V1"]["financier"], out["V1"]["financing_type"], out["V1"]["financed"]) == ("LEASING NA", "LEASING ", "SI")
    assert (out["V2"]["financier"], out["V2"]["financing_type"]) == (None, "NO LEASING ")
    assert out["V3"]["financier"] == "LEASING Banco A"
    assert (out["V4"]["financier"], out["V4"]["financing_type"], out["V4"]["financed"]) == ("NO_INFO", "NO PRENDA", "NO")
    assert out["V5"]["creditor_name"] == "Sin NIT"


def test_first_job_ignores_a_known_lessor(spark):
    df = regs(spark, [("V1", "NO", "SI", "200"), ("V2", "NO", "SI", "100"), ("V3", "SI", "SI", "200")])
    names = maps(spark, [(100, "Banco A"), (200, "Banco B")], [(200, "Renting C")])
    out = {r["vehicle_id"]: r["financier"] for r in bases.financed_registrations_v1(df, names).collect()}
    # The lease's id is a known lessor, so the pledge rule applies (not pledged: NO_INFO).
    assert out == {"V1": "NO_INFO", "V2": "LEASING Banco A", "V3": "Banco B"}


def registry(spark, rows):
    ddl = ("vehicle_id string, vin string, reg_year int, reg_month int, brand string, zone string, "
           "family string, showroom string, dealer string, site_id bigint, extract_file string, source_row bigint")
    full = [(v, "vin", y, m, "KIA", "Z", "fam", s, "d", 1, "05.2022 registry-00.xlsx", i)
            for i, (v, y, m, s) in enumerate(rows)]
    return spark.createDataFrame(full, ddl)


def test_january_cutoff_is_december(spark):
    reg = registry(spark, [("V1", 2022, 1, "s"), ("V2", 2022, 12, "s"), ("V3", 2021, 12, "s"), ("V4", 2022, None, "s")])
    got = {r["vehicle_id"] for r in market_v1.registry_window(reg, 2022, dt.date(2022, 1, 15)).collect()}
    assert got == {"V2"}
    got = {r["vehicle_id"] for r in market_v1.registry_window(reg, 2022, dt.date(2022, 2, 15)).collect()}
    assert got == {"V1", "V2"}


def test_lessor_like_name_reconciles_as_credit(spark):
    df = regs(spark, [("V1", "SI", "NO", "100"), ("V2", "NO", "NO", None)])
    names = maps(spark, [(100, "Leasing X")], [])
    first = market_v1.vehicle_first_financier(bases.financed_registrations_v1(df, names))
    window = market_v1.registry_window(registry(spark, [("V1", 2022, 6, "s"), ("V2", 2022, 6, "s"),
                                                        ("V9", 2022, 6, "s")]), 2022, dt.date(2022, 6, 15))
    out = {r["vehicle_id"]: r for r in market_v1.reconciled_rows(window, first).collect()}
    assert (out["V1"]["status"], out["V1"]["financier_val"], out["V1"]["financing_val"]) == \
        ("CON PRENDA", "LEASING X", "CREDITO")
    assert (out["V2"]["status"], out["V2"]["financier_val"]) == ("SIN PRENDA", "SIN PRENDA")
    assert out["V9"]["fc"] is None and out["V9"]["cohort"] == "2022 06"


def test_whitespace_twins_count_twice(spark):
    df = regs(spark, [("V1", "NO", "NO", None)])
    names = maps(spark, [], [])
    reg = registry(spark, [("V1", 2021, 6, "Sala A"), (" V1", 2021, 6, "Sala B")])
    aliases = spark.createDataFrame([("SALA B", "SALA A")], "variant string, canonical string")
    vdim = dashboard.vehicle_showroom_dimension(reg, dashboard.showroom_alias_map(aliases))
    sites = spark.createDataFrame([(1, "Sala A", "Colombia", "C", 1.0, 2.0)],
                                  "site_id bigint, site_name string, country string, city string, "
                                  "longitude double, latitude double")
    fact = dashboard.industry_enriched_fact(bases.financed_registrations_v2(df, names), vdim,
                                            dashboard.site_dimension(sites))
    assert fact.count() == 2
    assert {r["showroom"] for r in fact.collect()} == {"SALA A"}


def test_impossible_date_keeps_the_row(spark):
    df = regs(spark, [("V1", "NO", "NO", None)]).withColumn("reg_day", F.lit(31)).withColumn("reg_month", F.lit(2))
    out = bases.financed_registrations_v2(df, maps(spark, [], [])).collect()
    assert len(out) == 1 and out[0]["reg_date"] is None


def test_options_lessor_name_leasing_first_unique_right(spark):
    df = regs(spark, [("V1", "NO", "SI", "200"), ("V2", "SI", "NO", "100")])
    names = maps(spark, [(100, "Leasing X"), (200, "Banco B")], [(200, "Renting C")])
    v1 = {r["vehicle_id"]: r["financier"] for r in
          bases.financed_registrations_v1(df, names, use_lessor_name=True).collect()}
    assert v1 == {"V1": "LEASING Renting C", "V2": "Leasing X"}
    first = market_v1.vehicle_first_financier(bases.financed_registrations_v1(df, names))
    window = market_v1.registry_window(registry(spark, [("V2", 2022, 6, "s"), ("V2", 2022, 6, "t")]),
                                       2022, dt.date(2022, 6, 15))
    rows = market_v1.reconciled_rows(window, first, leasing_first=True).collect()
    assert {r["financing_val"] for r in rows} == {"LEASING"}
    wd = spark.createDataFrame([], "cal_day int, cal_month int, cal_year int, working_day int, holiday string, "
                                   "month_working_days int, working_day_index int")
    base = bases.financed_registrations_v2(df, names)
    every = dashboard.dealer_daily_counts(base, window, wd)
    unique = dashboard.dealer_daily_counts(base, window, wd, unique_right=True)
    assert sum(r["vehicles"] for r in every.collect()) == 3
    assert sum(r["vehicles"] for r in unique.collect()) == 2


def test_landing_names_a_file_with_another_layout(spark, sf001, tmp_path):
    regs = spark.read.parquet(f"{sf001}/registrations.parquet").limit(3)
    regs.coalesce(1).write.parquet(str(tmp_path / "registrations.parquet"))
    regs.drop("pledge2").coalesce(1).write.mode("append").parquet(str(tmp_path / "registrations.parquet"))
    with pytest.raises(ValueError, match="part-.*47 columns"):
        jobs.land_registrations(spark, str(tmp_path))
