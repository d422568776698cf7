"""The propensity model on held-out rows, the forecast against a direct
computation, and the name matchers on held-out alias rules and hand-made
names."""

import datetime as dt
import math

import duckdb
from pyspark.sql import functions as F

from autolien.plans import jobs
from autolien.plans.dashboard import showroom_alias_map
from autolien.plans.lenders import lender_name_map
from autolien.plans.matching import lender_name_harmonization, normalized_name, showroom_name_matching
from autolien.sources.tables import Tables


def test_propensity_scores_every_row_and_beats_the_prior(spark, sf001):
    scored = jobs.financing_propensity_model(spark, sf001).persist()
    n = duckdb.connect().execute(f"SELECT count(*) FROM '{sf001}/registrations.parquet'").fetchone()[0]
    assert scored.count() == n
    rows = scored.select("split", "financed", "propensity").collect()
    assert all(0.0 < r["propensity"] < 1.0 for r in rows)
    train = [r for r in rows if r["split"] == "train"]
    hold = [r for r in rows if r["split"] == "holdout"]
    assert 0.1 < len(hold) / n < 0.3
    prior = sum(r["financed"] for r in train) / len(train)

    def logloss(preds):
        return -sum(y * math.log(p) + (1 - y) * math.log(1 - p) for y, p in preds) / len(preds)

    model = logloss([(r["financed"], r["propensity"]) for r in hold])
    base = logloss([(r["financed"], prior) for r in hold])
    assert model <= base + 0.01


def test_forecast_matches_direct_computation(spark, sf001):
    as_of = dt.date(2022, 6, 15)
    got = {r["brand"]: r for r in jobs.daily_registrations_forecast(spark, sf001, as_of).collect()}
    con = duckdb.connect()
    wd = {d for (d,) in con.execute(f"""SELECT DISTINCT TRY_CAST(printf('%04d-%02d-%02d', cal_year, cal_month, cal_day) AS DATE)
        FROM '{sf001}/working_days.parquet' WHERE working_day = 1""").fetchall() if d is not None}
    elapsed = sum(1 for d in wd if dt.date(2022, 6, 1) <= d <= as_of)
    remaining = sum(1 for d in wd if as_of < d <= dt.date(2022, 6, 30))
    hist = sum(1 for d in wd if dt.date(2022, 3, 1) <= d <= dt.date(2022, 5, 31))
    regs = con.execute(f"""SELECT brand, TRY_CAST(printf('%04d-%02d-%02d', reg_year, reg_month, reg_day) AS DATE)
        FROM '{sf001}/registrations.parquet'""").fetchall()
    alias = {"MERCEDES BENZ": "MERCEDES-BENZ", "MITSUBISHI FUSO": "MITSUBISHI", "SINOTRUK SITRAK": "SINOTRUK",
             "CAN-AM": "fizz", "CAN AM": "fizz"}
    mtd, past = {}, {}
    for b, d in regs:
        b = alias.get(b, b)
        if d is None:
            continue
        if dt.date(2022, 6, 1) <= d <= as_of:
            mtd[b] = mtd.get(b, 0) + 1
        if dt.date(2022, 3, 1) <= d <= dt.date(2022, 5, 31):
            past[b] = past.get(b, 0) + 1
    assert set(got) == set(mtd) | set(past)
    share = elapsed / (elapsed + remaining)
    for b, r in got.items():
        rate = share * mtd.get(b, 0) / elapsed + (1 - share) * past.get(b, 0) / hist
        assert r["mtd_registrations"] == mtd.get(b, 0)
        assert abs(r["forecast_month_total"] - (mtd.get(b, 0) + rate * remaining)) < 1e-9


def test_showroom_matching_recovers_held_out_rules(spark, sf001):
    t = Tables(spark, sf001)
    aliases = t.showroom_alias
    held = aliases.where(F.col("variant") != F.col("canonical"))
    kept = aliases.where(F.col("variant") == F.col("canonical"))
    out = showroom_name_matching(t.registry, kept, t.sites, t.zones)
    truth = {r["variant"]: r["canonical"] for r in showroom_alias_map(held).collect()}
    got = {r["variant"]: r["canonical"] for r in out.where("proposed").collect()}
    checked = [v for v in got if v in truth]
    assert len(checked) >= 10
    correct = sum(1 for v in checked if got[v] == truth[v])
    assert correct / len(checked) >= 0.8


def test_lender_names_agree_and_disagree(spark):
    # Made-up lender names and tax ids.
    history = spark.createDataFrame(
        [(1, "Banco Popular S.A.", 1), (1, "BANCO POPULAR", 2), (2, "Financiera Norte", 3), (3, "Banco Popular", 4),
         (1, None, 5), (2, "Leasin Sur", 6)],
        "tax_id bigint, entity string, source_row bigint")
    cm = spark.createDataFrame([(1, "BANCO POPULAR", 1), (2, "LEASING SUR", 2)],
                               "tax_id bigint, entity string, sheet_row bigint")
    lm = spark.createDataFrame([], "tax_id bigint, entity string, sheet_row bigint")
    out = {(r["tax_id"], r["entity_typed"]): r for r in
           lender_name_harmonization(history, lender_name_map(cm, lm)).collect()}
    assert out[(1, "Banco Popular S.A.")]["agrees"] and out[(1, "BANCO POPULAR")]["agrees"]
    assert not out[(2, "Financiera Norte")]["agrees"]
    assert not out[(3, "Banco Popular")]["agrees"]
    assert out[(3, "Banco Popular")]["proposed_entity"] == "BANCO POPULAR"
    assert out[(1, None)]["agrees"] is None and out[(1, None)]["cluster"] is None
    assert {k: r["tax_id_disagrees"] for k, r in out.items()} == {k: k[0] != 1 for k in out}
    assert out[(3, "Banco Popular")]["cluster"] == out[(1, "Banco Popular S.A.")]["cluster"] == "BANCO POPULAR"
    assert out[(2, "Leasin Sur")]["cluster"] == "LEASING SUR"  # misspelt


def test_normalized_name(spark):
    df = spark.createDataFrame([("ANBATAUR S.A.S. (ANDO PAT",), ("Compañía  Ltda.",), (None,)], "s string")
    assert [r[0] for r in df.select(normalized_name("s")).collect()] == ["ANBATAUR ANDO PAT", "COMPANIA", None]
