"""The lender routing grid: every pledge / lease flag pair on both sheet kinds."""

from pyspark.sql import functions as F

from autolien.plans import ledger
from autolien.plans.lenders import financier_id_resolution, lender_name_map

FLAGS = ["SI", "NO", None]


def registrations(spark, source_file):
    # Made-up sheet rows covering every flag pair; the two ids are distinct.
    rows = []
    i = 0
    for p in FLAGS:
        for lz in FLAGS:
            i += 1
            rows.append((f"V{i}", 2022, 1, "KIA", p, lz, "100", "200", source_file, i))
    return spark.createDataFrame(rows, "vehicle_id string, reg_year int, reg_month int, brand string, "
                                       "pledge2 string, leasing string, creditor_id string, lessor_id string, "
                                       "source_file string, source_row bigint")


def names(spark):
    cm = spark.createDataFrame([(100, "Banco A", 1), (100, "Banco B", 2)], "tax_id bigint, entity string, sheet_row bigint")
    lm = spark.createDataFrame([(200, "Leasing C", 1)], "tax_id bigint, entity string, sheet_row bigint")
    return lender_name_map(cm, lm)


def routes_by_flags(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["vehicle_id"], []).append(r["route"])
    return {k: sorted(v) for k, v in out.items()}


def test_monthly_routes(spark):
    regs = registrations(spark, "01.012022-00.xlsx")
    routed = ledger.routed_sheet_rows(regs, names(spark))
    assert routed.count() == 7
    got = routes_by_flags(routed)
    # V1 SI/SI, V2 SI/NO, V3 SI/null, V4 NO/SI, V5 NO/NO, V6 NO/null, V7 null/SI, V8 null/NO, V9 null/null
    assert got == {"V1": ["creditor", "lessor"], "V2": ["creditor"], "V3": ["creditor"], "V4": ["lessor"],
                   "V5": ["lessor"], "V7": ["lessor"]}
    entities = {(r["vehicle_id"], r["route"]): r["entity"] for r in routed.collect()}
    assert entities[("V1", "creditor")] == "BANCO A"
    assert entities[("V1", "lessor")] == "LEASING C"


def test_yearly_routes(spark):
    regs = registrations(spark, "anual 2021-00.xlsx")
    routed = ledger.pledge_consolidated_full(regs, names(spark))
    assert routed.count() == 12
    got = routes_by_flags(routed)
    assert got == {"V1": ["creditor", "lessor"], "V2": ["creditor"], "V3": ["creditor", "creditor"],
                   "V4": ["lessor"], "V5": ["creditor"], "V6": ["creditor"], "V7": ["creditor", "lessor"],
                   "V8": ["creditor"], "V9": ["creditor"]}


def test_exclusive_routes_keep_row_count(spark):
    regs = registrations(spark, "01.012022-00.xlsx")
    hist = spark.createDataFrame([], "reg_year int, reg_month int, brand string, tax_id bigint, "
                                     "vehicle_id string, entity string, source_row bigint")
    out = ledger.pledge_ledger_exclusive(regs, hist, names(spark))
    assert out.count() == 9


def test_financier_id(spark):
    regs = registrations(spark, "01.012022-00.xlsx").withColumn("creditor_id", F.lit("9.00000001E8"))
    got = {r["source_row"]: r["nit"] for r in financier_id_resolution(regs).collect()}
    assert got == {1: "900000001", 2: "900000001", 3: "900000001", 4: "200", 5: "", 6: None,
                   7: "200", 8: None, 9: None}
