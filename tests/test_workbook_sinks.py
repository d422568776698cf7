"""Workbook decoding, header repair, bundle publication and the month
refresh of the ledger."""

import cProfile
import csv
import os
import re
import zipfile

import pytest
from pyspark.sql import functions as F

from autolien.plans import jobs, ledger_refresh, publish
from autolien.plans.ledger import pledge_ledger
from autolien.plans.ledger_refresh import read_ledger, refresh_ledger
from autolien.plans.lenders import lender_name_map
from autolien.sources.sinks import publish_bundle, read_published
from autolien.sources.tables import Tables
from pyspark.sql import types as T

# A made-up workbook: two sheets, shared, inline and rich strings, a skipped
# cell, a missing row, a boolean and a fraction.
SHEET = """<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>1</v></c><c r="D1" t="inlineStr"><is><t>N</t></is></c></row>
<row r="2"><c r="A2" t="s"><v>2</v></c><c r="C2" t="inlineStr"><is><r><t>N</t></r><r><t>O</t></r></is></c><c r="D2"><v>2022</v></c></row>
<row r="4"><c r="A4" t="str"><v>x</v></c><c r="B4" t="b"><v>1</v></c><c r="D4"><v>8.5</v></c></row>
</sheetData></worksheet>"""
STRINGS = """<?xml version="1.0" encoding="UTF-8"?>
<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><si><t>ID</t></si><si><t>PRENDA</t></si>
<si><r><t>V</t></r><r><t>1</t></r></si></sst>"""
WORKBOOK = """<?xml version="1.0" encoding="UTF-8"?>
<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">
<sheets><sheet name="Other" sheetId="1" r:id="rId9"/><sheet name="Registros" sheetId="2" r:id="rId7"/></sheets></workbook>"""
RELS = """<?xml version="1.0" encoding="UTF-8"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId7" Type="worksheet" Target="worksheets/data.xml"/>
<Relationship Id="rId9" Type="worksheet" Target="worksheets/other.xml"/></Relationships>"""


def write_xlsx(path):
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", WORKBOOK)
        zf.writestr("xl/_rels/workbook.xml.rels", RELS)
        zf.writestr("xl/sharedStrings.xml", STRINGS)
        zf.writestr("xl/worksheets/data.xml", SHEET)
        zf.writestr("xl/worksheets/other.xml", SHEET.replace("2022", "1"))


def test_publish_bundle_latest_run_wins(spark, tmp_path):
    root = str(tmp_path / "bundle")
    first = publish_bundle(spark, {"a": spark.range(3), "b": spark.range(5)}, root)
    assert {r["table_name"]: r["rows"] for r in first.collect()} == {"a": 3, "b": 5}
    publish_bundle(spark, {"a": spark.range(7), "b": spark.range(1)}, root)
    assert read_published(spark, root, "a").count() == 7
    failing = spark.range(4).select((F.col("id") / F.lit(0)).cast("int").alias("x"))  # raises under ANSI
    with pytest.raises(Exception):
        publish_bundle(spark, {"a": spark.range(9), "b": failing}, root)
    assert read_published(spark, root, "a").count() == 7


def test_dashboard_publishes_all_or_nothing(spark, data_dir, tmp_path, monkeypatch):
    root = os.path.join(data_dir, "sf0.001")
    bundle, fact = str(tmp_path / "bundle"), str(tmp_path / "fact")
    with monkeypatch.context() as m:  # a stop after all tables are written
        m.setattr(publish, "commit_tables", None)
        with pytest.raises(TypeError):
            publish.publish_market_v2(spark, root, bundle, fact)
    assert not os.path.exists(f"{bundle}/_commits") and not os.path.exists(f"{fact}/_commits")
    rows = {r["table_name"]: r["rows"] for r in publish.publish_market_v2(spark, root, bundle, fact).collect()}
    assert len(rows) == 5 and all(read_published(spark, bundle, name).count() == n for name, n in rows.items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sorted_export_keeps_order(spark, data_dir, tmp_path, folder):
    places = jobs.dashboard_sorted_export(spark, os.path.join(data_dir, folder), str(tmp_path)).collect()
    run, = (tmp_path / "runs").iterdir()
    for name in publish.MARKET_V2_TABLES:
        got = sorted((r for r in places if r["table_name"] == name), key=lambda r: r["position"])
        assert [r["position"] for r in got] == list(range(1, len(got) + 1))
        days = [str(r["reg_date"] or "9999") for r in got]  # nulls last
        assert name == "site_daily_counts" or days == sorted(days)
        written = []
        for path in sorted((run / name).glob("*.csv")):
            with open(path, newline="") as f:
                written += [(r["reg_date"], r["financier"]) for r in csv.DictReader(f, escapechar="\\")]
        assert written == [(str(r["reg_date"] or ""), r["financier"] or "") for r in got]


def test_ledger_refresh_matches_full_ledger(spark, data_dir, tmp_path, monkeypatch):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    names = lender_name_map(t.creditor_map, t.lessor_map)
    ledger_path = str(tmp_path / "ledger")
    arrivals = str(tmp_path / "arrivals")
    t.registrations.write.partitionBy("source_file").parquet(arrivals)
    runs = 0
    while refresh_ledger(spark, arrivals, t.pledge_history, names, ledger_path, max_files=3):
        runs += 1
    assert runs >= 2
    # Running again, and delivering one file again, changes nothing.
    refresh_ledger(spark, arrivals, t.pledge_history, names, ledger_path)
    one = t.registrations.where(F.col("source_file") == "01.012022-00.xlsx")
    refresh_ledger(spark, one, t.pledge_history, names, ledger_path, again=True)
    # A run that stops before its record, and a failed read, leave all as it was.
    with monkeypatch.context() as m:
        m.setattr(ledger_refresh, "dt", None)
        with pytest.raises(AttributeError):
            refresh_ledger(spark, one, t.pledge_history, names, ledger_path, again=True)
    (tmp_path / "broken" / "records").mkdir(parents=True)
    (tmp_path / "broken" / "records" / "part-0.parquet").write_text("no Parquet file")
    with pytest.raises(Exception):
        refresh_ledger(spark, one, t.pledge_history, names, str(tmp_path / "broken"))
    assert not (tmp_path / "broken" / "rows").exists()
    got = read_ledger(spark, ledger_path)
    want = pledge_ledger(t.registrations, t.pledge_history, names)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
