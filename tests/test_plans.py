"""Plan checks: filters and column pruning reach the scan, dimensions are
broadcast, and Python runs only where a query needs it."""

import os

import pytest

from autolien.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
NO_PYTHON = sorted(f[:-4] for f in os.listdir(os.path.join(os.path.dirname(__file__), "..", "autolien", "plans", "sql"))
                   if f.endswith(".sql") and f[:-4] not in ("land_registrations",))


def plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_registry_window_filter_reaches_scan(spark, sf001, capsys):
    from autolien.plans.market_v1 import registry_window
    from autolien.sources.tables import Tables
    text = plan(registry_window(Tables(spark, sf001).registry), capsys)
    assert "PushedFilters: [IsNotNull(reg_year), IsNotNull(reg_month), EqualTo(reg_year,2022), GreaterThanOrEqual(reg_month,5)]" in text


def test_dashboard_base_prunes_columns_and_pushes_market_filter(spark, sf001, capsys):
    text = plan(jobs.financed_registrations_v2(spark, sf001), capsys)
    scan = [line for line in text.splitlines() if line.strip().startswith("ReadSchema") and "market_type" in line]
    assert scan and "color" not in scan[0] and "vin" not in scan[0]
    assert "In(market_type, [VP,VU])" in text
    assert "BroadcastHashJoin" in text


@pytest.mark.parametrize("name", NO_PYTHON)
def test_no_python_in_plan(spark, sf001, capsys, name):
    text = plan(getattr(jobs, name)(spark, sf001), capsys)
    assert not any(node in text for node in PYTHON_NODES)


def test_calendar_and_lender_maps_are_broadcast(spark, sf001, capsys):
    text = plan(jobs.line_daily_counts(spark, sf001), capsys)
    assert text.count("BroadcastExchange") >= 2


@pytest.mark.parametrize("name, pushed", [
    ("month_to_date_comparison", ["EqualTo(reg_month,6)", "Or(EqualTo(reg_year,2022),EqualTo(reg_year,2021))"]),
    ("daily_registrations_forecast", ["EqualTo(reg_year,2022)", "EqualTo(reg_month,3)"])])
def test_month_filters_reach_scan(spark, sf001, capsys, name, pushed):
    text = plan(getattr(jobs, name)(spark, sf001), capsys)
    filters = [line for line in text.splitlines() if "PushedFilters" in line and "reg_year" in line]
    assert filters and all(p in line for line in filters for p in pushed)


def test_heavy_hitters_run_no_python(spark, sf001, capsys):
    text = plan(jobs.approx_lender_heavy_hitters(spark, sf001), capsys)
    assert not any(node in text for node in PYTHON_NODES)


def test_dealer_counts_of_missing_ids_are_not_grouped_again(spark, capsys):
    from autolien.plans.dashboard import dealer_daily_counts
    base = spark.createDataFrame(
        [(None, "A"), (None, "A"), (None, "B"), ("1", "A"), ("2", "C")], "vehicle_id string, brand string").selectExpr(
        "vehicle_id", "DATE'2022-05-02' AS reg_date", "brand", "'X' AS financier", "'SI' AS financed", "'G' AS fuel", "'T' AS financing_type")
    window = spark.createDataFrame([(None, "S", "D", "e", 1), (None, None, "D", "e", 2), (None, None, "D", "e", 3), ("1", "S", "D", "e", 4)],
                                   "vehicle_id string, showroom string, dealer string, extract_file string, source_row int")
    places = lambda df: {(r.brand, r.showroom, r.dealer): r.vehicles for r in df.collect()}
    counts = dealer_daily_counts(base, window, None)
    assert places(counts) == {("A", "S", "D"): 3, ("A", None, "D"): 4, ("B", "S", "D"): 1, ("B", None, "D"): 2, ("C", None, None): 1}
    assert places(dealer_daily_counts(base, window.where("vehicle_id = '1'"), None)) == {
        ("A", "S", "D"): 1, ("A", None, None): 2, ("B", None, None): 1, ("C", None, None): 1}
    # Every missing id matches every other, so these rows are too many to shuffle.
    above, union, _ = plan(counts, capsys).partition("Union")
    assert union and "Aggregate" not in above and "Exchange" not in above
