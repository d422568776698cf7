"""Every report, audit and analytic bound to a data folder.

Each function takes ``(spark, root)``, where ``root`` is a folder holding the
landed tables as ``<name>.parquet``, and returns the result DataFrame;
some write tables or count rows first.  Reporting parameters default to the period the
registration sheets cover (year 2022, run on 15 June 2022).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from autolien.functions import file_report_date, registered_between
from autolien.plans import analytics, audits, bases, dashboard, landing, ledger, lender_reports, lenders, market_v1
from autolien.plans.market_v1 import REPORT_AS_OF, REPORT_YEAR
from autolien.sources.tables import Tables, check_registration_layout


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _names(t: Tables) -> DataFrame:
    return lenders.lender_name_map(t.creditor_map, t.lessor_map)


def _sheet_names(t: Tables) -> DataFrame:
    # The raw map rows: the bases take the first name per map in one aggregation.
    return lenders.lender_sheet_rows(t.creditor_map, t.lessor_map)


def _base_v1(t: Tables, extra=()) -> DataFrame:
    return bases.financed_registrations_v1(t.registrations, _sheet_names(t), extra)


def _base_v2(t: Tables) -> DataFrame:
    return bases.financed_registrations_v2(t.registrations, _sheet_names(t))


def _fact(t: Tables) -> DataFrame:
    aliases = dashboard.showroom_alias_map(t.showroom_alias)
    return dashboard.industry_enriched_fact(
        _base_v2(t), dashboard.vehicle_showroom_dimension(t.registry, aliases),
        dashboard.site_dimension(t.sites), t.registrations)


def _written(spark: SparkSession, df: DataFrame, name: str, out_root: str | None) -> DataFrame:
    """Write a report table to a folder of its own run and return it as read
    back from there, so that an earlier run's table stays as it is."""
    from autolien.session import checkpoint_root
    path = f"{out_root or checkpoint_root(spark) + '/autolien/tables'}/{name}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def _reconciled(t: Tables, year: int, as_of: dt.date) -> DataFrame:
    return market_v1.reconciled_rows(market_v1.registry_window(t.registry, year, as_of),
                                     market_v1.vehicle_first_financier(_base_v1(t)))


# Landing and maps -----------------------------------------------------------

def land_registrations(spark, root, out_root: str | None = None):
    """Land the registration sheets (landed table partitioned by file month,
    quarantine of rows whose status is not 'ok') and return the landed rows."""
    from autolien.session import work_dir
    t = _t(spark, root)
    regs = t.registrations
    for path in regs.inputFiles():  # each file's own schema, read from its footer
        check_registration_layout(spark.read.parquet(path), path)
    out = out_root or work_dir(spark, "landed_registrations")
    landing.write_landed(landing.landed_registrations(regs), f"{out}/landed", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/landed").select(*landing.LANDED_KEY_COLUMNS)


def lender_name_map(spark, root):
    t = _t(spark, root)
    return lenders.lender_name_map(t.creditor_map, t.lessor_map)


def working_day_calendar(spark, root):
    return analytics.working_day_calendar(_t(spark, root).working_days)


def financier_id_resolution(spark, root):
    return lenders.financier_id_resolution(_t(spark, root).registrations)


def tax_id_parse(spark, root):
    return lenders.tax_id_parse(_t(spark, root).registrations)


def lender_map_conflicts(spark, root):
    t = _t(spark, root)
    return lenders.lender_map_conflicts(t.creditor_map, t.lessor_map)


# Ledger ---------------------------------------------------------------------

def pledge_ledger(spark, root, out_root: str | None = None):
    t = _t(spark, root)
    return _written(spark, ledger.pledge_ledger(t.registrations, t.pledge_history, _names(t)),
                    "pledge_ledger", out_root)


def pledge_ledger_exclusive(spark, root, out_root: str | None = None):
    t = _t(spark, root)
    return _written(spark, ledger.pledge_ledger_exclusive(t.registrations, t.pledge_history, _names(t)),
                    "pledge_ledger_exclusive", out_root)


def pledge_consolidated(spark, root, out_root: str | None = None):
    """Writes the consolidated table with every input column; returns its
    identifying and routing columns."""
    t = _t(spark, root)
    full = _written(spark, ledger.pledge_consolidated_full(t.registrations, _names(t)),
                    "pledge_consolidated", out_root)
    return full.select(*ledger.CONSOLIDATED_COLUMNS)


def lender_yearly_pledges(spark, root):
    t = _t(spark, root)
    return ledger.lender_yearly_pledges(ledger.pledge_ledger(t.registrations, t.pledge_history, _names(t)))


def history_overlap_audit(spark, root):
    t = _t(spark, root)
    return ledger.history_overlap_audit(t.registrations, t.pledge_history, _names(t))


# Market job, first version --------------------------------------------------

def financed_registrations_v1(spark, root):
    return _base_v1(_t(spark, root))


def unmapped_creditor_audit(spark, root, out_root: str | None = None):
    return _written(spark, market_v1.unmapped_creditor_audit(_base_v1(_t(spark, root))),
                    "unmapped_creditor_audit", out_root)


def brand_counts_v1(spark, root, out_root: str | None = None):
    return _written(spark, market_v1.brand_counts_v1(_base_v1(_t(spark, root))), "brand_counts_v1", out_root)


def vehicle_financier_extract(spark, root, out_root: str | None = None):
    return _written(spark, market_v1.vehicle_financier_extract(_base_v1(_t(spark, root))),
                    "vehicle_financier_extract", out_root)


def registry_window(spark, root, year: int = REPORT_YEAR, as_of: dt.date = REPORT_AS_OF,
                    out_root: str | None = None):
    return _written(spark, market_v1.registry_window(_t(spark, root).registry, year, as_of),
                    "registry_window", out_root)


def vehicle_first_financier(spark, root, out_root: str | None = None):
    return _written(spark, market_v1.vehicle_first_financier(_base_v1(_t(spark, root))),
                    "vehicle_first_financier", out_root)


def pledge_status_reconciliation(spark, root, year: int = REPORT_YEAR, as_of: dt.date = REPORT_AS_OF):
    return market_v1.pledge_status_reconciliation(_reconciled(_t(spark, root), year, as_of))


def reconciled_counts_by_family(spark, root, year: int = REPORT_YEAR, as_of: dt.date = REPORT_AS_OF):
    return market_v1.reconciled_counts_by_family(_reconciled(_t(spark, root), year, as_of))


def reconciled_counts_by_dealer(spark, root, year: int = REPORT_YEAR, as_of: dt.date = REPORT_AS_OF):
    return market_v1.reconciled_counts_by_dealer(_reconciled(_t(spark, root), year, as_of))


def registry_cohort_counts(spark, root, year: int = REPORT_YEAR, as_of: dt.date = REPORT_AS_OF):
    return market_v1.registry_cohort_counts(_reconciled(_t(spark, root), year, as_of))


# Dashboard job --------------------------------------------------------------

def financed_registrations_v2(spark, root):
    return _base_v2(_t(spark, root))


def vehicle_showroom_dimension(spark, root):
    t = _t(spark, root)
    return dashboard.vehicle_showroom_dimension(t.registry, dashboard.showroom_alias_map(t.showroom_alias))


def site_dimension(spark, root):
    return dashboard.site_dimension(_t(spark, root).sites)


def zone_dimension(spark, root):
    t = _t(spark, root)
    return dashboard.zone_dimension(t.zones, dashboard.showroom_alias_map(t.showroom_alias))


def site_zones(spark, root):
    t = _t(spark, root)
    return dashboard.site_zones(dashboard.site_dimension(t.sites),
                                dashboard.zone_dimension(t.zones, dashboard.showroom_alias_map(t.showroom_alias)))


def industry_enriched_fact(spark, root, out_root: str | None = None):
    return _written(spark, _fact(_t(spark, root)), "industry_enriched_fact", out_root)


def brand_daily_counts(spark, root):
    t = _t(spark, root)
    return dashboard.brand_daily_counts(_fact(t), t.working_days)


def dealer_daily_counts(spark, root, year: int = REPORT_YEAR, as_of: dt.date = REPORT_AS_OF):
    t = _t(spark, root)
    return dashboard.dealer_daily_counts(_base_v2(t), market_v1.registry_window(t.registry, year, as_of),
                                         t.working_days)


def line_daily_counts(spark, root):
    t = _t(spark, root)
    return dashboard.line_daily_counts(_base_v2(t), t.working_days)


def site_daily_counts(spark, root):
    t = _t(spark, root)
    return dashboard.site_daily_counts(_fact(t), t.working_days)


# Audits ---------------------------------------------------------------------

def file_load_summary(spark, root):
    return audits.file_load_summary(landing.landed_registrations(_t(spark, root).registrations))


def duplicate_row_audit(spark, root):
    return audits.duplicate_row_audit(_t(spark, root).registrations)


def repeated_vehicle_audit(spark, root):
    return audits.repeated_vehicle_audit(_t(spark, root).registrations)


def late_row_audit(spark, root):
    return audits.late_row_audit(_t(spark, root).registrations)


def invalid_date_audit(spark, root):
    return audits.invalid_date_audit(_t(spark, root).registrations)


def calendar_gap_audit(spark, root):
    t = _t(spark, root)
    return audits.calendar_gap_audit(_base_v2(t), t.working_days)


def registry_match_rate(spark, root):
    t = _t(spark, root)
    return audits.registry_match_rate(t.registrations, t.registry)


def pledge_flag_disagreement(spark, root):
    return audits.pledge_flag_disagreement(_t(spark, root).registrations)


def unmapped_lender_trend(spark, root):
    t = _t(spark, root)
    return audits.unmapped_lender_trend(_base_v1(t, ("lessor_id",)), _names(t))


def filename_report_date(spark, root):
    return audits.filename_report_date(_t(spark, root).registrations)


def brand_normalization(spark, root):
    return audits.brand_normalization(_t(spark, root).registrations)


def showroom_normalization(spark, root):
    t = _t(spark, root)
    return audits.showroom_normalization(t.registry, dashboard.showroom_alias_map(t.showroom_alias))


def dimension_value_normalization(spark, root):
    return audits.dimension_value_normalization(_t(spark, root).registrations)


def whitespace_key_collisions(spark, root):
    t = _t(spark, root)
    return audits.whitespace_key_collisions(t.registrations, t.registry)


def registry_site_orphans(spark, root):
    t = _t(spark, root)
    return audits.registry_site_orphans(t.registry, t.sites)


# Analytics ------------------------------------------------------------------

def lender_market_share_monthly(spark, root):
    return analytics.lender_market_share_monthly(_base_v2(_t(spark, root)))


def financing_penetration_by_brand(spark, root):
    return analytics.financing_penetration_by_brand(_base_v2(_t(spark, root)))


def top_lenders_per_brand(spark, root):
    return analytics.top_lenders_per_brand(_base_v2(_t(spark, root)))


def working_day_daily_rate(spark, root):
    t = _t(spark, root)
    return analytics.working_day_daily_rate(_base_v2(t), t.working_days)


def month_to_date_comparison(spark, root, as_of: dt.date = REPORT_AS_OF):
    t = _t(spark, root)
    last_year = as_of.replace(year=as_of.year - 1, day=1)
    regs = t.registrations.where(registered_between(as_of, as_of) | registered_between(last_year, last_year))
    return analytics.month_to_date_comparison(bases.financed_registrations_v2(regs, _sheet_names(t)),
                                              t.working_days, as_of)


def department_financing_mix(spark, root):
    return analytics.department_financing_mix(_base_v2(_t(spark, root)))


def showroom_lender_counts(spark, root):
    return analytics.showroom_lender_counts(_fact(_t(spark, root)))


def zone_brand_counts(spark, root):
    t = _t(spark, root)
    return analytics.zone_brand_counts(_fact(t), dashboard.zone_dimension(
        t.zones, dashboard.showroom_alias_map(t.showroom_alias)))


def daily_financing_cube(spark, root):
    return analytics.daily_financing_cube(_base_v2(_t(spark, root)))


def approx_distinct_vehicles_by_lender(spark, root):
    return analytics.approx_distinct_vehicles_by_lender(_base_v2(_t(spark, root)))


# Publication ----------------------------------------------------------------

def _published_root(spark: SparkSession, name: str) -> str:
    from autolien.session import checkpoint_root
    return f"{checkpoint_root(spark)}/autolien/published/{name}"


def market_v1_publish(spark, root, out_root: str | None = None, year: int = REPORT_YEAR,
                      as_of: dt.date = REPORT_AS_OF):
    from autolien.plans.publish import publish_market_v1
    return publish_market_v1(spark, root, out_root or _published_root(spark, "market_v1"), year, as_of)


def market_v2_publish(spark, root, out_root: str | None = None, year: int = REPORT_YEAR,
                      as_of: dt.date = REPORT_AS_OF):
    from autolien.plans.publish import publish_market_v2
    base = out_root or _published_root(spark, "market_v2")
    return publish_market_v2(spark, root, f"{base}/dashboard", f"{base}/fact", year, as_of)


def approx_lender_heavy_hitters(spark, root):
    return analytics.approx_lender_heavy_hitters(_t(spark, root).registrations)


def vehicle_identity_clusters(spark, root):
    t = _t(spark, root)
    return audits.vehicle_identity_clusters(t.registrations, t.registry)


# Models, forecasts and name matching -----------------------------------------

def financing_propensity_model(spark, root):
    from autolien.plans.models import financing_propensity_model as fit_and_score
    return fit_and_score(_t(spark, root).registrations)


def daily_registrations_forecast(spark, root, as_of: dt.date = REPORT_AS_OF):
    from autolien.plans.forecast import daily_registrations_forecast as forecast
    t = _t(spark, root)
    return forecast(t.registrations, t.working_days, as_of)


def showroom_name_matching(spark, root):
    from autolien.plans.matching import showroom_name_matching as match
    t = _t(spark, root)
    return match(t.registry, t.showroom_alias, t.sites, t.zones)


def lender_name_harmonization(spark, root):
    from autolien.plans.matching import lender_name_harmonization as harmonize
    t = _t(spark, root)
    return harmonize(t.pledge_history, _names(t))


# Added reports ----------------------------------------------------------------

def lender_concentration_monthly(spark, root):
    return analytics.lender_concentration_monthly(_base_v2(_t(spark, root)))


def registry_showroom_changes(spark, root):
    t = _t(spark, root)
    return dashboard.registry_showroom_changes(t.registry, dashboard.showroom_alias_map(t.showroom_alias))


def dealer_lender_mix_by_zone(spark, root):
    t = _t(spark, root)
    aliases = dashboard.showroom_alias_map(t.showroom_alias)
    return lender_reports.dealer_lender_mix_by_zone(
        _base_v2(t), dashboard.vehicle_showroom_dimension(t.registry, aliases, ("dealer",)),
        dashboard.zone_dimension(t.zones, aliases))


def vehicle_lender_timeline(spark, root):
    t = _t(spark, root)
    return lender_reports.vehicle_lender_timeline(t.registrations, t.pledge_history)


def unmapped_lender_name_proposals(spark, root):
    t = _t(spark, root)
    return lender_reports.unmapped_lender_name_proposals(_base_v1(t), _names(t), t.pledge_history)


def late_registration_revisions(spark, root):
    return lender_reports.late_registration_revisions(_base_v2(_t(spark, root)), file_report_date("source_file"))


def dashboard_sorted_export(spark, root, out_root: str | None = None, year: int = REPORT_YEAR,
                            as_of: dt.date = REPORT_AS_OF):
    """Write the four daily tables as sorted CSV files; return each row's place."""
    from autolien.plans.publish import export_sorted_dashboard
    return export_sorted_dashboard(spark, root, out_root or _published_root(spark, "sorted_dashboard"), year, as_of)


def vehicle_showroom_history(spark, root, out_root: str | None = None):
    """Write the showroom periods of all vehicles; return each registration with the
    showroom valid on its day."""
    from autolien.plans import showroom_history as history
    t = _t(spark, root)
    periods = _written(spark, history.showroom_periods(t.registry, dashboard.showroom_alias_map(t.showroom_alias)),
                       "showroom_periods", out_root)
    return history.registrations_with_showroom(t.registrations, periods)


def tax_id_typing_errors(spark, root):
    from autolien.plans.typing_errors import tax_id_typing_errors as find
    t = _t(spark, root)
    return find(t.registrations, t.creditor_map)


def daily_count_breaks(spark, root):
    from autolien.plans.count_breaks import daily_count_breaks as find
    from autolien.session import checkpoint_root
    checkpoint_root(spark)
    t = _t(spark, root)
    return find(_base_v2(t), t.working_days)
