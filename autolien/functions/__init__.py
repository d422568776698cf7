"""Column expressions for the registration and financing rules."""

from autolien.functions.columns import (
    ASCII_WHITESPACE,
    BRAND_ALIASES,
    brand_canonical,
    cohort_label,
    date_from_parts,
    file_report_date,
    flag_is,
    is_monthly_sheet,
    ledger_file_date,
    market_report_date,
    month_of,
    month_start,
    parse_tax_id,
    registered_between,
    sheet_name_date,
    strip_ascii_whitespace,
    tax_id_text,
)

__all__ = [
    "ASCII_WHITESPACE", "BRAND_ALIASES", "brand_canonical", "cohort_label",
    "date_from_parts", "file_report_date", "flag_is", "is_monthly_sheet",
    "ledger_file_date", "market_report_date", "month_of", "month_start",
    "parse_tax_id", "registered_between", "sheet_name_date",
    "strip_ascii_whitespace", "tax_id_text",
]
