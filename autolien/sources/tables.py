"""Typed access to the landed Parquet tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of the registration and financing report, in the layout they are
# landed in: one Parquet table per sheet family.
TABLE_NAMES = (
    "registrations", "registry", "pledge_history", "creditor_map", "lessor_map",
    "sites", "zones", "showroom_alias", "working_days",
)

# The registration sheet layout: 48 columns, pledge flags at positions 24 and 46.
REGISTRATION_WIDTH = 48
PLEDGE1_POSITION = 24
PLEDGE2_POSITION = 46


class Tables:
    """Lazily reads ``<root>/<name>.parquet`` for each table name.

    Reads are plain Parquet scans, so filters and column pruning of the
    queries built on top reach the scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.read(name)
        raise AttributeError(name)


def check_registration_layout(df: DataFrame, source: str) -> DataFrame:
    """Fail, naming the source, unless the sheet has the expected layout:
    48 columns with the pledge flags at positions 24 and 46 (1-based)."""
    cols = df.columns
    problems = []
    if len(cols) != REGISTRATION_WIDTH:
        problems.append(f"{len(cols)} columns instead of {REGISTRATION_WIDTH}")
    else:
        if cols[PLEDGE1_POSITION - 1] != "pledge1":
            problems.append(f"column {PLEDGE1_POSITION} is {cols[PLEDGE1_POSITION - 1]!r}, not 'pledge1'")
        if cols[PLEDGE2_POSITION - 1] != "pledge2":
            problems.append(f"column {PLEDGE2_POSITION} is {cols[PLEDGE2_POSITION - 1]!r}, not 'pledge2'")
    if problems:
        raise ValueError(f"registration sheet {source}: " + "; ".join(problems))
    return df


# Columns of a registration sheet, in sheet order (positions 1 to 46); the
# landed table adds source_file and source_row.
REGISTRATION_SHEET_DDL = (
    "vehicle_id string, reg_year int, reg_month int, reg_day int, brand string, line string, "
    "family string, model_year int, body_type string, fuel string, market_type string, service string, "
    "segment string, emissions string, department string, zone string, municipality string, "
    "transit_office string, color string, engine_cc int, transmission string, owner_type string, "
    "vin string, pledge1 string, creditor_id string, leasing string, lessor_id string, importer string, "
    "origin_country string, assembly string, doors int, seats int, axles int, gross_weight_kg int, "
    "traction string, plate_class string, registration_type string, owner_gender string, "
    "owner_age_band string, owner_id_type string, power_hp int, homologation_code string, "
    "seller_name string, price_band string, use_type string, pledge2 string"
)

# Working-day calendar file columns.
CALENDAR_DDL = ("cal_day int, cal_month int, cal_year int, working_day int, holiday string, "
                "month_working_days int, working_day_index int")
