"""Reports of unconfirmed pledges while made-up sheets and extracts arrive."""

import datetime as dt

from autolien.streaming.jobs import read_arrivals
from autolien.streaming.pledges import report_unconfirmed_pledges, watch_pledges

SHEET = "vehicle_id string, pledge1 string, reg_year int, reg_month int, reg_day int"
EXTRACT = "vehicle_id string, reg_year int, reg_month int"


def test_each_pledge_is_reported_once_and_withdrawn_when_confirmed(spark, tmp_path):
    root = str(tmp_path)

    def arrive(sheet, extract, as_of):
        spark.createDataFrame(sheet, SHEET).write.mode("append").parquet(f"{root}/sheets")
        spark.createDataFrame(extract, EXTRACT).write.mode("append").parquet(f"{root}/extracts")
        sheets, extracts = spark.createDataFrame([], SHEET).schema, spark.createDataFrame([], EXTRACT).schema
        watch_pledges(read_arrivals(spark, f"{root}/sheets", sheets), read_arrivals(spark, f"{root}/extracts", extracts),
                      f"{root}/out", f"{root}/checkpoint")
        return reports(as_of)

    def reports(as_of):
        return {r["vehicle_id"]: (r["pledge_date"], r["batch_id"])
                for r in report_unconfirmed_pledges(spark, f"{root}/out", as_of).collect()}

    d = dt.date
    first = arrive([("V 1", "SI", 2022, 1, 10), ("V2", "SI", 2022, 1, 10), ("V3", "Si", 2022, 1, 10),
                    ("V4", "SI", 2022, 3, 10), ("V5", "SI", 2022, 2, 30), (None, "SI", 2022, 1, 1), (" ", "SI", 2022, 1, 1)],
                   [("V9", 2022, 1), ("V1", 2022, 13)], d(2022, 3, 1))
    assert first == {"V1": (d(2022, 1, 10), 0), "V2": (d(2022, 1, 10), 0)}
    # V2 is confirmed late by a file, V1 too late to count; V4's deadline has now passed.
    second = arrive([("V1", "SI", 2022, 2, 1)], [("V2", 2022, 2), ("V1", 2022, 3)], d(2022, 5, 1))
    assert second == {"V1": (d(2022, 1, 10), 0), "V4": (d(2022, 3, 10), 1)}
    assert reports(d(2022, 5, 1)) == second
