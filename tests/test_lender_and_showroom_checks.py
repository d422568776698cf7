"""Typing errors of tax ids, showroom periods and breaks in daily counts, on small
made-up tables."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from autolien.plans.count_breaks import daily_count_breaks, segment_starts
from autolien.plans.showroom_history import registrations_with_showroom, showroom_periods
from autolien.plans.typing_errors import tax_id_typing_errors


def test_each_typing_error_is_named(spark):
    typed = ["860.123.456", "860123457", "806123456", "86012345", "8601234567", "8601234569", "860123456", "N/A",
             "1" * 5000, None, "-860123456", "860123465", "068123456"]
    regs = spark.createDataFrame([(t,) for t in typed + ["860.123.456"]], "creditor_id string")
    known = spark.createDataFrame([(860123456, 7), (860123456, 7), (5, None), (None, 1)], "tax_id bigint, check_digit int")
    got = {(r["typed"], r["tax_id"]): (r["error"], r["with_check_digit"], r["rows"])
           for r in tax_id_typing_errors(regs, known).collect()}
    assert got == {("860.123.456", 860123456): ("format", False, 2), ("860123457", 860123456): ("wrong", False, 1),
                   ("806123456", 860123456): ("swapped", False, 1), ("86012345", 860123456): ("missing", False, 1),
                   ("8601234567", 860123456): ("extra", True, 1), ("8601234569", 860123456): ("extra", False, 1),
                   ("-860123456", 860123456): ("format", False, 1), ("860123465", 860123456): ("swapped", False, 1)}


def test_showroom_periods_cover_all_days(spark):
    registry = spark.createDataFrame(
        [(" V1", "North", 1, "03.2021 registry.xlsx", 2), ("V1", "Late", 9, "03.2021 registry.xlsx", 3),
         ("V1 ", "NORTH", 1, "05.2021 registry.xlsx", 2), ("V1", None, 1, "08.2021 registry.xlsx", 2),
         ("V1", "North", 1, "12.2021 registry.xlsx", 2), ("V1", "Lost", 1, "13.2021 registry.xlsx", 2),
         ("V1", "Lost", 1, "registry.xlsx", 2), (None, "North", 1, "03.2021 a", 2), (" ", "North", 1, "03.2021 a", 3)],
        "vehicle_id string, showroom string, site_id bigint, extract_file string, source_row bigint")
    aliases = spark.createDataFrame([], "variant string, canonical string")
    periods = showroom_periods(registry, aliases)
    d = dt.date
    assert sorted(map(tuple, periods.collect()), key=lambda r: r[3] or d.min) == [
        ("V1", "NORTH", 1, None, d(2021, 7, 31)), ("V1", None, 1, d(2021, 8, 1), d(2021, 11, 30)),
        ("V1", "NORTH", 1, d(2021, 12, 1), None)]
    regs = spark.createDataFrame(
        [("f", 1, "V 1", 2020, 1, 1), ("f", 2, "V1", 2021, 7, 31), ("f", 3, "V1", 2021, 8, 1), ("f", 4, "V1", 2022, 8, 1),
         ("f", 5, "V1", 2021, 2, 30), ("f", 6, None, 2021, 2, 3), ("f", 7, "", 2021, 2, 3), ("f", 7, "V2", 2021, 2, 3)],
        "source_file string, source_row bigint, vehicle_id string, reg_year int, reg_month int, reg_day int")
    got = registrations_with_showroom(regs, periods).orderBy("source_row", "vehicle_id").collect()
    assert [(r["showroom"], r["site_id"]) for r in got] == [
        ("NORTH", 1), ("NORTH", 1), (None, 1), ("NORTH", 1), *[(None, None)] * 4]
    assert got[4]["vehicle_id"] == "V1" and got[4]["valid_to"] is None


@pytest.mark.parametrize("seed", range(30))
def test_segments_are_the_cheapest_of_all(seed):
    rng = random.Random(seed)
    n, shortest, cut_cost = rng.randint(1, 13), rng.randint(1, 4), rng.choice([0.3, 1.0, 3.0])
    counts = np.array([rng.choice([0, 0, 3, 20]) for _ in range(n)])

    def cost(starts):
        parts = [counts[a:b] for a, b in zip(starts, [*starts[1:], n])]
        return (sum(-2 * p.sum() * math.log(p.sum() / len(p)) for p in parts if p.sum())
                + cut_cost * math.log(n) * (len(starts) - 1))

    divisions = [(0, *cuts) for k in range(n) for cuts in itertools.combinations(range(1, n), k)
                 if all(b - a >= shortest for a, b in zip((0, *cuts), (*cuts, n)))] if n >= 2 * shortest else [(0,)]
    want = min(divisions, key=lambda s: (round(cost(s), 6), len(s), s))
    assert segment_starts(counts, shortest, cut_cost) == list(want)


def test_planted_break_is_found_and_steady_series_stay_whole(spark):
    days = [dt.date(2022, 1, 1) + dt.timedelta(i) for i in range(90)]
    calendar = spark.createDataFrame([(d.day, d.month, d.year, int(d.weekday() < 6), None, 1, 1) for d in days + days[:3]],
                                     "cal_day int, cal_month int, cal_year int, working_day int, holiday string, "
                                     "month_working_days int, working_day_index int")
    rows = [("STEADY", d) for d in days for _ in range(3)] + [("MOVED", d) for i, d in enumerate(days)
                                                             for _ in range(2 if i < 50 else 12)]
    base = spark.createDataFrame(rows + [("UNDATED", None), (None, days[0])], "brand string, reg_date date")
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    got = sorted(tuple(r) for r in daily_count_breaks(base, calendar).collect())
    working = [d for d in days if d.weekday() < 6]
    first = [d for d in working if d < days[50]]
    assert got == [("MOVED", working[0], first[-1], len(first), 2 * len(first), 2.0),
                   ("MOVED", working[len(first)], working[-1], len(working) - len(first), 12 * (len(working) - len(first)), 12.0),
                   ("STEADY", working[0], working[-1], len(working), 3 * len(working), 3.0),
                   ("UNDATED", working[0], working[-1], len(working), 0, 0.0)]
    assert daily_count_breaks(base.where("brand = 'UNDATED'"), calendar).count() == 0
