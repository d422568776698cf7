"""Days on which a brand's daily registrations moved to a lasting new level."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolien.plans.analytics import working_day_calendar

MIN_DAYS = 20
CUT_COST = 3.0  # times the logarithm of the number of days

SEGMENT_DDL = "brand string, from_date date, to_date date, days int, vehicles bigint, daily_mean double"


def segment_starts(counts: np.ndarray, min_days: int = MIN_DAYS, cut_cost: float = CUT_COST) -> list[int]:
    """Where the segments of the cheapest division of a series start.

    A segment of L days with S vehicles costs ``-2 * S * ln(S / L)``, the Poisson
    likelihood of its mean, and each cut ``cut_cost`` times the logarithm of the number
    of days.  Among equal costs the fewest cuts win, then the earliest.  A series of less
    than twice ``min_days`` is one segment."""
    n = len(counts)
    if n < 2 * min_days:
        return [0]
    total = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    # For every number of days from the start: the least cost and its starts.
    best, starts = np.full(n + 1, np.inf), [None] * (n + 1)
    best[0], starts[0] = -cut_cost * math.log(n), ()
    for end in range(min_days, n + 1):
        begin = np.arange(0, end - min_days + 1)
        vehicles, days = total[end] - total[begin], end - begin
        cost = best[begin] - 2 * vehicles * np.log(np.maximum(vehicles, 1) / days) * (vehicles > 0) + cut_cost * math.log(n)
        least = cost.min()
        equal = np.flatnonzero(cost <= least + 1e-9 * max(1.0, abs(least)))
        best[end] = least
        starts[end] = min((starts[i] + (int(i),) for i in equal), key=lambda s: (len(s), s))
    return list(starts[n])


def daily_count_breaks(base: DataFrame, working_days: DataFrame, min_days: int = MIN_DAYS,
                       cut_cost: float = CUT_COST) -> DataFrame:
    """Segments of steady daily registrations for each brand of the dashboard base, over
    the working days between its first and last date; other days are left out.

    Spark counts the rows per brand and day first, so the group that a task divides has
    one row a day at most."""
    # Each brand's counts are needed twice, for the period and for the segments.
    counts = (base.where(F.col("brand").isNotNull() | F.col("reg_date").isNotNull())
              .groupBy("brand", "reg_date").agg(F.count(F.lit(1)).alias("vehicles")).checkpoint())
    period = [F.lit(day).cast("date") for day in counts.agg(F.min("reg_date"), F.max("reg_date")).first()]
    # The calendar has one row a day, so its days fit the driver.
    days = [r[0] for r in working_day_calendar(working_days)
            .where((F.col("working_day") == 1) & F.col("cal_date").between(*period))
            .select("cal_date").distinct().orderBy("cal_date").collect()]

    if not days:
        return counts.sparkSession.createDataFrame([], SEGMENT_DDL)

    def divide(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        series = rows.set_index("reg_date")["vehicles"].reindex(days, fill_value=0).to_numpy()
        starts = segment_starts(series, min_days, cut_cost)
        ends = [*starts[1:], len(days)]
        sums = [int(series[a:b].sum()) for a, b in zip(starts, ends)]
        return pd.DataFrame({"brand": key[0], "from_date": [days[a] for a in starts],
                             "to_date": [days[b - 1] for b in ends],
                             "days": [b - a for a, b in zip(starts, ends)], "vehicles": sums,
                             "daily_mean": [s / (b - a) for s, a, b in zip(sums, starts, ends)]})

    return counts.where(F.col("brand").isNotNull()).groupBy("brand").applyInPandas(divide, SEGMENT_DDL)
