"""Joins used by the reports.

Dimension lookups broadcast the small side only after checking its row
count against a bound; beyond the bound the join is left to the planner
(sort-merge, or a runtime broadcast chosen by adaptive execution).
Fact-to-fact joins are plain shuffle joins; adaptive skew-join handling
splits a hot key's partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on rows of a side that may be broadcast.  The lender maps, site
# and zone sheets, alias lists and calendar hold hundreds to a few thousand
# rows; a million rows of a few narrow columns stays well inside the
# broadcast size limit.
BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` if ``df`` has at most ``max_rows`` rows, else ``df``.

    The check counts the rows with a limited scan (at most ``max_rows + 1``
    rows are read), so it stays cheap even when the side turns out large.  It
    is made for every join, since a table may have grown since the last one.
    Beyond the bound the join is planned without the hint: a sort-merge join,
    or a broadcast that adaptive execution picks from measured sizes.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def null_safe_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                        broadcast_right: bool = False) -> DataFrame:
    """Left outer join where a null key matches a null key; each matching
    right row gives one output row.  The right key column is dropped."""
    r = bounded_broadcast(right) if broadcast_right else right
    joined = left.join(r, left[left_key].eqNullSafe(r[right_key]), "left")
    if left_key == right_key:
        return joined.drop(r[right_key])
    return joined.drop(right_key)


def lookup(left: DataFrame, right: DataFrame, on: Sequence[tuple[str, str]],
           columns: Sequence[str], null_safe: bool = True,
           broadcast: bool = True) -> DataFrame:
    """Attach ``columns`` of ``right`` to ``left`` with a left join on the
    ``(left_col, right_col)`` pairs in ``on``."""
    keys = [f"__k{i}" for i in range(len(on))]
    r = right.select(*[F.col(rc).alias(k) for (_, rc), k in zip(on, keys)],
                     *[F.col(c) for c in columns])
    if broadcast:
        r = bounded_broadcast(r)
    cond = None
    for (lc, _), k in zip(on, keys):
        part = left[lc].eqNullSafe(r[k]) if null_safe else (left[lc] == r[k])
        cond = part if cond is None else cond & part
    return left.join(r, cond, "left").drop(*keys)


def attach_calendar(df: DataFrame, working_days: DataFrame, date_col: str) -> DataFrame:
    """Attach the working-day measures of every calendar row whose year,
    month and day equal the parts of ``date_col``.  A day listed twice
    repeats the row; no match leaves the measures null."""
    cal = bounded_broadcast(working_days.select(
        "cal_year", "cal_month", "cal_day", "working_day", "holiday",
        "month_working_days", "working_day_index"))
    d = F.col(date_col)
    cond = ((F.year(d) == cal["cal_year"]) & (F.month(d) == cal["cal_month"])
            & (F.dayofmonth(d) == cal["cal_day"]))
    return df.join(cal, cond, "left").drop("cal_year", "cal_month", "cal_day")


# Number of tasks the rows with a null join key are spread over.
NULL_KEY_SPREAD = 64


def sample_hot_keys(df: DataFrame, key: str, min_share: float = 0.01, fraction: float = 0.01,
                    seed: int = 17) -> list:
    """Non-null values of ``key`` holding at least ``min_share`` of a sample
    of the rows: the keys to spread in a join.  At most ``1 / min_share``
    values can qualify, so the list is small whatever the data size; the
    sample only decides the plan, every row is still joined."""
    sample = df.select(key).sample(fraction=fraction, seed=seed)
    total = sample.count()
    if total == 0:
        return []
    hot = (sample.where(F.col(key).isNotNull()).groupBy(key).count()
           .where(F.col("count") >= F.lit(min_share * total)))
    return [r[key] for r in hot.collect()]


def spread_null_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                          nulls_match: bool = True, spread: int = NULL_KEY_SPREAD,
                          hot_keys: list | None = None) -> DataFrame:
    """Left outer shuffle join on one key that does not gather the rows of a
    null key, or of a known hot key, into one task.

    Null keys hash to a single partition, and a null key can be the most
    frequent key of a fact (missing vehicle ids).  Here each left row with a
    null key (or a key in ``hot_keys``) gets a salt in ``[0, spread)`` from a
    hash of its own columns (deterministic, so a recomputed task sends rows
    to the same place), and the right side's rows with those keys are
    repeated once per salt; other keys use salt 0 and shuffle as usual.
    With ``nulls_match`` false, null keys match nothing, as in a plain
    equi-join.  The right key column is dropped.

    The right side's null-key and hot-key rows are repeated ``spread`` times,
    so use this where they are few (for example a side deduplicated on the
    key, which has at most one row per key).
    """
    lk = F.col(left_key)
    spread_left = lk.isNull()
    if hot_keys:
        spread_left = spread_left | F.coalesce(lk.isin(*hot_keys), F.lit(False))
    salt = F.when(spread_left, F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(spread))).otherwise(0)
    l = left.withColumn("__null", lk.isNull()).withColumn("__salt", salt.cast("int"))
    r = right.withColumnRenamed(right_key, "__rkey")
    rk = F.col("__rkey")
    if not nulls_match:
        r = r.where(rk.isNotNull())
    spread_right = rk.isNull()
    if hot_keys:
        spread_right = spread_right | F.coalesce(rk.isin(*hot_keys), F.lit(False))
    r = (r.withColumn("__rnull", rk.isNull())
         .withColumn("__rsalt", F.explode(F.when(spread_right, F.sequence(F.lit(0), F.lit(spread - 1)))
                                          .otherwise(F.array(F.lit(0))))))
    cond = ((l["__null"] == r["__rnull"]) & (l["__salt"] == r["__rsalt"])
            & l[left_key].eqNullSafe(r["__rkey"]))
    return l.join(r, cond, "left").drop("__null", "__salt", "__rnull", "__rsalt", "__rkey")


def join_counted(rows: DataFrame, table: DataFrame, key: str, limit: int) -> DataFrame:
    """``rows`` left-joined with ``table(key, n, ...)``, which has one row for each key
    and in ``n`` how many of ``rows`` have it; the columns after ``n`` are added.

    What keys with more than ``limit`` rows need is broadcast, so no task gathers the
    rows of one of them.  They are at most the number of rows divided by ``limit``."""
    added = [c for c in table.columns if c not in (key, "n")]
    hot = table.where(F.col("n") > limit).select(key, F.struct(*added).alias("__found"))
    marked = rows.join(F.broadcast(hot), key, "left")
    found = marked.where(F.col("__found").isNotNull()).select(*rows.columns, "__found.*")
    rest = table.where(F.col("n") <= limit).select(key, *added)
    return found.unionByName(marked.where(F.col("__found").isNull()).drop("__found").join(rest, key, "left"))
