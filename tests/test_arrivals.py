"""Counts over made-up sheets that arrive in many small files."""

import os

from autolien.streaming.jobs import daily_financing_counts_stream, read_daily_financing_counts

TEXT = ("brand", "line", "family", "fuel", "department", "zone", "municipality", "market_type", "pledge1", "leasing",
        "creditor_id", "source_file", "vehicle_id")


def test_small_files_share_a_batch_and_smaller_batches_give_the_same_counts(spark, tmp_path):
    days = [1 + i % 3 for i in range(12)]
    rows = spark.createDataFrame([(i, 2022, 1, day) for i, day in enumerate(days)],
                                 "source_row long, reg_year int, reg_month int, reg_day int")
    rows = rows.selectExpr("*", *[f"'{'VP' if c == 'market_type' else 'x'}' AS {c}" for c in TEXT])
    rows.repartition(6, "source_row").write.parquet(f"{tmp_path}/sheets")
    names = spark.createDataFrame([], "map string, tax_id long, entity string")

    def run(name, **bound):
        out, checkpoint = f"{tmp_path}/{name}", f"{tmp_path}/{name}-checkpoint"
        daily_financing_counts_stream(spark, f"{tmp_path}/sheets", rows.schema, names, out, checkpoint, **bound)
        batches = [f for f in os.listdir(f"{checkpoint}/commits") if f.isdigit()]
        counts = {r["reg_date"].day: r["vehicles"] for r in read_daily_financing_counts(spark, out).collect()}
        return len(batches), counts

    assert run("whole") == (1, {1: 4, 2: 4, 3: 4})
    batches, counts = run("parts", batch_bytes=1)
    assert batches > 2 and counts == {1: 4, 2: 4, 3: 4}
