"""The keyed table against a plain dictionary, with replays and stops."""

import random

import pytest

from pyspark.sql import functions as F

from autolien.streaming import upserts
from autolien.streaming.upserts import read_upserted, upsert_batch

DDL = "k string, n bigint"


def rows(df):
    return sorted(((r["k"], r["n"]) for r in df.collect()), key=str)


def test_table_equals_a_dictionary_and_layers_stay_few(spark, tmp_path):
    path, want, rng = str(tmp_path / "table"), {}, random.Random(5)
    assert read_upserted(spark, path, ["k"]) is None
    for batch_id in range(12):
        keys = rng.sample([None, *"abcdefghijklmnopqrst"], 0 if batch_id == 4 else 1 + batch_id % 4)
        before = dict(want)
        batch = spark.createDataFrame([(k, 100 * batch_id + i) for i, k in enumerate(keys)], DDL)
        upsert_batch(batch, batch_id, path, ["k"])
        want.update({k: 100 * batch_id + i for i, k in enumerate(keys)})
        upsert_batch(spark.createDataFrame([("a", -1)], DDL), batch_id, path, ["k"])  # a replay changes nothing
    assert rows(read_upserted(spark, path, ["k"])) == sorted(want.items(), key=str)
    assert rows(read_upserted(spark, path, ["k"], before=11)) == sorted(before.items(), key=str)
    layers = upserts._version(spark, path)[1]
    assert len(layers) <= 5
    assert all(n >= 2 * sum(m for _, m in layers[i + 1:]) for i, (_, n) in enumerate(layers))


def test_a_stop_before_the_version_is_published_leaves_the_table(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    upsert_batch(spark.createDataFrame([("a", 1), ("b", 2)], DDL), 0, path, ["k"])
    batch = spark.createDataFrame([("b", 3), ("c", 4)], DDL)
    with monkeypatch.context() as m:
        m.setattr(upserts, "_latest", lambda *_: 1 / 0)  # stops between the batch's layer and the merged one
        with pytest.raises(ZeroDivisionError):
            upsert_batch(batch, 1, path, ["k"])
    assert rows(read_upserted(spark, path, ["k"])) == [("a", 1), ("b", 2)]
    upsert_batch(batch, 1, path, ["k"])
    assert rows(read_upserted(spark, path, ["k"])) == [("a", 1), ("b", 3), ("c", 4)]


def test_layers_of_a_stream_merge_in_few_tasks(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    for _ in range(2):
        spark.range(100).select(F.col("id").cast("string").alias("k")).coalesce(1).write.mode("append").parquet(source)
    counts = spark.readStream.schema("k string").option("maxFilesPerTrigger", 1).parquet(source).groupBy("k").count()
    (counts.writeStream.outputMode("update").foreachBatch(lambda df, batch_id: upsert_batch(df, batch_id, out, ["k"], spark))
     .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start().awaitTermination())
    found = read_upserted(spark, out, ["k"])
    assert {(r["k"], r["count"]) for r in found.collect()} == {(str(i), 2) for i in range(100)}
    assert len(found.inputFiles()) == 1
