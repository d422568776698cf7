"""Streaming landing and stateful counts over arriving registration sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from autolien.plans import bases, market_v1
from autolien.plans.landing import OK, landed_registrations
from autolien.session import keep_state_on_disk
from autolien.sources.sinks import partitions_unsorted
from autolien.streaming.upserts import read_upserted, upsert_batch

DAILY_COUNT_KEYS = ["reg_date", "brand", "financing_type"]
AUDIT_KEYS = ["creditor_tax_id", "fc"]
BATCH_BYTES = 1 << 30  # size of the files that one micro-batch takes
FEW_PARTITIONS = 16  # of a state that has a row for each creditor id and month
PARTITIONS = "spark.sql.shuffle.partitions"


def read_arrivals(spark: SparkSession, source_dir: str, schema: StructType, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream of registration rows from the Parquet files that arrive in
    ``source_dir`` (any layout Spark's file source reads, including folders
    partitioned by ``source_file``).

    A micro-batch takes files of up to ``batch_bytes`` together.  Each batch has a
    fixed cost, so a sheet that comes in many small files mustn't make many batches."""
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(source_dir)


def land_registrations_stream(spark: SparkSession, source_dir: str, schema: StructType, out_root: str,
                              checkpoint_root: str, batch_bytes: int = BATCH_BYTES) -> None:
    """Land every arrived file exactly once: the landed table partitioned by
    file month and the quarantine of rows whose status is not 'ok'.  Both use
    the file sink, whose commit log makes each micro-batch visible once."""
    landed = landed_registrations(read_arrivals(spark, source_dir, schema, batch_bytes))
    with partitions_unsorted(spark):
        queries = [
            landed.writeStream.format("parquet").partitionBy("file_month")
            .option("checkpointLocation", f"{checkpoint_root}/landed")
            .trigger(availableNow=True).start(f"{out_root}/landed"),
            landed.where(F.col("row_status") != OK).writeStream.format("parquet").partitionBy("file_month")
            .option("checkpointLocation", f"{checkpoint_root}/quarantine")
            .trigger(availableNow=True).start(f"{out_root}/quarantine"),
        ]
        for q in queries:
            q.awaitTermination()


def daily_financing_counts_stream(spark: SparkSession, source_dir: str, schema: StructType, names: DataFrame,
                                  out_path: str, checkpoint_root: str, batch_bytes: int = BATCH_BYTES) -> None:
    """Daily counts by brand and financing type of the dashboard base, kept
    in the streaming state store.  No watermark: a late row updates its day
    whenever it arrives.  Every micro-batch upserts the changed counts."""
    rows = bases.financed_registrations_v2(read_arrivals(spark, source_dir, schema, batch_bytes), names)
    counts = (rows.where(F.col("reg_date").isNotNull())
              .groupBy(*DAILY_COUNT_KEYS).agg(F.count(F.lit(1)).alias("vehicles")))
    q = (counts.writeStream.outputMode("update")
         .foreachBatch(lambda df, batch_id: upsert_batch(df, batch_id, out_path, DAILY_COUNT_KEYS, spark))
         .option("checkpointLocation", checkpoint_root).trigger(availableNow=True).start())
    q.awaitTermination()


def read_daily_financing_counts(spark: SparkSession, out_path: str) -> DataFrame:
    return read_upserted(spark, out_path, DAILY_COUNT_KEYS).drop("batch_id")


def _alert_new_ids(spark: SparkSession, batch: DataFrame, batch_id: int, out_path: str) -> None:
    """Update the audit, then write the ids that it didn't hold before this batch."""
    upsert_batch(batch, batch_id, f"{out_path}/counts", AUDIT_KEYS, spark)
    ids = (read_upserted(spark, f"{out_path}/counts", AUDIT_KEYS).where(F.col("batch_id") == batch_id)
           .select("creditor_tax_id", F.lit(True).alias("new")))
    earlier = read_upserted(spark, f"{out_path}/counts", AUDIT_KEYS, before=batch_id)
    if earlier is not None:
        ids = ids.unionByName(earlier.select("creditor_tax_id", F.lit(False).alias("new")))
    (ids.groupBy("creditor_tax_id").agg(F.min("new").alias("new")).where("new")
     .select("creditor_tax_id", F.lit(batch_id).alias("first_batch")).write.mode("overwrite")
     .parquet(f"{out_path}/alerts/batch_id={batch_id}"))


def unmapped_creditor_alerts_stream(spark: SparkSession, source_dir: str, schema: StructType, names: DataFrame,
                                    out_path: str, checkpoint_root: str, batch_bytes: int = BATCH_BYTES) -> None:
    """Keep the unmapped-creditor audit current and raise each unmapped
    creditor id once, in the batch that first sees it."""
    rows = bases.financed_registrations_v1(read_arrivals(spark, source_dir, schema, batch_bytes), names)
    counts = (rows.where(F.col("creditor_name").isNull())
              .groupBy(*AUDIT_KEYS).agg(F.count(F.lit(1)).alias("n")))
    before = spark.conf.get(PARTITIONS)
    # Each partition of the state has a fixed cost in every batch.  A stream keeps the number that it began with.
    spark.conf.set(PARTITIONS, min(int(before), FEW_PARTITIONS))
    try:
        q = (counts.writeStream.outputMode("update")
             .foreachBatch(lambda df, batch_id: _alert_new_ids(spark, df, batch_id, out_path))
             .option("checkpointLocation", checkpoint_root).trigger(availableNow=True).start())
        q.awaitTermination()
    finally:
        spark.conf.set(PARTITIONS, before)


def read_unmapped_creditor_audit(spark: SparkSession, out_path: str) -> DataFrame:
    cur = read_upserted(spark, f"{out_path}/counts", AUDIT_KEYS)
    return cur.select("creditor_tax_id", F.lit(None).cast("string").alias("creditor_name"), "fc", "n")


def read_unmapped_creditor_alerts(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(f"{out_path}/alerts")


def vehicle_first_financier_stream(spark: SparkSession, source_dir: str, schema: StructType, names: DataFrame,
                                   out_path: str, checkpoint_root: str, batch_bytes: int = BATCH_BYTES) -> None:
    """Per vehicle, the first row in sheet order of everything seen so far,
    held in the state store; a row that arrives late but sorts earlier
    replaces the kept row, and the change is upserted by vehicle id."""
    rows = bases.financed_registrations_v1(read_arrivals(spark, source_dir, schema, batch_bytes), names)
    order = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(market_v1.sheet_order())])
    payload = F.struct("creditor_name", "pledge1", "family", "fc", "financier")
    first = rows.groupBy("vehicle_id").agg(F.min_by(payload, order).alias("first"))
    keep_state_on_disk(spark)
    q = (first.writeStream.outputMode("update")
         .foreachBatch(lambda df, batch_id: upsert_batch(df, batch_id, out_path, ["vehicle_id"]))
         .option("checkpointLocation", checkpoint_root).trigger(availableNow=True).start())
    q.awaitTermination()


def read_vehicle_first_financier(spark: SparkSession, out_path: str) -> DataFrame:
    cur = read_upserted(spark, out_path, ["vehicle_id"])
    return cur.select("vehicle_id", *[F.col(f"first.{c}").alias(c)
                                      for c in ("creditor_name", "pledge1", "family", "fc", "financier")])
