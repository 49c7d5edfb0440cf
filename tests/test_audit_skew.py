"""One page that holds most of the writes must not end in one task."""

from __future__ import annotations

from pyspark.sql import functions as F

from pagefeed.operators import audits

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


def test_page_with_most_writes_is_split(spark, tmp_path):
    writes = spark.range(0, 40_000, 1, 8).select(
        F.col("id").alias("seq"), F.lit("en").alias("domain"),
        F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(-1).alias("page_id"),
        F.sha2(F.col("id").cast("string"), 256).alias("page_title"),
        F.timestamp_seconds(F.col("id")).alias("review_date"), F.lit(1).cast("long").alias("user_id"),
        F.lit("U").alias("user_text"), F.lit(False).alias("user_is_bot"))
    writes.write.parquet(f"{tmp_path}/writes")
    writes = spark.read.parquet(f"{tmp_path}/writes")
    (writes.groupBy("domain", "page_id").agg(F.max("seq").alias("seq"))
     .write.parquet(f"{tmp_path}/general"))
    before = {name: spark.conf.get(name, None) for name in SETTINGS}
    try:
        for name, value in SETTINGS.items():
            spark.conf.set(name, value)
        lost = audits.superseded_writes(writes, spark.read.parquet(f"{tmp_path}/general"))
        rows = lost.collect()
        plan = lost._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert len(rows) == 35_999 and {row["winner_seq"] for row in rows} == {39_999}
    assert "skew=true" in plan
