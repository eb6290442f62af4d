"""Running counts of live servers per status while instance dumps arrive as files.

The instances table is read as a file stream with its declared schema: each new
Parquet file in the source path is a batch of instance rows. Live rows
(``deleted = 0``) are counted per resolved server status in a stateful streaming
aggregation. Progress (which files were read) and the running counts live in the
query's checkpoint, so a restarted query neither loses nor repeats a file.

Every micro-batch appends the statuses whose counts changed, tagged with the batch
id, to a Parquet folder. A replayed batch writes the same counts under the same id,
so the current counts are, per status, the row of the highest batch id. That makes
the sink idempotent without deleting anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.nova import server_status
from ..sources.schemas import TABLES


def status_counts_stream(spark: SparkSession, source: str,
                         max_files_per_trigger: int = 64) -> DataFrame:
    """Streaming DataFrame ``(status, instances)`` over the instance files in ``source``."""
    rows = (spark.readStream.schema(TABLES["nova_instances"].schema)
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))
    live = rows.filter(F.col("deleted") == 0)
    return (live.select(server_status(F.col("vm_state"), F.col("task_state")).alias("status"))
            .groupBy("status").agg(F.count(F.lit(1)).alias("instances")))


def _append_batch(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("append").parquet(sink))
    return write


def run_status_counts(spark: SparkSession, source: str, sink: str, checkpoint: str,
                      max_files_per_trigger: int = 64) -> None:
    """Consume every file now in ``source`` and stop; rerun to pick up new files."""
    query = (status_counts_stream(spark, source, max_files_per_trigger)
             .writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(_append_batch(sink))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def current_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Latest count per status from the sink folder: the row of the highest batch id."""
    updates = spark.read.schema("status string, instances bigint, batch_id bigint").parquet(sink)
    return updates.groupBy("status").agg(
        F.max_by("instances", "batch_id").alias("instances"))
