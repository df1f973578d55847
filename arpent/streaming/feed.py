"""Stream a feed from its landing directory, or replay a stored feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.schema import to_ddl
from arpent.sources.storage import Location, ManagedFolder
from arpent.sources.tables import TABLE_SCHEMAS, read_table
from arpent.streaming.job import StreamingJob

BATCH_BYTES = 8 << 30


def read_feed(
    spark: SparkSession,
    landing_dir: str,
    name: str = "line_feed",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files recursively from `landing_dir`, using the schema of the table `name`.

    A backlog is processed in micro-batches of about `batch_bytes`, with at least one file each.
    """
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name])).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(landing_dir, recursiveFileLookup=True)


def replay(
    job: StreamingJob, data_dir: str, name: str = "line_feed", n_batches: int = 3
) -> DataFrame:
    """Backfill a new job from a stored feed, and return the job's result.

    The rows of each file are delivered in stored order, in `n_batches` batches. The job stops
    after each batch and resumes from its checkpoint, as it would under a scheduler.
    """
    feed = read_table(job.spark, data_dir, name).withColumn(
        "row", F.col("_metadata.row_index")
    )
    n_rows = (feed.agg(F.max("row")).first()[0] or 0) + 1
    batches = feed.withColumn(
        "delivery", F.floor(F.col("row") * n_batches / n_rows)
    ).drop("row")
    landing_dir = Location(job.spark, job.folder) / "inbox"
    with ManagedFolder(landing_dir, "_undelivered") as staging_dir:
        batches.write.parquet(str(staging_dir), mode="append", partitionBy="delivery")
        for index in range(n_batches):
            if (batch_dir := staging_dir / f"delivery={index}").exists():
                batch_dir.move_to(landing_dir / f"delivery-{index}")
            job.catch_up(read_feed(job.spark, str(landing_dir), name))
    return job.read()
