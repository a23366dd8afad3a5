"""Continuous ingest of drop-file lines.

The stream reads the lines table as it grows (a folder source), parses and
cleans each micro-batch with the same JVM-side expressions as the batch jobs,
and lands it in a keyed record log with ``foreachBatch``:

* ``records/batch_id=<n>``: the batch's good records, at most two per
  transaction id: its latest arrival, and its first one that was on time;
* ``quarantine/batch_id=<n>``: bad lines with a reason, and records with a
  NULL or blank id.

Each batch overwrites only its own ``batch_id`` folder, and the checkpoint
records which offsets a batch covered, so replaying a batch after a failure
rewrites the same folder: no line is lost or counted twice.  The views
resolve ids across batches by arrival order (``arrived_at``, file name,
line number), never by batch order, so they do not depend on how the lines
were split into batches.  This is a log-structured upsert sink: the current
version of a key is the latest record in the log, and
:func:`compact_current` writes that snapshot for readers that want a plain
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.operators import dedup_by_key
from ledgerlake.plans.silver import clean_transactions
from ledgerlake.sources.drop_lines import LINES_SCHEMA, parse_drop_lines
from ledgerlake.sources.sinks import materialize, scratch_root

# Records that arrive more days after their date than this do not count in daily totals.
LATE_DAYS = 7
ARRIVAL = ("arrived_at", "file_name", "line_no")
CURRENT_COLUMNS = (
    "transaction_id", "account_id", "transaction_date", "transaction_type", "amount",
    "merchant_name", "transaction_channel", "arrived_at", "file_name", "line_no",
)


def line_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the ``extract_lines*.parquet`` files, or folders of part files, of ``source_dir``."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/extract_lines*.parquet")


def clean_batch(lines: DataFrame, stage_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """``(records, quarantine)`` of one batch of lines.

    Records are cleaned by the transactions rules without CONFORM and carry
    their arrival columns; quarantine rows have ``file_name, line_no, line,
    reason``.  With ``stage_path`` (a fresh folder) lines are parsed once into it.
    """
    parsed = parse_drop_lines(lines, stage_path, with_line=True)
    cleaned = clean_transactions(parsed.records, None)
    null_keys = cleaned.filter(F.col("transaction_id").isNull()).select(
        "file_name", "line_no", "line", F.lit("missing transaction_id").alias("reason")
    )
    records = cleaned.filter(F.col("transaction_id").isNotNull()).select(*CURRENT_COLUMNS)
    return records, parsed.quarantine.unionByName(null_keys)


def on_time(records: DataFrame) -> DataFrame:
    """Dated records that arrived before midnight ``LATE_DAYS + 1`` days after their date."""
    deadline = F.date_add(F.col("transaction_date"), LATE_DAYS + 1).cast("timestamp_ntz")
    return records.filter(F.col("transaction_date").isNotNull() & (F.col("arrived_at") < deadline))


def first_on_time(records: DataFrame) -> DataFrame:
    """Per transaction id, its first arrival among those on time."""
    return dedup_by_key(on_time(records), "transaction_id", [F.col(c).asc() for c in ARRIVAL])


def _batch_extremes(records: DataFrame) -> DataFrame:
    latest = dedup_by_key(records, "transaction_id", [F.col(c).desc() for c in ARRIVAL])
    return latest.unionByName(first_on_time(records)).distinct()


def write_batch(sink_dir: str):
    """The ``foreachBatch`` function landing one micro-batch idempotently."""

    def land(batch: DataFrame, batch_id: int) -> None:
        # Records are read several times below, so each line is parsed and cleaned once before.
        root = scratch_root(batch.sparkSession)
        records, quarantine = clean_batch(batch, f"{root}/parsed")
        records = materialize(records, f"{root}/records")
        _batch_extremes(records).write.mode("overwrite").parquet(f"{sink_dir}/records/batch_id={batch_id}")
        quarantine.write.mode("overwrite").parquet(f"{sink_dir}/quarantine/batch_id={batch_id}")

    return land


def start_drop_ingest(
    lines: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Start the ingest stream from a streaming lines DataFrame."""
    writer = lines.writeStream.foreachBatch(write_batch(sink_dir)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def _record_log(spark: SparkSession, sink_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sink_dir}/records").drop("batch_id")


def current_transactions(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The current version of every transaction id in the log (latest arrival)."""
    return dedup_by_key(_record_log(spark, sink_dir), "transaction_id", [F.col(c).desc() for c in ARRIVAL]).select(*CURRENT_COLUMNS)


def quarantined_lines(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Every quarantined line with its reason."""
    return spark.read.parquet(f"{sink_dir}/quarantine").drop("batch_id")


def compact_current(spark: SparkSession, sink_dir: str, target: str) -> DataFrame:
    """Write the current snapshot to a fresh ``target`` folder and return it."""
    return materialize(current_transactions(spark, sink_dir), target)


def daily_channel_totals(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Per day and channel: transactions that arrived on time.

    Each id counts once, by its first arrival that was on time; late or undated
    records are ignored.  Channels are grouped ignoring case and shown upper-cased.
    """
    return first_on_time(_record_log(spark, sink_dir)).groupBy("transaction_date", F.upper("transaction_channel").alias("channel")).agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("amount").cast("decimal(28,2)").alias("total_amount")
    )


def run_drop_ingest(spark: SparkSession, source_dir: str, work_dir: str, max_files_per_trigger: int | None = None) -> str:
    """Process every line available now into ``work_dir/sink``; returns the sink."""
    sink = f"{work_dir}/sink"
    query = start_drop_ingest(line_stream(spark, source_dir, max_files_per_trigger), sink, f"{work_dir}/checkpoint")
    query.awaitTermination()
    return sink
