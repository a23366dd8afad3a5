"""The drop stream gives the same result however lines are split into batches."""

from __future__ import annotations

from pyspark.sql import functions as F
from ledgerlake.streaming import drops as stream


def _land(spark, lines, folder, files, tag):
    """Land each drop file as one flat Parquet file in ``folder``, in arrival order."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for i, name in enumerate(files):
        staging = f"{folder}_staging/{tag}{i:04d}"
        lines.filter(F.col("file_name") == name).coalesce(1).write.parquet(staging)
        path = jvm.org.apache.hadoop.fs.Path(staging)
        fs = path.getFileSystem(conf)
        fs.mkdirs(jvm.org.apache.hadoop.fs.Path(folder))
        for status in fs.listStatus(path):
            if status.getPath().getName().endswith(".parquet"):
                fs.rename(status.getPath(), jvm.org.apache.hadoop.fs.Path(f"{folder}/extract_lines_{tag}{i:04d}.parquet"))


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_the_first_arrival_on_time_counts(spark, scratch):
    # Made-up drops: T1 arrives late, then on time twice, then late again; T2 only late; one record has no id.
    record = lambda key, day, amount: f"{key},A1,{day},Fee,{amount},,Online"
    lines = [
        (1, "2024-03-20 00:00:00", record("T1", "2024-03-01", 1)), (2, "2024-03-20 01:00:00", record("T1", "2024-03-19", 2)),
        (3, "2024-03-20 02:00:00", record("T1", "2024-03-19", 4)), (4, "2024-03-30 00:00:00", record("T1", "2024-03-19", 8)),
        (5, "2024-03-30 00:00:00", record("T2", "2024-03-22", 16)), (6, "2024-03-30 00:00:00", record("", "2024-03-30", 32)),
    ]
    rows = [(i, f"f{i}", 2, at, line) for i, at, line in lines]
    drops = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, arrived_at string, line string")
    drops = drops.withColumn("arrived_at", F.col("arrived_at").cast("timestamp_ntz"))
    for batches in (1, 3):
        folder = f"{scratch}/{batches}"
        for b in range(batches):
            drops.filter(F.col("line_id") % batches == b).coalesce(1).write.parquet(f"{folder}/extract_lines_{b}.parquet")
        sink = stream.run_drop_ingest(spark, folder, f"{folder}/work", max_files_per_trigger=1)
        assert [(str(r[0]), *r[1:3], int(r[3])) for r in stream.daily_channel_totals(spark, sink).collect()] == [("2024-03-19", "ONLINE", 1, 2)]
        assert [(r.line, r.reason) for r in stream.quarantined_lines(spark, sink).collect()] == [(lines[5][2], "missing transaction_id")]
        assert {r.transaction_id: int(r.amount) for r in stream.current_transactions(spark, sink).collect()} == {"T1": 8, "T2": 16}
