"""A stream stopped midway and started again. The lines are made up for this test."""

from laborstat.streaming import ingest_extract_stream


def test_stream_stopped_midway_takes_every_line_once(spark, tmp_path):
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "checkpoint"))
    for n in range(4):
        text = "\t".join([str(n), "2019", "3", *[""] * 13, "2.5"])
        rows = spark.sql(f"SELECT 'f{n}' file_name, 1L line_no, timestamp'2020-01-0{n + 1}' received_at, '{text}' line")
        rows.coalesce(1).write.mode("append").parquet(landing)
    first = ingest_extract_stream(spark, landing, table, checkpoint, max_files_per_trigger=1)
    while not first.recentProgress and first.isActive:
        first.awaitTermination(1)
    first.stop()
    ingest_extract_stream(spark, landing, table, checkpoint, max_files_per_trigger=1).awaitTermination()
    assert sorted(int(r.id) for r in spark.read.parquet(table).collect()) == [0, 1, 2, 3]
