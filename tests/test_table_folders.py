import os

from histolog import jobs
from histolog.streaming.jobs import read_event_stream


def test_stream_reads_a_file_or_a_folder(spark, small_dir, tmp_path):
    rows = spark.read.parquet(os.path.join(small_dir, "lis_events.parquet"))
    rows.repartition(3).write.parquet(str(tmp_path / "lis_events.parquet"))
    for k, folder in enumerate((small_dir, str(tmp_path))):
        query = read_event_stream(spark, folder).writeStream.format("memory").queryName(f"seen_{k}").option("checkpointLocation", str(tmp_path / f"c{k}")).trigger(availableNow=True).start()
        query.awaitTermination()
        assert spark.table(f"seen_{k}").count() == rows.count()


def test_row_filters_reach_the_scan(spark, small_dir):
    plan = jobs.scanning(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(eventcategory" in plan.split("PushedFilters: [")[1].split("ReadSchema")[0]
