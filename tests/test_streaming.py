import os
import time
import uuid

from pyspark.sql import functions as F

from tidemark.plans import changes as PC
from tidemark.plans import logs as PL
from tidemark.session import work_dir
from tidemark.sources.tables import read_table
from tidemark.streaming import changes as SC
from tidemark.streaming import logs as SL
from tidemark.streaming.topics import read_batches, run_available, state_partitions


def _topic(spark, df, order_col, dest, files):
    df.repartitionByRange(files, order_col).sortWithinPartitions(order_col).write.parquet(dest)
    local = dest.removeprefix("file:")
    parts = sorted(f for f in os.listdir(local) if f.startswith("part-"))
    now = time.time() - 600
    for i, f in enumerate(parts):
        os.utime(os.path.join(local, f), (now + i, now + i))
    return spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(dest)


def test_capture_stream_equals_batch_and_resumes(spark, tables):
    root = f"{work_dir(spark)}/t-{uuid.uuid4().hex[:6]}"
    raw = read_table(spark, tables, "binlog_events")
    stream = _topic(spark, raw, "seq", f"{root}/raw", 3)
    run_available(SC.capture_changes_stream(stream, f"{root}/out", f"{root}/ckpt"))
    # A restart over the same checkpoint finds nothing new and writes nothing twice.
    run_available(SC.capture_changes_stream(stream, f"{root}/out", f"{root}/ckpt"))
    got = read_batches(spark, f"{root}/out", spark.read.parquet(f"{root}/out").drop("batch").schema)
    want = PC.capture_changes(spark, tables)
    assert got.select(*want.columns).exceptAll(want).count() == 0
    assert want.exceptAll(got.select(*want.columns)).count() == 0


def test_clean_logs_stream_repairs_by_arrival(spark, tables):
    root = f"{work_dir(spark)}/t-{uuid.uuid4().hex[:6]}"
    raw = read_table(spark, tables, "app_log")
    run_available(SL.clean_logs_stream(_topic(spark, raw, "log_offset", f"{root}/raw", 3), f"{root}/out", f"{root}/ckpt"))
    kinds = ["dirty", "start", "page", "display"]
    schemas = {k: spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/out/{k}").schema for k in kinds}
    got = SL.clean_logs_result(spark, f"{root}/out", schemas)
    want = PL.clean_logs(spark, tables)
    assert got.count() == want.count()
    assert got.drop("is_new").exceptAll(want.drop("is_new")).count() == 0
    claims = got.filter(F.col("is_new") == "1").groupBy("mid").count()
    assert claims.filter("count > 1").count() == 0


def test_clean_logs_stream_resumes_after_a_stop(spark, tables):
    """Input arrives in two parts; the second run resumes from the first run's checkpoint."""
    root = f"{work_dir(spark)}/t-{uuid.uuid4().hex[:6]}"
    raw = read_table(spark, tables, "app_log")
    cut = raw.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY log_offset)")).first()[0]
    first, second = raw.filter(F.col("log_offset") <= cut), raw.filter(F.col("log_offset") > cut)
    _topic(spark, first, "log_offset", f"{root}/raw/part=1", 2)
    topic = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(f"{root}/raw")
    run_available(SL.clean_logs_stream(topic, f"{root}/out", f"{root}/ckpt"))
    _topic(spark, second, "log_offset", f"{root}/raw/part=2", 2)
    run_available(SL.clean_logs_stream(topic, f"{root}/out", f"{root}/ckpt"))
    kinds = ["dirty", "start", "page", "display"]
    schemas = {k: spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/out/{k}").schema for k in kinds}
    got = SL.clean_logs_result(spark, f"{root}/out", schemas)
    want = PL.clean_logs(spark, tables)
    assert got.count() == want.count()
    assert got.drop("is_new").exceptAll(want.drop("is_new")).count() == 0
    assert got.filter(F.col("is_new") == "1").groupBy("mid").count().filter("count > 1").count() == 0


def test_routing_waits_for_rules(spark):
    from tidemark.streaming.changes import wait_for_rules
    root = f"{work_dir(spark)}/t-{uuid.uuid4().hex[:6]}/rules"
    try:
        wait_for_rules(spark, root, 0.0, 0.0)
        raised = False
    except RuntimeError:
        raised = True
    assert raised
    spark.range(1).write.parquet(f"{root}/batch=0")
    wait_for_rules(spark, root, 0.0, 0.0)


def test_a_task_reads_a_bounded_part_of_many_files(spark):
    root = f"{work_dir(spark)}/t-{uuid.uuid4().hex[:6]}"
    spark.range(0, 400_000, 1, 40).select("id", F.rand(1).alias("x")).write.parquet(root)
    size = sum(os.path.getsize(os.path.join(root.removeprefix("file:"), f)) for f in os.listdir(root.removeprefix("file:")))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with state_partitions(spark, 4, 400_000):
        tasks = spark.read.parquet(root).select(F.spark_partition_id()).distinct().count()
    assert tasks >= size / 400_000 > 4
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before
