"""Streaming jobs equal their batch forms across micro-batches, restarts,
late copies and failing writes."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from changefold.operators.validation import quarantine
from changefold.sources.captures import read_table
from changefold.streaming import history as H
from changefold.streaming.sinks import RetryingBatchWriter, read_written
from changefold.streaming.sources import StreamInput
from tests.oracle import compare, norm


def _stage(spark, base, stage, slices):
    """Writes the captures as ``slices`` files per topic, in seq order, with a
    copy of a few records repeated in the following slice."""
    users, views = read_table(spark, base, "user_changes"), read_table(spark, base, "view_events")
    hi = users.select("seq").unionByName(views.select("seq")).agg(F.max("seq")).first()[0]
    step = hi // slices + 1
    out = []
    for i in range(slices):
        lo, top = i * step, (i + 1) * step - 1
        for name, df in (("users", users), ("views", views)):
            part = df.where(F.col("seq").between(lo, top))
            if i > 0:  # redeliver the last few records of the previous slice
                part = part.unionByName(df.where(F.col("seq").between(lo - 5, lo - 1)))
            part.coalesce(1).write.parquet(f"{stage}/{name}-{i}")
        out.append((f"{stage}/users-{i}", f"{stage}/views-{i}"))
    return out


def test_join_stream_equals_batch(spark, data_root):
    from changefold.plans import tables

    base = f"{data_root}/sf0.001"
    ok, msg = compare(H.stream_table_left_join_updates(spark, base), tables.TABLE_LEFT_JOIN_UPDATES_SQL, base)
    assert ok, msg


def test_retrying_writer_writes_each_batch_once(spark, scratch):
    calls = {"n": 0}

    def flaky(df, path, file_format):
        calls["n"] += 1
        if calls["n"] <= 2:
            raise IOError("sink unavailable")  # made-up failure for the test
        df.write.format(file_format).save(path)

    writer = RetryingBatchWriter(f"{scratch}/sink", {"rows": lambda b: b}, delay=0.01, write=flaky)
    batch = spark.range(5)
    writer(batch, 0)
    writer(batch, 0)  # a replayed batch leaves its rows once
    writer(spark.range(5, 7), 1)
    assert sorted(r.id for r in read_written(spark, f"{scratch}/sink", "rows", "id long").collect()) == list(range(7))

    always = RetryingBatchWriter(f"{scratch}/sink2", {"rows": lambda b: b}, delay=0.01, attempts=3,
                                 write=lambda df, path, file_format: (_ for _ in ()).throw(IOError("down")))
    with pytest.raises(IOError):
        always(batch, 0)


def test_report_stream_restart_with_late_copies(spark, data_root, scratch):
    from changefold.plans import results, topics
    from changefold.streaming import results as SR

    base = f"{data_root}/sf0.001"
    records = read_table(spark, base, "history_records")
    land = f"{scratch}/land"
    first = records.where(F.col("offset") < 6)
    second = records.where(F.col("offset") >= 4)  # offsets 4 and 5 arrive again
    calls = {"n": 0}

    def flaky(df, path, file_format):
        calls["n"] += 1
        if calls["n"] == 1:
            raise IOError("sink unavailable")  # made-up failure for the test
        df.write.format(file_format).save(path)

    for i, part in enumerate((first, second)):
        part.coalesce(1).write.parquet(f"{land}/part={i}")
        got = SR.stream_user_pageviews_report(spark, base, f"{scratch}/out", delay=0.01, write=flaky,
                                              records=StreamInput(land))
    started = topics.scan_resume(spark, base).select("partition", "offset")
    expected = results.report_rows(spark, base, permissive=True).join(started, ["partition", "offset"]).drop("timestamp")
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in expected.collect())
    assert calls["n"] >= 3
    # One text line per record, and the undecodable records apart.
    lines = spark.read.text(f"{scratch}/out/sink/lines/*/*")
    committed = read_written(spark, f"{scratch}/out/sink", "rows", SR.REPORT_SCHEMA)
    assert sorted(r[0] for r in lines.collect()) == sorted(r.message for r in committed.collect())
    bad = results.decode_topic(spark, base).where("error is not null").join(started, ["partition", "offset"])
    quarantined = read_written(spark, f"{scratch}/out/sink", "quarantine", "partition int, offset long")
    assert sorted(r[:2] for r in quarantined.select("partition", "offset").collect()) == sorted(
        r[:2] for r in bad.select("partition", "offset").collect()
    )


def test_later_commits_of_the_group_skip_no_record(spark, data_root, scratch):
    from changefold.streaming import results as SR

    source, base = f"{data_root}/sf0.001", f"{scratch}/in"
    read_table(spark, source, "registry_schemas").write.parquet(f"{base}/registry_schemas.parquet")
    records = read_table(spark, source, "history_records")
    commits = read_table(spark, source, "committed_offsets").where("false")
    commits.write.parquet(f"{base}/committed_offsets.parquet")
    records.where("offset < 5").write.parquet(f"{base}/history_records.parquet")
    SR.stream_user_pageviews_report(spark, base, f"{scratch}/out")
    moved = spark.sql("SELECT 'pageviews-report-1', 'history_records', explode(sequence(0, 11)), 1000000L, current_timestamp()")
    moved.toDF(*commits.columns).write.mode("append").parquet(f"{base}/committed_offsets.parquet")
    records.where("offset >= 5").write.mode("append").parquet(f"{base}/history_records.parquet")
    got = SR.stream_user_pageviews_report(spark, base, f"{scratch}/out")
    everything = SR.sink_with_retry(spark, source)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in everything.collect())


def test_decode_stream_equals_batch_with_late_copies(spark, data_root, scratch):
    from changefold.plans import results
    from changefold.streaming import results as SR

    base, land = f"{data_root}/sf0.001", f"{scratch}/land"
    records = read_table(spark, base, "history_records")
    for part in (records.where("offset < 6"), records.where("offset >= 4")):  # offsets 4 and 5 arrive again
        part.write.mode("append").parquet(land)
        got = SR.stream_decode_topic(spark, base, f"{scratch}/out", records=StreamInput(land))
    expected = results.decode_topic(spark, base)
    assert Counter(tuple(norm(v) for v in r) for r in got.collect()) == Counter(tuple(norm(v) for v in r) for r in expected.collect())
