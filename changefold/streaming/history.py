"""The history job as a Structured Streaming query.

Spark rejects a stream-stream left join in update mode and any outer join
without watermarks, and a watermark would drop records the job must keep.  So
both topics are unioned into one keyed stream, and each micro-batch is folded as a
batch job (see ``fold``) that keeps what it needs of each user without any time
limit.  Each micro-batch's records of a key are applied in ``seq`` order; records
at or below their topic's stored ``seq`` are redelivered copies and are skipped,
even when the copy arrives in a later micro-batch.  State lives in the checkpoint,
so a restart resumes without losing or repeating updates.

Each stream must deliver its topic in ``seq`` order across micro-batches.  One
topic may run ahead of the other: records are folded in the order micro-batches
bring them, and none is dropped for that.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changefold import schemas
from changefold.config import checkpoint_root, new_work_dir
from changefold.operators import avro
from changefold.operators.changelog import key_from_bytes, key_to_bytes
from changefold.operators.tables import newest_by_key
from changefold.operators.timeline import join_log
from changefold.operators.validation import quarantine
from changefold.sources.captures import read_table
from changefold.streaming import fold
from changefold.streaming.fold import JOIN_SCHEMA
from changefold.streaming.sinks import read_written
from changefold.streaming.sources import StreamInput, StreamSettings

UPDATES_SCHEMA = "key string, seq long, userid string, pageviews map<string,string>"
QUARANTINE_SCHEMA = "topic string, partition int, offset long, seq long, reason string"
MODES = ("updates", "last", "join")
DEFAULTS = StreamSettings()


def state_root(checkpoint: str) -> str:
    """Where the history query with this checkpoint keeps its users' state."""
    return f"{checkpoint}/histories"


def start_history(
    users: DataFrame, views: DataFrame, path: str, checkpoint: str, mode: str = "updates", settings: StreamSettings = DEFAULTS,
    query_name: str | None = None, prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> StreamingQuery:
    """Starts the history job, which adds what it publishes to the files at ``path``.

    ``updates``: every update with the whole accumulated map; ``last``: only
    the last update per key and micro-batch; ``join``: the users-with-latest-view
    changelog (tombstones for deletes of live users).  ``prepare`` turns them into
    the rows to write.  Each row names its micro-batch and attempt, and
    :func:`published` reads those that count.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")

    def publish(rows: DataFrame, batch_id: int, attempt: str) -> None:
        rows = prepare(rows).withColumns({"batch": F.lit(batch_id).cast("long"), "attempt": F.lit(attempt)})
        rows.write.format(settings.output_format).options(**settings.output_options).mode("append").save(path)

    writer = join_log(users, views, whole_values=mode != "join").writeStream
    writer = writer.foreachBatch(fold.HistoryFold(state_root(checkpoint), publish, mode))
    return settings.start(writer.queryName(query_name) if query_name else writer, checkpoint)


def published(spark: SparkSession, path: str, checkpoint: str, schema: str, settings: StreamSettings = DEFAULTS,
              keep_batch: bool = False) -> DataFrame:
    """The rows that the history query with this checkpoint has published at ``path``, each once."""
    return read_written(spark, state_root(checkpoint), path, schema, settings.output_format, settings.output_options, keep_batch)


def ignored_records(users: DataFrame, views: DataFrame, mode: str = "updates") -> DataFrame:
    """The records that a history stream cannot use, each once.

    Spark remembers the ids of these few records, so copies that come in a later
    micro-batch are recognised in whatever order they arrive.
    """
    if mode == "join":  # which only needs keys
        users, views = users.where(F.col("key").isNull()), views.where(F.col("value.userid").isNull())
    return quarantine(users, views).dropDuplicates(["topic", "partition", "offset"])


def run_history_stream(
    spark: SparkSession,
    users_src: str | StreamInput,
    views_src: str | StreamInput,
    out: str,
    checkpoint: str,
    mode: str = "updates",
    settings: StreamSettings = DEFAULTS,
    query_name: str | None = None,
) -> None:
    """Runs the history stream until its trigger ends it.

    Adds to ``<out>/updates`` (see :func:`start_history`) and the ignored
    records to ``<out>/quarantine``, each query with its own checkpoint folder
    under ``checkpoint``.
    """
    users = settings.read(spark, users_src, "user_changes")
    views = settings.read(spark, views_src, "view_events")
    settings.wait(
        start_history(users, views, f"{out}/updates", f"{checkpoint}/updates", mode, settings, query_name),
        settings.append(ignored_records(users, views, mode), f"{out}/quarantine", f"{checkpoint}/quarantine"),
    )


def _dirs(spark: SparkSession, output: str | None, job: str) -> tuple[str, str]:
    out = output.rstrip("/") if output else new_work_dir(spark, job)
    return out, f"{out}/_checkpoint"


def stream_user_pageviews(spark: SparkSession, input_dir: str, output: str | None = None,
                          settings: StreamSettings = DEFAULTS) -> DataFrame:
    """The streaming history job over the captures of ``input_dir``: appends
    every update to ``<output>/updates`` and the ignored records to
    ``<output>/quarantine``; checkpoints under ``<output>/_checkpoint``.  Running
    it again with the same ``output`` resumes where it stopped."""
    out, cp = _dirs(spark, output, "stream_user_pageviews")
    run_history_stream(spark, input_dir, input_dir, out, cp, "updates", settings)
    return published(spark, f"{out}/updates", f"{cp}/updates", UPDATES_SCHEMA, settings)


def stream_coalesced_user_pageviews(spark: SparkSession, input_dir: str, output: str | None = None,
                                    settings: StreamSettings = DEFAULTS) -> DataFrame:
    """The streaming history job emitting only each key's last update per
    micro-batch, with the full accumulated map."""
    out, cp = _dirs(spark, output, "stream_coalesced_user_pageviews")
    run_history_stream(spark, input_dir, input_dir, out, cp, "last", settings)
    return published(spark, f"{out}/updates", f"{cp}/updates", UPDATES_SCHEMA, settings)


def stream_table_left_join_updates(spark: SparkSession, input_dir: str, output: str | None = None,
                                   settings: StreamSettings = DEFAULTS) -> DataFrame:
    """The users-with-latest-view join kept current over both streams, emitting
    each change (tombstones for deletes of live users)."""
    out, cp = _dirs(spark, output, "stream_table_left_join_updates")
    run_history_stream(spark, input_dir, input_dir, out, cp, "join", settings)
    return published(spark, f"{out}/updates", f"{cp}/updates", JOIN_SCHEMA, settings)


def stream_publish_user_pageviews(spark: SparkSession, input_dir: str, output: str | None = None,
                                  settings: StreamSettings = DEFAULTS) -> DataFrame:
    """The deployed history job end to end: both topics streamed, every update
    published to ``<output>/user_pageviews`` as key bytes, seq and a value framed with
    registered schema 103."""
    out, cp = _dirs(spark, output, "stream_publish_user_pageviews")
    registry = avro.load_registry(read_table(spark, input_dir, "registry_schemas", settings.input_format))
    sid = schemas.USER_PAGEVIEWS_SCHEMA_ID
    users, views = (settings.read(spark, input_dir, name) for name in ("user_changes", "view_events"))
    value = avro.encode_framed(F.struct("userid", "pageviews"), sid, registry[sid])

    def records(rows: DataFrame) -> DataFrame:
        return rows.select(key_to_bytes(F.col("key")).alias("key"), "seq", value.alias("value"))

    settings.wait(
        start_history(users, views, f"{out}/user_pageviews", f"{cp}/topic", settings=settings, prepare=records),
        settings.append(ignored_records(users, views), f"{out}/quarantine", f"{cp}/quarantine"),
    )
    rows = published(spark, f"{out}/user_pageviews", f"{cp}/topic", "key binary, seq long, value binary", settings)
    return rows.withColumn("key", key_from_bytes(F.col("key")))


def stream_user_pageviews_table(spark: SparkSession, input_dir: str, output: str | None = None,
                                settings: StreamSettings = DEFAULTS) -> DataFrame:
    """A per-user history table kept current: each micro-batch adds the new row of
    every key that it updates, and readers take the newest row of each key."""
    out, cp = _dirs(spark, output, "stream_user_pageviews_table")
    run_history_stream(spark, input_dir, input_dir, out, cp, "last", settings)
    rows = published(spark, f"{out}/updates", f"{cp}/updates", UPDATES_SCHEMA, settings, keep_batch=True)
    return newest_by_key(rows, ["key"], "batch").select("key", "seq", "userid", "pageviews")


def read_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The history stream's accumulated map per key, read from its checkpoint
    (``<output>/_checkpoint/updates`` of ``stream_user_pageviews``) without
    touching the running query.  Keys that never had a current user have none."""
    root = state_root(checkpoint)
    return fold.histories(fold.latest_state(spark, root), fold.map_entries(spark, root)).drop("seq")


def read_state_after_stream(spark: SparkSession, input_dir: str, output: str | None = None) -> DataFrame:
    """Runs the history stream over ``input_dir`` and reads back its state."""
    out, cp = _dirs(spark, output, "read_state")
    run_history_stream(spark, input_dir, input_dir, out, cp)
    return read_state(spark, f"{cp}/updates")


def job_id(prefix: str, iteration: int) -> str:
    """``<prefix>-userpageviews-<iteration>``: names the query, its checkpoint,
    consumer group and output."""
    return f"{prefix}-userpageviews-{iteration}"


def replay_iteration(spark: SparkSession, input_dir: str, prefix: str = "changefold", iteration: int = 1,
                     root: str | None = None, settings: StreamSettings = DEFAULTS) -> DataFrame:
    """Runs iteration ``iteration`` of the streaming history job.

    Checkpoint, consumer group (query name) and output path derive from the job
    id, under ``root`` (default: the shared checkpoint root).  A new iteration
    starts from the earliest records with empty state; an existing one resumes;
    other iterations' folders are never touched.
    """
    jid = job_id(prefix, iteration)
    base = f"{(root or checkpoint_root(spark)).rstrip('/')}/changefold/iterations/{jid}"
    run_history_stream(spark, input_dir, input_dir, f"{base}/output", f"{base}/checkpoint", "updates", settings, jid)
    return published(spark, f"{base}/output/updates", f"{base}/checkpoint/updates", UPDATES_SCHEMA, settings)


def replay_new_iteration(spark: SparkSession, input_dir: str) -> DataFrame:
    """A fresh iteration under a new prefix: reprocesses all input from the start."""
    import uuid

    return replay_iteration(spark, input_dir, prefix=f"replay-{uuid.uuid4().hex[:12]}", iteration=1)
