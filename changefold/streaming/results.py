"""Streaming consumers of the result topic and the details producer stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold import schemas
from changefold.config import new_work_dir
from changefold.functions.text import prefixed_key
from changefold.operators import avro
from changefold.plans.results import HISTORY_FIELDS, READER_FIELDS, report_rows
from changefold.sources.captures import read_table
from changefold.streaming.history import DEFAULTS, _dirs
from changefold.streaming.sinks import DEFAULT_RETRY_DELAY_SECONDS, RetryingBatchWriter, TopicReader, read_written
from changefold.streaming.sources import StreamInput, StreamSettings

DECODED_SCHEMA = (
    "partition int, offset long, key string, schema_id int, deleted boolean, userid string, "
    "pageviews map<string,string>, name string, surname string, error string"
)
REPORT_SCHEMA = "partition int, offset long, key string, message string"


def _read_topic(spark: SparkSession, records: str | StreamInput, reader: TopicReader, checkpoint: str,
                settings: StreamSettings) -> None:
    """Streams result records through ``reader`` until the trigger ends it."""
    reader.begin(spark)
    stream = settings.read(spark, records, "history_records")
    settings.wait(settings.start(stream.writeStream.foreachBatch(reader), checkpoint))


def stream_decode_topic(spark: SparkSession, input_dir: str, output: str | None = None,
                        settings: StreamSettings = DEFAULTS, records: StreamInput | None = None) -> DataFrame:
    """Decodes the result topic as it arrives: writes every record's typed row
    to ``decoded`` and the undecodable ones also to ``quarantine``, once per
    micro-batch id.  Returns the decoded rows."""
    out, cp = _dirs(spark, output, "stream_decode_topic")
    registry = avro.load_registry(read_table(spark, input_dir, "registry_schemas", settings.input_format))
    columns = [c.split(" ")[0] for c in DECODED_SCHEMA.split(", ")]
    writer = RetryingBatchWriter(
        f"{out}/sink",
        {"decoded": lambda b: b, "quarantine": lambda b: b.where(F.col("error").isNotNull())},
        file_format=settings.output_format,
    )
    reader = TopicReader(writer, lambda b: avro.decode_framed(b, registry, HISTORY_FIELDS).select(*columns))
    _read_topic(spark, records or input_dir, reader, f"{cp}/decode", settings)
    return read_written(spark, f"{out}/sink", "decoded", DECODED_SCHEMA, settings.output_format)


def committed_start(spark: SparkSession, input_dir: str, group_id: str) -> dict[str, int]:
    """The offset ``group_id`` reads next in each partition of the result topic, where it has a commit."""
    commits = read_table(spark, input_dir, "committed_offsets").where(
        (F.col("group_id") == group_id) & (F.col("topic") == "history_records") & F.col("committed").isNotNull()
    )
    # One row per partition of the topic.
    return {str(r.partition): r.committed for r in commits.dropDuplicates(["partition"]).collect()}


def stream_user_pageviews_report(
    spark: SparkSession, input_dir: str, output: str | None = None, group_id: str | None = "pageviews-report-1",
    delay: float = DEFAULT_RETRY_DELAY_SECONDS, attempts: int | None = None,
    settings: StreamSettings = DEFAULTS, write=None, records: StreamInput | None = None, permissive: bool = True,
) -> DataFrame:
    """The report consumer as a stream starting where ``group_id`` stopped
    (None: at the earliest record).

    Under ``<output>/sink``, each micro-batch's sentences go to ``lines`` (text)
    and ``rows`` (with their record ids), and undecodable records to
    ``quarantine``; without ``permissive`` they fail the job.  A failed write is
    retried every ``delay`` seconds (``attempts`` None: without limit).  Batches
    are written once per id, so restarts and retries neither lose nor repeat a
    line.  Result records stream from ``records`` (default: the capture in
    ``input_dir``).  Returns ``partition, offset, key, message``.
    """
    out, cp = _dirs(spark, output, "stream_user_pageviews_report")
    registry = avro.load_registry(read_table(spark, input_dir, "registry_schemas", settings.input_format))
    reader_schema = registry[schemas.USER_PAGEVIEWS_SCHEMA_ID]

    def report(decoded: DataFrame) -> DataFrame:
        return report_rows(spark, input_dir, permissive, decoded).drop("timestamp")

    outputs = {"rows": report, "lines": lambda b: report(b).select("message")}
    if permissive:
        outputs["quarantine"] = lambda b: b.where(F.col("error").isNotNull()).drop("userid", "pageviews")
    writer = RetryingBatchWriter(f"{out}/sink", outputs, delay=delay, attempts=attempts, write=write,
                                 formats={"lines": "text"}, file_format=settings.output_format)
    reader = TopicReader(
        writer,
        lambda b: avro.decode_framed(b, registry, READER_FIELDS, reader=reader_schema),
        (lambda s: committed_start(s, input_dir, group_id)) if group_id else None,
    )
    _read_topic(spark, records or input_dir, reader, f"{cp}/report", settings)
    return read_written(spark, f"{out}/sink", "rows", REPORT_SCHEMA, settings.output_format)


def sink_with_retry(
    spark: SparkSession, input_dir: str, output: str | None = None, delay: float = DEFAULT_RETRY_DELAY_SECONDS,
    attempts: int | None = None, write=None, settings: StreamSettings = DEFAULTS,
) -> DataFrame:
    """Delivers every report line, from the earliest record, through a sink whose
    writes may fail: each batch is retried every ``delay`` seconds and written
    once per batch id."""
    out = output or new_work_dir(spark, "sink_with_retry")
    return stream_user_pageviews_report(spark, input_dir, out, None, delay, attempts, settings, write=write)


def stream_user_names(spark: SparkSession, input_dir: str, output: str | None = None,
                      settings: StreamSettings = DEFAULTS) -> DataFrame:
    """The details producer as a stream: requests (landing in ``requested_at``
    order) are looked up in the directory, read once at start, and published
    to ``user_names`` as key plus a value framed with registered schema 106;
    requests without a complete directory row go to ``quarantine``."""
    out, cp = _dirs(spark, output, "stream_user_names")
    registry = avro.load_registry(read_table(spark, input_dir, "registry_schemas", settings.input_format))
    sid = schemas.USER_DETAILS_SCHEMA_ID
    directory = read_table(spark, input_dir, "person_directory", settings.input_format).withColumn("_found", F.lit(True))
    requests = settings.read(spark, input_dir, "detail_requests").withColumn("userid", prefixed_key(F.col("n")))
    joined = requests.join(directory, on="userid", how="left")
    hit = F.col("_found").isNotNull()
    for f in ("userid", "name", "surname", "document"):
        hit = hit & F.col(f).isNotNull()
    fields = ["userid", "name", "surname", "document"]
    writer = RetryingBatchWriter(
        f"{out}/sink",
        {
            "user_names": lambda b: b.where(hit).select(
                "request_id", F.col("userid").alias("key"), *fields,
                avro.encode_framed(F.struct(*fields), sid, registry[sid]).alias("value"),
            ),
            "quarantine": lambda b: b.where(~hit).select("request_id", "requested_at", "n"),
        },
        file_format=settings.output_format,
    )
    settings.wait(settings.start(joined.writeStream.foreachBatch(writer), f"{cp}/names"))
    return read_written(
        spark, f"{out}/sink", "user_names",
        "request_id long, key string, userid string, name string, surname string, document string, value binary",
        settings.output_format,
    ).select("request_id", "key", *fields)
