"""Jobs over the result topic (``history_records``): decoding framed values,
schema-version resolution, the report consumer's sentences and log lines, and
publishing histories as framed records."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from changefold import schemas
from changefold.functions.text import DEFAULT_APPLICATION, log_json_line, log_text_line, report_message
from changefold.operators import avro, history
from changefold.operators.changelog import key_from_bytes, key_to_bytes
from changefold.plans.common import output_dir, write_table
from changefold.plans.histories import running_updates
from changefold.sources.captures import distinct_records, read_table

# Fields of any user_pageviews schema version, read by name from the writer.
HISTORY_FIELDS = [
    ("userid", StringType()),
    ("pageviews", schemas.PAGEVIEWS_MAP),
    ("name", StringType()),
    ("surname", StringType()),
]
READER_FIELDS = HISTORY_FIELDS[:2]


def _registry(spark: SparkSession, input_dir: str) -> dict[int, dict]:
    return avro.load_registry(read_table(spark, input_dir, "registry_schemas"))


def decoded_records(spark: SparkSession, input_dir: str, reader_id: int | None = None) -> DataFrame:
    """Each result record once, decoded.  Without ``reader_id`` the fields come
    from the writer's own schema; with it, records are resolved to that reader
    schema (missing fields take defaults, extra fields are dropped)."""
    registry = _registry(spark, input_dir)
    records = distinct_records(read_table(spark, input_dir, "history_records"))
    if reader_id is None:
        return avro.decode_framed(records, registry, HISTORY_FIELDS)
    return avro.decode_framed(records, registry, READER_FIELDS, reader=registry[reader_id])


def decode_topic(spark: SparkSession, input_dir: str) -> DataFrame:
    """Framed result values as typed columns, deletes kept, bad values flagged."""
    return decoded_records(spark, input_dir).select(
        "partition", "offset", "key", "schema_id", "deleted", "userid", "pageviews", "name", "surname", "error"
    )


def read_schema_versions(spark: SparkSession, input_dir: str, output: str | None = None,
                         reader_id: int = schemas.USER_PAGEVIEWS_SCHEMA_ID) -> DataFrame:
    """Result records of every writer version read into one reader schema.

    Undecodable records are written to a ``quarantine`` folder under ``output``;
    deletes give no row.  Returns ``partition, offset, key, schema_id, userid,
    pageviews``.
    """
    out = output_dir(spark, output, "read_schema_versions")
    dec = decoded_records(spark, input_dir, reader_id).persist(StorageLevel.MEMORY_AND_DISK)
    write_table(dec.where(F.col("error").isNotNull()).drop("userid", "pageviews"), f"{out}/quarantine")
    rows = dec.where(F.col("error").isNull() & ~F.col("deleted")).select(
        "partition", "offset", "key", "schema_id", "userid", "pageviews"
    )
    write_table(rows, f"{out}/records", ["partition", "offset"])
    dec.unpersist()
    return spark.read.parquet(f"{out}/records")


def history_current_table(spark: SparkSession, input_dir: str, output: str | None = None) -> DataFrame:
    """Current per-user results rebuilt from the result topic: per key the record
    with the greatest offset (then partition) wins; a winning delete removes the
    key; undecodable records are written to ``<output>/quarantine`` and ignored."""
    out = output_dir(spark, output, "history_current_table")
    dec = decoded_records(spark, input_dir, schemas.USER_PAGEVIEWS_SCHEMA_ID).persist(StorageLevel.MEMORY_AND_DISK)
    write_table(dec.where(F.col("error").isNotNull()).drop("userid", "pageviews"), f"{out}/quarantine")
    usable = dec.where(F.col("key").isNotNull() & F.col("error").isNull())
    win = usable.groupBy("key").agg(
        F.max_by(
            F.struct("partition", "offset", "deleted", "userid", "pageviews"), F.struct("offset", "partition")
        ).alias("w")
    )
    current = win.where(~F.col("w.deleted")).select("key", "w.partition", "w.offset", "w.userid", "w.pageviews")
    write_table(current, f"{out}/current", ["key"])
    dec.unpersist()
    return spark.read.parquet(f"{out}/current")


def report_rows(spark: SparkSession, input_dir: str, permissive: bool = False,
                decoded: DataFrame | None = None) -> DataFrame:
    """One report row per non-deleted result record, with its time stamp.

    An undecodable value fails the job; with ``permissive`` it is skipped.
    ``decoded`` reuses records already decoded to the reader schema.
    """
    dec = decoded if decoded is not None else decoded_records(spark, input_dir, schemas.USER_PAGEVIEWS_SCHEMA_ID)
    if permissive:
        dec = dec.where(F.col("error").isNull())
    else:
        dec = dec.where(
            F.when(
                F.col("error").isNotNull(),
                F.raise_error(F.concat(F.lit("undecodable record at partition "), F.col("partition").cast("string"),
                                       F.lit(" offset "), F.col("offset").cast("string"), F.lit(": "), F.col("error"))),
            ).otherwise(F.lit(True))
        )
    return dec.where(~F.col("deleted")).select(
        "partition", "offset", "key", "timestamp", report_message(F.col("userid"), F.col("pageviews")).alias("message")
    )


def user_pageviews_report(spark: SparkSession, input_dir: str, output: str | None = None,
                          permissive: bool = False) -> DataFrame:
    """The report consumer as a batch job: writes one text line per non-deleted
    result record (``lines``) and, in permissive mode, the undecodable records
    (``quarantine``) under ``output``.  Returns ``partition, offset, key, message``.
    """
    out = output_dir(spark, output, "user_pageviews_report")
    dec = decoded_records(spark, input_dir, schemas.USER_PAGEVIEWS_SCHEMA_ID)
    if permissive:
        dec = dec.persist(StorageLevel.MEMORY_AND_DISK)
        write_table(dec.where(F.col("error").isNotNull()).drop("userid", "pageviews"), f"{out}/quarantine")
    rows = report_rows(spark, input_dir, permissive, decoded=dec).persist(StorageLevel.MEMORY_AND_DISK)
    rows.select("message").write.mode("errorifexists").text(f"{out}/lines")
    write_table(rows.drop("timestamp"), f"{out}/rows", ["partition", "offset"])
    rows.unpersist()
    if permissive:
        dec.unpersist()
    return spark.read.parquet(f"{out}/rows").select("partition", "offset", "key", "message")


def user_pageviews_report_permissive(spark: SparkSession, input_dir: str, output: str | None = None) -> DataFrame:
    """``user_pageviews_report`` quarantining undecodable records."""
    return user_pageviews_report(spark, input_dir, output, permissive=True)


def format_log_text(spark: SparkSession, input_dir: str, output: str | None = None,
                    application: str = DEFAULT_APPLICATION) -> DataFrame:
    """Report lines in the development log format, written as text files."""
    out = output_dir(spark, output, "format_log_text")
    rows = report_rows(spark, input_dir, permissive=True).select(
        "partition", "offset", log_text_line(F.col("timestamp"), F.col("message"), application).alias("line")
    )
    write_table(rows, f"{out}/rows", ["partition", "offset"])
    back = spark.read.parquet(f"{out}/rows")
    back.select("line").write.mode("errorifexists").text(f"{out}/lines")
    return back


def format_log_json(spark: SparkSession, input_dir: str, output: str | None = None,
                    application: str = DEFAULT_APPLICATION) -> DataFrame:
    """Report lines as JSON log objects, written as text files."""
    out = output_dir(spark, output, "format_log_json")
    rows = report_rows(spark, input_dir, permissive=True).select(
        "partition", "offset", log_json_line(F.col("timestamp"), F.col("message"), application).alias("json")
    )
    write_table(rows, f"{out}/rows", ["partition", "offset"])
    back = spark.read.parquet(f"{out}/rows")
    back.select("json").write.mode("errorifexists").text(f"{out}/lines")
    return back


def encode_topic(spark: SparkSession, input_dir: str, permissive: bool = False) -> DataFrame:
    """The users changelog (keyed records once each) as framed values with
    registered schema 101; deletes stay null.  A value with a null field fails
    the job, or with ``permissive`` gets a null value and an error."""
    registry = _registry(spark, input_dir)
    sid = schemas.USERS_SCHEMA_ID
    users = distinct_records(read_table(spark, input_dir, "user_changes")).where(F.col("key").isNotNull())
    value, error = avro.encode_checked(F.col("value"), sid, registry[sid], permissive)
    return users.select("partition", "offset", "key", value.alias("value"), error.alias("error"))


def encode_topic_permissive(spark: SparkSession, input_dir: str) -> DataFrame:
    """``encode_topic`` flagging unencodable records instead of failing."""
    return encode_topic(spark, input_dir, permissive=True)


def publish_user_pageviews(spark: SparkSession, input_dir: str, output: str | None = None, **opts) -> DataFrame:
    """Every history update as a keyed record framed with registered schema 103,
    written to the ``user_pageviews`` topic folder under ``output``, whose keys
    are bytes as in the topic itself.
    Returns ``key, seq, value``, the keys as text."""
    out = output_dir(spark, output, "publish_user_pageviews")
    sid = schemas.USER_PAGEVIEWS_SCHEMA_ID
    registry = _registry(spark, input_dir)
    rows = history.running_histories(running_updates(spark, input_dir, **opts))
    topic = rows.select(
        key_to_bytes(F.col("key")).alias("key"), "seq",
        avro.encode_framed(F.struct("userid", "pageviews"), sid, registry[sid]).alias("value"),
    )
    write_table(topic, f"{out}/user_pageviews", ["key", "seq"], append=True)
    return spark.read.parquet(f"{out}/user_pageviews").withColumn("key", key_from_bytes(F.col("key")))
