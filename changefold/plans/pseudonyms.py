"""A copy of all tables about users in which nobody can be recognised."""

from __future__ import annotations

import hashlib
import secrets
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.operators import avro
from changefold.plans.common import output_dir, write_table
from changefold.plans.results import HISTORY_FIELDS
from changefold.sources.captures import read_table

HEX_DIGITS, LETTERS = "0123456789abcdef", "aeiouybdfgklmnrs"


class Pseudonyms:
    """Invented values for users, computed from their id and a secret without any lookup."""

    def __init__(self, secret: str):
        self._salt = hashlib.sha256(secret.encode()).hexdigest()

    def _digest(self, purpose: str, userid: Column) -> Column:
        return F.sha2(F.concat(F.lit(f"{self._salt}:{purpose}:"), userid), 256)

    def number(self, userid: Column) -> Column:
        """A whole number from 0 up; null for null."""
        return F.conv(F.substring(self._digest("id", userid), 1, 16), 16, -10).cast("long").bitwiseAND(F.lit((1 << 63) - 1))

    def userid(self, userid: Column) -> Column:
        return F.concat(F.lit("User_"), self.number(userid).cast("string"))

    def text(self, kind: str, userid: Column) -> Column:
        """A word for the user's name or surname, or eight digits and a letter for a document."""
        digest = self._digest(kind, userid)
        word = F.initcap(F.translate(F.substring(digest, 1, 8), HEX_DIGITS, LETTERS))
        if kind != "document":
            return word
        digits = F.conv(F.substring(digest, 9, 12), 16, 10).cast("long") % 100_000_000
        return F.concat(F.lpad(digits.cast("string"), 8, "0"), F.upper(F.substring(word, 1, 1)))


PERSONAL_FIELDS = ("name", "surname", "document")


def _history_values(registry: dict[int, dict], names: Pseudonyms) -> Column:
    """Framed values of decoded rows under pseudonyms, each in the schema that it had."""
    owner = F.coalesce("userid", "key", F.lit(""))
    value = F.when(F.col("deleted"), F.lit(None).cast("binary")).when(F.col("error").isNotNull(), F.lit(b""))
    for schema_id, schema in registry.items():
        fields = []
        for name in (f["name"] for f in schema["fields"]):
            field = F.col(name)
            if name == "userid":
                field = names.userid(field)
            elif name in PERSONAL_FIELDS:
                field = F.when(field.isNotNull(), names.text(name, owner))
            fields.append(field.alias(name))
        value = value.when(F.col("schema_id") == schema_id, avro.encode_framed(F.struct(*fields), schema_id, schema))
    return value


def pseudonymize_users(spark: SparkSession, input_dir: str, output: str | None = None, list_output: str | None = None,
                       secret: str | None = None) -> DataFrame:
    """Copies the tables to ``output`` with a pseudonym for each user id, and invented names and documents.

    All jobs run on the copy, and give the same results under pseudonyms.  Result
    values that cannot be decoded may hold an id anywhere, so they become empty.
    With the same ``secret`` a user keeps the pseudonym in later runs; by default
    each run draws a new one.  Query plans, and so event logs, hold a digest of
    the secret that is as good as the secret itself: keep them from the readers of the copy.

    The list of users goes to a folder of its own, ``list_output``.  Should two
    ids ever get one pseudonym, the job ends with an error before it copies anything.
    Returns that list: ``userid, pseudonym``.
    """
    out, listed = output_dir(spark, output, "pseudonymize_users"), output_dir(spark, list_output, "pseudonyms")
    names = Pseudonyms(secret if secret is not None else secrets.token_hex(32))
    registry = avro.load_registry(read_table(spark, input_dir, "registry_schemas"))
    users, views, results, people, requests = (
        read_table(spark, input_dir, name) for name in ("user_changes", "view_events", "history_records", "person_directory", "detail_requests")
    )
    fields = dict(HISTORY_FIELDS) | {f["name"]: avro.spark_type(f["type"]) for schema in registry.values() for f in schema["fields"]}
    decoded = avro.decode_framed(results, registry, list(fields.items())).persist(StorageLevel.MEMORY_AND_DISK)
    requested = F.concat(F.lit("User_"), F.col("n").cast("string"))

    found = [
        users.select(F.explode(F.array("key", "value.userid")).alias("userid")),
        views.select("value.userid"),
        decoded.select(F.explode(F.array("key", "userid")).alias("userid")),
        people.select("userid"),
        requests.select(requested.alias("userid")),
    ]
    everyone = reduce(DataFrame.unionByName, [ids.where("userid IS NOT NULL").distinct() for ids in found]).distinct()
    write_table(everyone.withColumn("pseudonym", names.userid(F.col("userid"))), listed)
    pairs = spark.read.parquet(listed)
    if not pairs.groupBy("pseudonym").count().where("count > 1").isEmpty():
        raise ValueError("two user ids have the same pseudonym; choose another secret")

    renamed = F.col("value").withField("userid", names.userid(F.col("value.userid")))
    person = F.col("userid")
    copies = {
        "user_changes": users.withColumns({"key": names.userid(F.col("key")), "value": renamed}),
        "view_events": views.withColumn("value", renamed),
        "history_records": decoded.withColumns({"key": names.userid(F.col("key")), "value": _history_values(registry, names)})
        .select(*results.columns),
        "person_directory": people.withColumns(
            {name: F.when(F.col(name).isNotNull(), names.text(name, person)) for name in PERSONAL_FIELDS} | {"userid": names.userid(person)}
        ),
        "detail_requests": requests.withColumn("n", names.number(requested)),
    }
    # Tables without anything about users, for the jobs that need them.
    copies |= {name: read_table(spark, input_dir, name) for name in ("registry_schemas", "committed_offsets")}
    for name, rows in copies.items():
        write_table(rows, f"{out}/{name}.parquet")
    decoded.unpersist()
    return pairs
