"""The join changelog keeps records with null fields; expected rows are written out by hand."""

from changefold.operators.timeline import join_timeline, join_updates
from changefold.streaming import history
from changefold.streaming.sources import StreamInput
from tests.cases import DEL, U, V, captures

RECORDS = [
    V(10, "Page_1"),
    U(gender=None),
    V(None, "Page_2", key="x"),
    ("u", None, (1, "User_9", "Region_1", "MALE")),
    V(30, None),
    V(40, "Page_4", userid=None),
    ("u", "User_3", (1, None, None, None)),
    DEL(),
    V(50, "Page_5"),
    DEL(),
    U(),
]
EXPECTED = [
    ("User_3", 2, False, "User_3", 10, "Page_1"),
    ("User_3", 3, False, "User_3", None, "Page_2"),
    ("User_3", 5, False, "User_3", 30, None),
    ("User_3", 7, False, None, 30, None),
    ("User_3", 8, True, None, None, None),
    ("User_3", 11, False, "User_3", 50, "Page_5"),
]


def test_batch_changelog(spark):
    users, views = captures(spark, RECORDS, copies=(1, 4))
    got = join_updates(join_timeline(users, views, whole_values=False)).orderBy("seq").collect()
    assert [tuple(r) for r in got] == EXPECTED


def test_streamed_changelog(spark, scratch):
    users, views = captures(spark, RECORDS, copies=(1, 4))
    users.write.parquet(f"{scratch}/in/users")
    views.write.parquet(f"{scratch}/in/views")
    history.run_history_stream(spark, StreamInput(f"{scratch}/in/users"), StreamInput(f"{scratch}/in/views"), f"{scratch}/out", f"{scratch}/cp", "join")
    got = spark.read.schema(history.JOIN_SCHEMA).parquet(f"{scratch}/out/updates").orderBy("seq").collect()
    assert [tuple(r) for r in got] == EXPECTED
    assert sorted(r.seq for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()) == [4, 6]
