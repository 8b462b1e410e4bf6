"""The history job's rules on hand-built inputs, in batch and in streaming form."""

import pytest
from changefold.operators import history
from changefold.operators.timeline import join_timeline
from tests.cases import DEL, U, V, V_NULL, captures

CASES = {
    # Basic cases: nothing, a view alone, a user alone, views of other users.
    "R1 empty input": ([], []),
    "R2 view only": ([V(284221, "Page_15")], []),
    "R3 user only": ([U()], [None]),
    "R4 view of another user": ([U(), V(284221, "Page_15", userid="User_4")], [None]),
    "R5 user then view": ([U(), V(284221, "Page_15")], [None, {"284221": "Page_15"}]),
    "R6 two views": (
        [U(), V(284221, "Page_15"), V(284222, "Page_17")],
        [None, {"284221": "Page_15"}, {"284221": "Page_15", "284222": "Page_17"}],
    ),
    # Further rules of the fold: null versus empty maps, deletes, order, repeats.
    "E1 null becomes empty": ([U(), U()], [None, {}]),
    "E2 only the last early view survives": ([V(1, "A"), V(2, "B"), U()], [{"2": "B"}]),
    "E3 the later page wins": ([U(), V(1, "A"), V(1, "B")], [None, {"1": "A"}, {"1": "B"}]),
    "E4 the delete is not passed on": ([U(), V(1, "A"), DEL()], [None, {"1": "A"}]),
    "E5 history resumes": (
        [U(), V(1, "A"), DEL(), V(2, "B"), V(3, "C"), U()],
        [None, {"1": "A"}, {"1": "A", "3": "C"}],
    ),
    "E6 unchanged map re-emitted": ([U(), V(1, "A"), U()], [None, {"1": "A"}, {"1": "A"}]),
    "E8 arrival order not view time": ([V(9, "A"), V(5, "B"), U()], [{"5": "B"}]),
    "E9 keys render in string order": ([U(), V(9, "A"), V(10, "B")], [None, {"9": "A"}, {"10": "B", "9": "A"}]),
    "E10 delete of unknown user": ([DEL()], []),
    "E11 a null view is skipped": ([U(), V_NULL()], [None]),
}


def _updates(spark, records, chunk_rows=1 << 17, copies=()):
    users, views = captures(spark, records, copies)
    return history.fold_updates(join_timeline(users, views, chunk_rows=chunk_rows))


@pytest.mark.parametrize("name", list(CASES))
def test_running_maps(spark, name):
    records, expected = CASES[name]
    rows = history.running_histories(_updates(spark, records)).orderBy("seq").collect()
    assert [r.pageviews for r in rows] == expected
    assert all(r.key == "User_3" and r.userid == "User_3" for r in rows)


@pytest.mark.parametrize("name", list(CASES))
def test_final_map_is_last_update(spark, name):
    records, expected = CASES[name]
    rows = history.final_histories(_updates(spark, records)).collect()
    assert [r.pageviews for r in rows] == expected[-1:]


def test_first_userid_stays(spark):
    records = [U(userid="X"), U(userid="Y")]
    rows = history.running_histories(_updates(spark, records)).orderBy("seq").collect()
    assert [(r.userid, r.pageviews) for r in rows] == [("X", None), ("X", {})]


def test_redelivered_copies_count_once(spark):
    records = [U(), V(1, "A"), U(), V(2, "B")]
    plain = history.running_histories(_updates(spark, records)).orderBy("seq").collect()
    doubled = history.running_histories(_updates(spark, records, copies={0, 1, 3})).orderBy("seq").collect()
    assert doubled == plain
    final = history.final_histories(_updates(spark, [U()], copies={0})).collect()
    assert final[0].pageviews is None  # a copied first upsert is still a single update
