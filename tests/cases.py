"""Small hand-built topic captures for the history job's rules.

Every row here is made up for the tests.  ``U`` is a user upsert, ``DEL`` a
user delete, ``V`` a page view; rows get consecutive ``seq`` in list order.
"""

from __future__ import annotations

import datetime as dt

from changefold import schemas

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def U(key="User_3", userid=None, registertime=1507051632208, regionid="Region_6", gender="FEMALE"):
    return ("u", key, (registertime, userid or key, regionid, gender))


def DEL(key="User_3"):
    return ("u", key, None)


def V(viewtime, pageid, userid="User_3", key=None):
    return ("v", key if key is not None else str(viewtime), (viewtime, userid, pageid))


def V_NULL(key="1"):
    return ("v", key, None)


def captures(spark, records, copies=()):
    """``(users, views)`` DataFrames; indexes in ``copies`` are delivered twice."""
    users, views = [], []
    for i, (side, key, value) in enumerate(records):
        n = 2 if i in copies else 1
        row = (i + 1, key, 0 if side == "u" else 1, i, T0 + dt.timedelta(seconds=i), value)
        (users if side == "u" else views).extend([row] * n)
    return (
        spark.createDataFrame(users, schemas.USER_CHANGES),
        spark.createDataFrame(views, schemas.VIEW_EVENTS),
    )


def model(records):
    """Per-record model of the history job: the emitted (seq, userid, map)."""
    live, userid, view, first, acc, n, out = False, None, None, None, None, 0, []
    for i, (side, key, value) in enumerate(records):
        if side == "u":
            if key is None or (value is not None and any(x is None for x in value)):
                continue
            live = value is not None
            if live:
                userid = value[1]
        else:
            if value is None or any(x is None for x in value):
                continue
            view = (str(value[0]), value[2])
        if not live:
            continue
        entry = None if view is None else {view[0]: view[1]}
        if n == 0:
            first, acc = userid, entry
        else:
            acc = {**(acc or {}), **(entry or {})}
        n += 1
        out.append((i + 1, first, None if acc is None else dict(acc)))
    return out
