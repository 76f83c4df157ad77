"""Search sessions equal a plain pass over each user's sorted history."""

import datetime
import os
from collections import defaultdict

import pytest

from telesight.operators.sessions import search_sessions


def brute_force(rows, gap=datetime.timedelta(minutes=30)):
    by_user = defaultdict(list)
    for r in rows:
        if r["user_id"] is not None and r["event_time"] is not None:
            by_user[r["user_id"]].append((r["event_time"], r["keyword"]))
    out = {}
    for user, events in by_user.items():
        events.sort(key=lambda e: e[0])
        session, current = 0, []
        for i, (t, kw) in enumerate(events):
            if i == 0 or t - events[i - 1][0] > gap:
                if current:
                    out[(user, session)] = current
                session += 1
                current = []
            current.append((t, kw))
        out[(user, session)] = current
    return {
        key: (ev[0][0], ev[-1][0], len(ev), len({kw for _, kw in ev if kw is not None}),
              (ev[-1][0] - ev[0][0]).total_seconds())
        for key, ev in out.items()
    }


@pytest.mark.parametrize("bucket", [60, 7])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sessions_match_brute_force(spark, data_root, folder, bucket):
    search = spark.read.parquet(os.path.join(data_root, folder, "search_log.parquet"))
    expected = brute_force(search.collect())
    got = {(r["user_id"], r["session"]): (r["session_start"], r["session_end"], r["searches"],
                                          r["distinct_keywords"], r["duration_seconds"])
           for r in search_sessions(search, bucket_minutes=bucket).collect()}
    assert got == expected


def test_session_edges_across_buckets(spark):
    t0 = datetime.datetime(2022, 6, 1, 9, 50)
    # made-up events: a run that crosses two bucket edges, then a gap of 31 minutes
    times = [t0, t0 + datetime.timedelta(minutes=25), t0 + datetime.timedelta(minutes=50),
             t0 + datetime.timedelta(minutes=81)]
    rows = [("e%d" % i, "20220601", t, "u", "k%d" % (i % 2), "web", "wifi") for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "event_id string, source_day string, event_time timestamp_ntz, "
                                     "user_id string, keyword string, platform string, network_type string")
    got = [(r["session"], r["searches"], r["distinct_keywords"]) for r in
           search_sessions(df, bucket_minutes=15).orderBy("session").collect()]
    assert got == [(1, 3, 2), (2, 1, 1)]
