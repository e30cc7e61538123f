import datetime as dt
import random
import tempfile

import pytest

from tables import assert_same_rows, sf_dir
from trialscope.sources.specs import TABLE_SCHEMAS
from trialscope.streaming import goal_alerts
from trialscope.streaming.goal_alerts import WATCH_GOAL_ALERT_STREAM_SQL, run_goal_alerts, watch_goal_alert_stream


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_equals_the_whole_table(spark, scale):
    d = sf_dir(scale)
    assert_same_rows(watch_goal_alert_stream(spark, d), WATCH_GOAL_ALERT_STREAM_SQL, d)


def test_late_views_and_restarts_in_any_order(spark):
    # Views are made up for the test; each file arrives after a stop of the stream.
    rng, start = random.Random(2), dt.datetime(2023, 5, 1, 8)
    users = spark.createDataFrame([(u, start, start + dt.timedelta(days=7)) for u in range(6)],
                                  "user_uid long, create_time timestamp_ntz, trial_end timestamp_ntz")
    views = [(rng.randrange(7), 1, 1, False, 900.0, start + dt.timedelta(hours=rng.randrange(-50, 750)),
              rng.choice([None, 0.0, 250.5, 900.0])) for _ in range(120)]
    views += views[:9]

    def expected(rows):
        out = {}
        for user in range(6):
            total = 0.0
            mine = [(t, s or 0.0) for u, *_, t, s in rows if u == user and start <= t < start + dt.timedelta(days=30)]
            for moment in sorted({t for t, _ in mine}):
                total += sum(s for t, s in mine if t == moment)
                if total >= 3600:
                    out[user] = (moment, moment < start + dt.timedelta(days=7))
                    break
        return out

    moved = []
    for order in range(2):
        root = tempfile.mkdtemp(prefix="feed-")
        rng.shuffle(views)
        for part in range(3):
            spark.createDataFrame(views[part::3], TABLE_SCHEMAS["video_views"]).write.parquet(f"{root}/src/{part}")
            got = run_goal_alerts(spark, f"{root}/src/*", users, root).collect()
            arrived = [v for p in range(part + 1) for v in views[p::3]]
            assert {r.user_uid: (r.reached_at, r.in_trial) for r in got} == expected(arrived) and len(got) == len(expected(arrived))
            moved.append(expected(arrived))
    assert moved[1] != moved[2] and moved[2] == moved[5] and len(moved[2]) > 3


def test_users_that_share_a_state_keep_their_own_moments(spark, monkeypatch):
    # Views are made up for the test: user n watches 1,200 seconds every n hours, the third time late.
    monkeypatch.setattr(goal_alerts, "USER_GROUPS", 1)
    start, root = dt.datetime(2023, 5, 1, 8), tempfile.mkdtemp(prefix="feed-")
    users = spark.createDataFrame([(u, start, start + dt.timedelta(days=7)) for u in range(1, 81)],
                                  "user_uid long, create_time timestamp_ntz, trial_end timestamp_ntz")
    for part, times in enumerate(([1, 2, 4], [3])):
        views = [(u, 1, 1, False, 1200.0, start + dt.timedelta(hours=u * n), 1200.0) for u in range(1, 81) for n in times]
        spark.createDataFrame(views, TABLE_SCHEMAS["video_views"]).write.parquet(f"{root}/src/{part}")
        got = {r.user_uid: r.reached_at for r in run_goal_alerts(spark, f"{root}/src/*", users, root).collect()}
        assert got == {u: start + dt.timedelta(hours=u * (4 - part)) for u in range(1, 81)}
