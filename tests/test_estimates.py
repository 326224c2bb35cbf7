"""Estimating jobs against exact answers computed in Python from the collected test rows."""

import datetime as dt
from collections import defaultdict
from zoneinfo import ZoneInfo

from auditlens.plans import reports
from auditlens.sources.tables import Tables


def test_daily_active_users_within_five_percent(spark, data_dir):
    t = Tables(spark, data_dir)
    zone = ZoneInfo("America/New_York")
    users, rows = defaultdict(set), defaultdict(int)
    for r in t.ddl_activity.select("user_name", "statement_started_at_utc").collect() + \
            t.connection_activity.select("user_name", "activity_at_utc").collect():
        day = r[1].replace(tzinfo=dt.timezone.utc).astimezone(zone).date()
        users[day].add(r[0])
        rows[day] += 1
    got = {r["activity_date"]: r for r in reports.daily_active_users_approx(spark, data_dir).collect()}
    assert set(got) == set(rows)
    for day, r in got.items():
        assert r["exact_rows"] == rows[day]
        assert abs(r["active_users_estimate"] - len(users[day])) <= 0.05 * len(users[day])
