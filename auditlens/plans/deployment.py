"""Settings of the teaching server the jobs are configured for.

The server keeps local time in America/New_York; the term runs from 2024-01-08 to 2024-05-03
and the course database is ``coursedb``. Audits that look at one instant default to
``AUDIT_AS_OF``. Change these values (or pass the keyword arguments) for another server or term.
"""

from __future__ import annotations

import datetime as dt

LOCAL_ZONE = "America/New_York"
COURSE_DATABASE = "coursedb"
TERM_START = dt.date(2024, 1, 8)
TERM_END = dt.date(2024, 5, 3)
TODAY = TERM_END

# Instant and thresholds used by the open-session audits.
AUDIT_AS_OF = dt.datetime(2024, 3, 20, 12, 0, 0)
STRAY_SESSION_HOURS = 12.0
INACTIVE_SINCE = dt.datetime(2024, 3, 1, 0, 0, 0)

# The account whose own reports the "my" jobs produce, and the instructor acting on removals.
CALLER = "ta_autograder"
ACTING_USER = "ins_velmora"

# Pattern an instructor passes to the timeline for a group of users.
INSTRUCTOR_USER_PATTERN = "  L_I%"

# Deadline of the assignment whose tables are listed, UTC.
DEADLINE = dt.datetime(2024, 3, 2, 5, 0, 0)

# Abbreviations of the local zone in summer and winter, and their offsets from UTC in hours.
SUMMER_ZONE = ("EDT", -4)
WINTER_ZONE = ("EST", -5)
