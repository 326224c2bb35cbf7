"""Names and defaults shared by every job."""

from __future__ import annotations

# Group roles of the teaching database, by their short group name.
STUDENT_GROUP = "grp_student"
INSTRUCTOR_GROUP = "grp_instructor"
DBMANAGER_GROUP = "grp_dbmanager"
TEAM_GROUP = "grp_team"
ADMIN_ROLE = "grp_admin"

GROUP_ROLES = {
    "student": STUDENT_GROUP,
    "instructor": INSTRUCTOR_GROUP,
    "dbmanager": DBMANAGER_GROUP,
    "team": TEAM_GROUP,
}
# The four group roles a registered role can hold; the administrative role is not one of them.
MEMBER_GROUPS = (STUDENT_GROUP, INSTRUCTOR_GROUP, DBMANAGER_GROUP, TEAM_GROUP)
USER_GROUPS = (STUDENT_GROUP, INSTRUCTOR_GROUP, DBMANAGER_GROUP)

# Session id given to activity rows migrated from the old log layout.
PLACEHOLDER_SESSION = "00000000.00000000"

# Longest role name the server accepts, and longest stored session id.
MAX_NAME_LENGTH = 63
MAX_SESSION_ID_LENGTH = 17

# Default per-student connection limit.
CONNECTION_LIMIT = 5

# Zone abbreviations the server writes into its CSV log, with their offset from UTC in hours.
LOG_ZONE_OFFSETS = {"EST": -5, "EDT": -4, "UTC": 0}

DEFAULT_ZONE = "UTC"
DEFAULT_DATABASE = "coursedb"

# Relation kind codes and their readable names, as the server's catalog reports them.
KIND_NAMES = {
    "r": "Table",
    "i": "Index",
    "S": "Sequence",
    "v": "View",
    "m": "Materialized View",
    "c": "Type",
    "t": "TOAST",
    "f": "Foreign Table",
    "function": "Function",
}
