"""Declared schemas of every table the library reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

S, B, I, L, TS = T.StringType(), T.BooleanType(), T.IntegerType(), T.LongType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ROLE_BASE = _struct(("role_name", S), ("full_name", S), ("is_team", B), ("schema_name", S), ("extra_info", S))
ROLE_GRANTS = _struct(("member_name", S), ("role_name", S))
SERVER_ROLES = _struct(
    ("role_name", S), ("is_superuser", B), ("can_create_role", B), ("can_create_db", B), ("can_login", B)
)
CATALOG_SCHEMAS = _struct(("schema_name", S), ("owner_name", S))
CATALOG_OBJECTS = _struct(
    ("schema_name", S), ("object_name", S), ("kind_code", S), ("owner_name", S), ("signature", S), ("parent_name", S)
)
CATALOG_COLUMNS = _struct(
    ("schema_name", S), ("table_name", S), ("column_name", S), ("ordinal", I), ("data_type", S), ("max_length", I)
)
DDL_ACTIVITY = _struct(
    ("user_name", S), ("statement_started_at_utc", TS), ("ddl_operation", S), ("ddl_object", S), ("session_id", S)
)
CONNECTION_ACTIVITY = _struct(
    ("user_name", S), ("activity_at_utc", TS), ("activity_type", S), ("session_id", S), ("application_name", S)
)
DDL_COMMAND_EVENTS = _struct(
    ("user_name", S), ("session_started_at_utc", TS), ("pid", I), ("statement_id", L),
    ("statement_started_at_utc", TS), ("trigger_event", S), ("command_tag", S), ("object_identity", S),
)
ROLE_REQUESTS = _struct(
    ("seq", L), ("role_name", S), ("full_name", S), ("is_team", B), ("group_name", S), ("schema_name", S),
    ("extra_info", S), ("ok_if_role_exists", B), ("ok_if_schema_exists", B),
)
OFFBOARD_REQUESTS = _struct(
    ("role_name", S), ("group_name", S), ("drop_from_server", B), ("ok_if_remains_member", B),
    ("disposition", S), ("new_owner", S),
)

# The 23 columns of one line of the server's CSV log, in file order.
SERVER_LOG_LINE = _struct(
    ("log_time", S), ("user_name", S), ("database_name", S), ("process_id", I), ("connection_from", S),
    ("session_id", S), ("session_line_num", L), ("command_tag", S), ("session_start_time", S),
    ("virtual_transaction_id", S), ("transaction_id", L), ("error_severity", S), ("sql_state_code", S),
    ("message", S), ("detail", S), ("hint", S), ("internal_query", S), ("internal_query_pos", I),
    ("context", S), ("query", S), ("query_pos", I), ("location", S), ("application_name", S),
)
# Log lines as a table: the 23 columns plus the day file each line came from.
SERVER_LOG = T.StructType(SERVER_LOG_LINE.fields + [T.StructField("log_file", S, True)])

# Old layouts of the two activity logs, before sessions were recorded.
OLD_DDL_ACTIVITY = _struct(
    ("user_name", S), ("statement_started_at_utc", TS), ("ddl_operation", S), ("ddl_object", S)
)
OLD_CONNECTION_ACTIVITY = _struct(("user_name", S), ("accepted_at_utc", TS))

TABLES = {
    "role_base": ROLE_BASE,
    "role_grants": ROLE_GRANTS,
    "server_roles": SERVER_ROLES,
    "catalog_schemas": CATALOG_SCHEMAS,
    "catalog_objects": CATALOG_OBJECTS,
    "catalog_columns": CATALOG_COLUMNS,
    "ddl_activity": DDL_ACTIVITY,
    "connection_activity": CONNECTION_ACTIVITY,
    "ddl_command_events": DDL_COMMAND_EVENTS,
    "role_requests": ROLE_REQUESTS,
    "offboard_requests": OFFBOARD_REQUESTS,
    "server_log": SERVER_LOG,
}

# Canonical roster columns, in the order of the registrar's export.
ROSTER_COLUMNS = ["last_name", "first_name", "middle_name", "student_id", "registration_status", "level", "degree",
                  "program", "major", "class_standing", "credits", "email"]
