"""Declared schemas of every table the library reads or writes.

Inputs are always read with these schemas, never inferred, so a file whose
column types drift fails loudly instead of silently changing results.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _strings(*names):
    return [StructField(n, StringType(), True) for n in names]


ATTEMPTS = StructType(
    [
        StructField("attempt_id", LongType(), True),
        StructField("ts", TimestampType(), True),
        StructField("client_id", StringType(), True),
        StructField("email", StringType(), True),
        StructField("has_password", BooleanType(), True),
        *_strings("auth_error", "user_id", "user_email", "profile_error", "exception"),
    ]
)
ATTEMPT_COLUMNS = ATTEMPTS.fieldNames()

PROFILES = StructType(_strings("id", "full_name", "email", "role"))
PROFILE_COLUMNS = PROFILES.fieldNames()

PROFILE_CHANGES = StructType(
    [
        StructField("change_id", LongType(), True),
        StructField("changed_at", TimestampType(), True),
        *_strings("op", "id", "full_name", "email", "role"),
    ]
)
CHANGE_COLUMNS = PROFILE_CHANGES.fieldNames()

AUTH_USERS = StructType(
    [
        *_strings("id", "email"),
        StructField("created_at", TimestampType(), True),
        StructField("confirmed_at", TimestampType(), True),
    ]
)

ROLE_ROUTES = StructType(_strings("role", "destination"))

MESSAGE_TEMPLATES = StructType(_strings("outcome", "template"))

DECISIONS = StructType(
    [
        StructField("attempt_id", LongType(), True),
        StructField("ts", TimestampType(), True),
        *_strings("client_id", "user_id", "outcome", "detail", "destination"),
        StructField("signed_out", BooleanType(), True),
        StructField("session_written", BooleanType(), True),
    ]
)
DECISION_COLUMNS = DECISIONS.fieldNames()

SESSIONS = StructType(
    [
        StructField("attempt_id", LongType(), True),
        StructField("ts", TimestampType(), True),
        *_strings("client_id", "user_id", "user_email", "user_name", "user_role"),
    ]
)
SESSION_COLUMNS = SESSIONS.fieldNames()

# Decisions that are kept up to date; needs_profile tells whether a profile change could alter them.
KEPT_DECISIONS = StructType([*DECISIONS.fields, StructField("needs_profile", BooleanType(), True)])

# One mergeable set summary (HyperLogLog sketch) of the users of each day.
DAILY_USERS = StructType([StructField("day", DateType(), True), StructField("users", BinaryType(), True)])

# What the streams keep current.
FAILURE_WINDOWS = StructType(
    [
        StructField("client_id", StringType(), True),
        StructField("window_start", TimestampType(), True),
        StructField("window_end", TimestampType(), True),
        StructField("failures", LongType(), True),
    ]
)
OUTCOME_TOTALS = StructType([StructField("outcome", StringType(), True), StructField("attempts", LongType(), True)])
ACTIVE_USERS = StructType([StructField("day", DateType(), True), StructField("users", LongType(), True)])
ALERTS = StructType(
    [
        StructField("client_id", StringType(), True),
        StructField("max_in_10min", LongType(), True),
        StructField("auth_errors", LongType(), True),
        StructField("first_alert", TimestampType(), True),
    ]
)
PROVIDER_ERRORS = StructType(
    [StructField("client_id", StringType(), True), StructField("attempt_id", LongType(), True), StructField("ts", TimestampType(), True)]
)
ERROR_HOURS = StructType(
    [
        StructField("client_id", StringType(), True),
        StructField("hour", IntegerType(), True),
        StructField("errors", LongType(), True),
        StructField("max_in_10min", LongType(), True),
        StructField("first_alert", TimestampType(), True),
    ]
)
# Profiles with the change that decided them; deleted ones stay as marked rows.
VERSIONED_PROFILES = StructType(
    [
        *PROFILES.fields,
        StructField("_changed_at", TimestampType(), True),
        StructField("_change_id", LongType(), True),
        StructField("_deleted", BooleanType(), True),
    ]
)

# Stored decisions are partitioned by the UTC date of the attempt so a range
# of days can be replaced without touching the rest of the table.
DECISIONS_BY_DAY = StructType([*DECISIONS.fields, StructField("day", DateType(), True)])

TABLE_SCHEMAS = {
    "attempts": ATTEMPTS,
    "profiles": PROFILES,
    "profile_changes": PROFILE_CHANGES,
    "auth_users": AUTH_USERS,
    "role_routes": ROLE_ROUTES,
    "message_templates": MESSAGE_TEMPLATES,
}
