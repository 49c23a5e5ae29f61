"""Small hand-built tables that reach every decision rule.

All names, ids and emails here are made up for the tests.
"""

import datetime as dt

from access_audit import schemas

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

PROFILES = [
    ("u1", "One", "p1@example.com", "sale_associate"),
    ("u2", None, "p2@example.com", "manager"),
    ("u3", "", None, "admin"),
    ("u4", "Four", None, None),
    ("u5", "Five", None, ""),
    ("u6", "Six", "", "Admin"),
    ("u7", "Seven", None, " "),
    ("u8", "Eight", None, "admin"),
    ("u8", "Eight", None, "admin"),
    ("u9", "Nine", None, "constructor"),
    (None, "No key", None, "admin"),
]

# (attempt_id, seconds after BASE, client, email, has_password, auth_error,
#  user_id, user_email, profile_error, exception)
ATTEMPTS = [
    (1, 10, "c1", "a@example.com", True, None, "u1", "a@example.com", None, None),
    (2, 20, "c2", "\t B@Example.com\n", True, None, "u2", "", None, None),
    (3, 20, "c2", "c@localhost", True, None, "u3", None, None, None),
    (4, 40, "c2", "a@example.com", True, None, "u4", None, None, None),
    (5, 50, "c4", "a@example.com", True, None, "u5", None, None, None),
    (6, 60, "c1", "a@example.com", True, None, "u6", None, None, None),
    (7, 70, "c3", "a@example.com", True, None, "u7", None, None, None),
    (8, 80, "c4", "a@example.com", True, None, "u8", None, None, None),
    (9, 5, "c3", "a@example.com", True, None, "u9", None, None, None),
    (10, 100, "c4", "a@example.com", True, None, "nobody", None, None, None),
    (11, 110, "c4", "a@example.com", True, None, "u1", None, "timeout", None),
    (12, 120, "c4", "a@example.com", True, None, None, None, None, None),
    (13, 130, "c4", "a@example.com", True, "rejected", "u1", None, None, None),
    (14, 140, "c4", "a@example.com", True, "", None, None, None, None),
    (15, 150, "c4", "a@example.com", True, None, None, None, None, "no client"),
    (16, 160, "c4", "   ", True, None, None, None, None, None),
    (17, 170, "c4", None, True, None, None, None, None, None),
    (18, 180, "c4", "a@example.com", None, None, "u1", None, None, None),
    (19, 190, "c4", "no-at-sign", False, None, None, None, None, None),
    (20, 200, "c4", "\u00a0a@example.com", True, None, None, None, None, None),
    (21, 210, "c4", "a@example.com\u2028", True, None, None, None, None, None),
]

ROUTES = [("sale_associate", "pos.html"), ("manager", "manager.html"), ("admin", "admin.html")]

# attempt_id -> (outcome, detail, destination, signed_out, session_written)
EXPECTED_DECISIONS = {
    1: ("routed", None, "pos.html", False, True),
    2: ("routed", None, "manager.html", False, True),
    3: ("routed", None, "admin.html", False, True),
    4: ("role_missing", None, None, True, False),
    5: ("role_missing", None, None, True, False),
    6: ("role_unknown", "Admin", None, True, True),
    7: ("role_unknown", " ", None, True, True),
    8: ("profile_error", "multiple profiles", None, True, False),
    9: ("role_unknown", "constructor", None, True, True),
    10: ("profile_missing", None, None, True, False),
    11: ("profile_error", "timeout", None, True, False),
    12: ("no_user", None, None, False, False),
    13: ("auth_error", "rejected", None, False, False),
    14: ("auth_error", "", None, False, False),
    15: ("unexpected_error", "no client", None, False, False),
    16: ("missing_credentials", None, None, False, False),
    17: ("missing_credentials", None, None, False, False),
    18: ("missing_credentials", None, None, False, False),
    19: ("invalid_email", None, None, False, False),
    20: ("invalid_email", None, None, False, False),
    21: ("invalid_email", None, None, False, False),
}

# attempt_id -> (client_id, user_id, user_email, user_name, user_role)
EXPECTED_SESSIONS = {
    1: ("c1", "u1", "a@example.com", "One", "sale_associate"),
    2: ("c2", "u2", "p2@example.com", "", "manager"),
    3: ("c2", "u3", "", "", "admin"),
    6: ("c1", "u6", "", "Six", "Admin"),
    7: ("c3", "u7", "", "Seven", " "),
    9: ("c3", "u9", "", "Nine", "constructor"),
}
EXPECTED_LATEST = {3, 6, 7}


def attempt_rows(rows=ATTEMPTS):
    return [(a, BASE + dt.timedelta(seconds=s), *rest) for a, s, *rest in rows]


def frames(spark, attempts=None):
    a = spark.createDataFrame(attempt_rows(attempts or ATTEMPTS), schemas.ATTEMPTS)
    p = spark.createDataFrame(PROFILES, schemas.PROFILES)
    r = spark.createDataFrame(ROUTES, schemas.ROLE_ROUTES)
    return a, p, r
