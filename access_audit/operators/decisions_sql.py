"""Plain-SQL statements of the sign-in decision, for checking the DataFrame jobs.

They are written in the DuckDB dialect over tables registered under their own
names (``attempts``, ``profiles``, ``role_routes``, ...), so an independent
engine can recompute what the Spark jobs return. ``DECIDED_CTE`` is the shared
decided-attempts relation; each query appends its own ``SELECT``.
"""

from access_audit.functions.emails import EMAIL_PATTERN, FORM_STRIP_CHARS, HANDLER_STRIP_CHARS


def _chars_sql(chars: str) -> str:
    return " || ".join(f"chr({ord(c)})" for c in chars)


# RE2 matches the whole value with regexp_full_match, so the \A \z anchors go.
_PATTERN_SQL = EMAIL_PATTERN[2:-2].replace(")*+", ")*").replace("'", "''")

EMAIL_FORMS_SQL = f"""
  SELECT *,
         trim(regexp_replace(coalesce(email, ''), '[\\r\\n]', '', 'g'), {_chars_sql(FORM_STRIP_CHARS)}) AS form_value
  FROM distinct_attempts
"""

CHECKED_ATTEMPTS_CTE = f"""
distinct_attempts AS (SELECT DISTINCT * FROM attempts),
forms AS ({EMAIL_FORMS_SQL}),
normed AS (SELECT *, trim(form_value, {_chars_sql(HANDLER_STRIP_CHARS)}) AS email_norm FROM forms),
checked AS (
  SELECT *,
         CASE WHEN form_value <> '' AND NOT regexp_full_match(form_value, '{_PATTERN_SQL}') THEN 'invalid_email'
              WHEN email_norm = '' OR NOT coalesce(has_password, false) THEN 'missing_credentials'
         END AS input_error
  FROM normed
)"""

PROFILE_MATCHES_CTE = """
matches AS (
  SELECT id AS m_id, count(*) AS match_count,
         CASE WHEN count(*) = 1 THEN min(full_name) END AS profile_full_name,
         CASE WHEN count(*) = 1 THEN min(email) END AS profile_email,
         CASE WHEN count(*) = 1 THEN min(role) END AS profile_role
  FROM profiles WHERE id IS NOT NULL GROUP BY id
)"""


def decided_cte(matches_cte: str = PROFILE_MATCHES_CTE, join_sql: str = "LEFT JOIN matches m ON c.user_id = m.m_id") -> str:
    """The ``decided`` relation: checked attempts, their lookup and their decision."""
    return f"""
WITH {CHECKED_ATTEMPTS_CTE},
{matches_cte},
looked AS (
  SELECT c.*, coalesce(m.match_count, 0) AS match_count, m.profile_full_name, m.profile_email, m.profile_role,
         r.destination AS profile_destination
  FROM checked c {join_sql}
  LEFT JOIN role_routes r ON m.profile_role = r.role
),
outcomes AS (
  SELECT *,
         CASE WHEN input_error IS NOT NULL THEN input_error
              WHEN exception IS NOT NULL THEN 'unexpected_error'
              WHEN auth_error IS NOT NULL THEN 'auth_error'
              WHEN user_id IS NULL THEN 'no_user'
              WHEN profile_error IS NOT NULL OR match_count > 1 THEN 'profile_error'
              WHEN match_count = 0 THEN 'profile_missing'
              WHEN profile_role IS NULL OR profile_role = '' THEN 'role_missing'
              WHEN profile_destination IS NULL THEN 'role_unknown'
              ELSE 'routed'
         END AS outcome
  FROM looked
),
decided AS (
  SELECT *,
         CASE outcome WHEN 'unexpected_error' THEN exception
                      WHEN 'auth_error' THEN auth_error
                      WHEN 'profile_error' THEN coalesce(profile_error, 'multiple profiles')
                      WHEN 'role_unknown' THEN profile_role
         END AS detail,
         CASE WHEN outcome = 'routed' THEN profile_destination END AS destination,
         outcome IN ('profile_error', 'profile_missing', 'role_missing', 'role_unknown') AS signed_out,
         outcome IN ('role_unknown', 'routed') AS session_written
  FROM outcomes
),
decisions AS (
  SELECT attempt_id, ts, client_id, user_id, outcome, detail, destination, signed_out, session_written
  FROM decided
),
sessions AS (
  SELECT attempt_id, ts, client_id, user_id,
         coalesce(nullif(user_email, ''), nullif(profile_email, ''), '') AS user_email,
         coalesce(profile_full_name, '') AS user_name,
         profile_role AS user_role
  FROM decided WHERE session_written
),
latest AS (
  SELECT attempt_id, ts, client_id, user_id, user_email, user_name, user_role
  FROM (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY ts DESC, attempt_id DESC) AS rn FROM sessions)
  WHERE rn = 1
)"""


DECIDED_CTE = decided_cte()

NORMALIZE_EMAILS_SQL = f"WITH {CHECKED_ATTEMPTS_CTE} SELECT attempt_id, email, form_value, email_norm FROM checked"

VALIDATE_ATTEMPTS_SQL = f"WITH {CHECKED_ATTEMPTS_CTE} SELECT attempt_id, form_value, email_norm, input_error FROM checked"

AUTHENTICATED_CTE_BODY = f"""{CHECKED_ATTEMPTS_CTE},
authenticated AS (
  SELECT attempt_id, ts, client_id, email, has_password, auth_error, user_id, user_email, profile_error, exception
  FROM checked WHERE input_error IS NULL AND exception IS NULL AND auth_error IS NULL AND user_id IS NOT NULL
)"""

AUTHENTICATED_CTE = "WITH " + AUTHENTICATED_CTE_BODY

AUTHENTICATED_ATTEMPTS_SQL = AUTHENTICATED_CTE + "\nSELECT * FROM authenticated"

LOOKUP_PROFILES_SQL = f"""WITH distinct_attempts AS (SELECT DISTINCT * FROM attempts), {PROFILE_MATCHES_CTE}
SELECT a.attempt_id, a.user_id, coalesce(m.match_count, 0) AS match_count,
       m.profile_full_name, m.profile_email, m.profile_role
FROM distinct_attempts a LEFT JOIN matches m ON a.user_id = m.m_id"""

CLASSIFY_ATTEMPTS_SQL = DECIDED_CTE + "\nSELECT * FROM decisions"

SESSION_RECORDS_SQL = DECIDED_CTE + "\nSELECT * FROM sessions"

LATEST_SESSIONS_SQL = DECIDED_CTE + "\nSELECT * FROM latest"

FORCED_SIGNOUTS_SQL = DECIDED_CTE + "\nSELECT * FROM decisions WHERE signed_out"

MISSING_PROFILES_SQL = DECIDED_CTE + """
SELECT attempt_id, ts, client_id, email, has_password, auth_error, user_id, user_email, profile_error, exception
FROM decided WHERE outcome = 'profile_missing'"""

OUTCOME_MESSAGES_SQL = DECIDED_CTE + """
SELECT d.attempt_id, d.outcome, d.detail,
       replace(coalesce(t.template, ''), '{detail}', coalesce(d.detail, '')) AS message
FROM decisions d LEFT JOIN message_templates t ON d.outcome = t.outcome"""
