"""Plain-SQL statements of the reports and security jobs (DuckDB dialect), for checking them.

Each statement extends the shared decided-attempts relation. Calendar parts
are taken from ``timezone('UTC', ts)`` so they do not depend on the session
time zone.
"""

from access_audit.operators.decisions_sql import AUTHENTICATED_CTE, DECIDED_CTE

_UTC = "timezone('UTC', ts)"

OUTCOME_COUNTS_BY_DAY_SQL = DECIDED_CTE + f"""
SELECT CAST({_UTC} AS DATE) AS day, outcome, count(*) AS attempts FROM decisions GROUP BY 1, 2"""

OUTCOME_COUNTS_BY_CLIENT_SQL = DECIDED_CTE + """
SELECT client_id, outcome, count(*) AS attempts FROM decisions GROUP BY 1, 2"""

TOP_FAILING_CLIENTS_SQL = DECIDED_CTE + """,
per_client AS (
  SELECT client_id, count(*) FILTER (WHERE outcome <> 'routed') AS failed, count(*) AS total
  FROM decisions GROUP BY client_id
)
SELECT CAST(row_number() OVER (ORDER BY failed DESC, client_id) AS INTEGER) AS rank, client_id, failed, total
FROM per_client WHERE failed >= 1 ORDER BY failed DESC, client_id LIMIT 20"""

TOP_FORCED_SIGNOUT_USERS_SQL = DECIDED_CTE + """,
per_user AS (SELECT user_id, count(*) AS signouts FROM decisions WHERE signed_out GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY signouts DESC, user_id) AS INTEGER) AS rank, user_id, signouts
FROM per_user ORDER BY signouts DESC, user_id LIMIT 20"""

DAILY_ACTIVE_USERS_SQL = DECIDED_CTE + f"""
SELECT CAST({_UTC} AS DATE) AS day, count(DISTINCT user_id) AS users
FROM decisions WHERE outcome = 'routed' GROUP BY 1"""

DESTINATION_COUNTS_BY_DAY_SQL = DECIDED_CTE + f"""
SELECT CAST({_UTC} AS DATE) AS day, destination, count(*) AS attempts
FROM decisions WHERE outcome = 'routed' GROUP BY 1, 2"""

SIGNOUT_RATE_BY_ROLE_SQL = DECIDED_CTE + """
SELECT profile_role AS role, count(*) AS attempts, count(*) FILTER (WHERE signed_out) AS signed_out
FROM decided WHERE outcome IN ('role_missing', 'role_unknown', 'routed') GROUP BY profile_role"""

ATTEMPTS_HOUR_WEEKDAY_SQL = DECIDED_CTE + f"""
SELECT CAST(isodow({_UTC}) AS INTEGER) AS weekday, CAST(hour({_UTC}) AS INTEGER) AS hour,
       count(*) AS attempts, count(*) FILTER (WHERE outcome <> 'routed') AS failed
FROM decisions GROUP BY 1, 2"""

FIRST_LAST_SIGN_IN_SQL = DECIDED_CTE + """
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS routed
FROM decisions WHERE outcome = 'routed' GROUP BY user_id"""



USER_CLIENT_COUNTS_SQL = AUTHENTICATED_CTE + """
SELECT user_id, count(DISTINCT client_id) AS clients, count(*) AS attempts FROM authenticated GROUP BY user_id"""

SHARED_CLIENTS_SQL = DECIDED_CTE + """
SELECT client_id, count(DISTINCT user_id) AS users, count(*) AS sessions
FROM sessions GROUP BY client_id HAVING count(DISTINCT user_id) >= 2"""

AUTH_ERROR_COUNTS_SQL = """
WITH distinct_attempts AS (SELECT DISTINCT * FROM attempts)
SELECT auth_error, count(*) AS attempts, count(DISTINCT client_id) AS clients
FROM distinct_attempts WHERE auth_error IS NOT NULL GROUP BY auth_error"""

EXCEPTION_SIGNATURES_SQL = """
WITH distinct_attempts AS (SELECT DISTINCT * FROM attempts)
SELECT split_part(exception, chr(10), 1) AS signature, count(*) AS attempts, min(ts) AS first_ts, max(ts) AS last_ts
FROM distinct_attempts WHERE exception IS NOT NULL GROUP BY 1"""

REDELIVERED_ATTEMPTS_SQL = """
SELECT attempt_id, count(*) AS copies, min(ts) AS ts FROM attempts GROUP BY attempt_id HAVING count(*) >= 2"""

CREDENTIAL_STUFFING_EMAILS_SQL = DECIDED_CTE + """
SELECT email_norm, count(DISTINCT client_id) AS clients, count(*) AS failures
FROM decided WHERE outcome = 'auth_error' GROUP BY email_norm HAVING count(DISTINCT client_id) >= 3"""

BRUTE_FORCE_CLIENTS_SQL = DECIDED_CTE + """,
errors AS (SELECT client_id, ts FROM decisions WHERE outcome = 'auth_error'),
counted AS (
  SELECT client_id, ts,
         count(*) OVER (PARTITION BY client_id ORDER BY epoch_us(ts)
                        RANGE BETWEEN CURRENT ROW AND 599999999 FOLLOWING) AS in_window
  FROM errors
)
SELECT client_id, max(in_window) AS max_in_10min, count(*) AS auth_errors,
       min(ts) FILTER (WHERE in_window >= 20) AS first_alert
FROM counted GROUP BY client_id HAVING max(in_window) >= 20"""

SESSION_OVERWRITES_SQL = DECIDED_CTE + """,
ordered AS (
  SELECT client_id, attempt_id, ts, user_id,
         lag(user_id) OVER (PARTITION BY client_id ORDER BY ts, attempt_id) AS previous_user_id
  FROM sessions
)
SELECT client_id, attempt_id, ts, previous_user_id, user_id FROM ordered
WHERE previous_user_id IS NOT NULL AND previous_user_id <> user_id"""

STALE_ROLE_SESSIONS_SQL = DECIDED_CTE + """
SELECT * FROM latest WHERE user_role NOT IN (SELECT role FROM role_routes)"""

RETRY_BURSTS_SQL = DECIDED_CTE + """,
ordered AS (
  SELECT client_id, attempt_id, ts, outcome,
         lag(ts) OVER (PARTITION BY client_id ORDER BY ts, attempt_id) AS prev_ts
  FROM decisions
),
flagged AS (
  SELECT *, CASE WHEN prev_ts IS NULL OR epoch_us(ts) - epoch_us(prev_ts) > 300000000 THEN 1 ELSE 0 END AS is_start
  FROM ordered
),
numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY client_id ORDER BY ts, attempt_id ROWS UNBOUNDED PRECEDING) AS burst
  FROM flagged
)
SELECT client_id, min(ts) AS burst_start, max(ts) AS burst_end, count(*) AS attempts,
       count(*) FILTER (WHERE outcome <> 'routed') AS failed,
       arg_max(outcome, (ts, attempt_id)) = 'routed' AS ends_routed,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1000000.0 AS seconds
FROM numbered GROUP BY client_id, burst"""

OUTCOME_COUNTS_SQL = DECIDED_CTE + """
SELECT outcome, count(*) AS attempts FROM decisions GROUP BY outcome"""

FAILURE_WINDOWS_SQL = """
WITH distinct_attempts AS (SELECT DISTINCT * FROM attempts),
w AS (
  SELECT client_id, epoch_us(ts) - (epoch_us(ts) % 600000000) AS start_us
  FROM distinct_attempts WHERE auth_error IS NOT NULL
)
SELECT client_id, make_timestamp(start_us) AS window_start, make_timestamp(start_us + 600000000) AS window_end,
       count(*) AS failures
FROM w GROUP BY client_id, start_us"""

SIGN_INS_BEFORE_CONFIRMATION_SQL = AUTHENTICATED_CTE + """
SELECT a.attempt_id, a.ts, a.user_id, u.confirmed_at
FROM authenticated a JOIN auth_users u ON a.user_id = u.id
WHERE u.confirmed_at IS NULL OR u.confirmed_at > a.ts"""

# The exact figures that the estimates from daily summaries come close to.
ROLLING_ACTIVE_USERS_SQL = DECIDED_CTE + """,
active AS (SELECT DISTINCT CAST(timezone('UTC', ts) AS DATE) AS day, user_id FROM decisions WHERE outcome = 'routed'),
calendar AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM active)
SELECT c.day,
       count(DISTINCT CASE WHEN a.day > c.day - 7 THEN a.user_id END) AS users_7d,
       count(DISTINCT a.user_id) AS users_28d
FROM calendar c LEFT JOIN active a ON a.day <= c.day AND a.day > c.day - 28 GROUP BY c.day"""
