"""Plain-SQL statements of the change-feed jobs (DuckDB dialect), for checking them."""

from access_audit.operators.decisions_sql import AUTHENTICATED_CTE_BODY, DECIDED_CTE, decided_cte

CLEAN_CHANGES_CTE = """
clean_changes AS (
  SELECT DISTINCT * FROM profile_changes
  WHERE change_id IS NOT NULL AND changed_at IS NOT NULL AND id IS NOT NULL AND op IN ('insert', 'update', 'delete')
)"""

INGEST_PROFILE_CHANGES_SQL = f"WITH {CLEAN_CHANGES_CTE} SELECT * FROM clean_changes"

INGEST_ATTEMPTS_SQL = """
SELECT DISTINCT * FROM attempts WHERE attempt_id IS NOT NULL AND ts IS NOT NULL AND client_id IS NOT NULL"""


def merged_profiles_sql(at_filter: str = "TRUE") -> str:
    """The snapshot with each id's last change among those passing ``at_filter`` applied."""
    return f"""
WITH {CLEAN_CHANGES_CTE},
last_change AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM clean_changes WHERE {at_filter}
  ) WHERE rn = 1
)
SELECT id, full_name, email, role FROM profiles p
WHERE NOT EXISTS (SELECT 1 FROM last_change c WHERE c.id = p.id)
UNION ALL
SELECT id, full_name, email, role FROM last_change WHERE op IN ('insert', 'update')"""


APPLY_PROFILE_CHANGES_SQL = merged_profiles_sql()


def profiles_as_of_sql(at: str) -> str:
    return merged_profiles_sql(f"changed_at <= TIMESTAMPTZ '{at}'")


PROFILE_HISTORY_SQL = f"""
WITH {CLEAN_CHANGES_CTE},
versions AS (
  SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY changed_at, change_id) AS INTEGER) AS version,
         change_id, op, changed_at AS valid_from,
         lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at, change_id) AS valid_to,
         full_name, email, role
  FROM clean_changes
),
first_change AS (SELECT id, min(changed_at) AS first_at FROM clean_changes GROUP BY id)
SELECT p.id, 0 AS version, CAST(NULL AS BIGINT) AS change_id, 'snapshot' AS op,
       TIMESTAMPTZ '2026-03-01 00:00:00+00' AS valid_from, f.first_at AS valid_to, p.full_name, p.email, p.role
FROM profiles p LEFT JOIN first_change f ON p.id = f.id
WHERE p.id IS NOT NULL
UNION ALL
SELECT * FROM versions"""

ROLE_ESCALATIONS_SQL = f"""
WITH {CLEAN_CHANGES_CTE},
single AS (
  SELECT id, CASE WHEN count(*) = 1 THEN min(role) END AS snap_role FROM profiles WHERE id IS NOT NULL GROUP BY id
),
ordered AS (
  SELECT c.*, lag(role) OVER w AS prev_role, lag(change_id) OVER w AS prev_change
  FROM clean_changes c WINDOW w AS (PARTITION BY id ORDER BY changed_at, change_id)
),
with_old AS (
  SELECT o.change_id, o.id, o.changed_at, o.op,
         CASE WHEN o.prev_change IS NULL THEN s.snap_role ELSE o.prev_role END AS old_role,
         o.role AS new_role
  FROM ordered o LEFT JOIN single s ON o.id = s.id
),
levels AS (
  SELECT *,
         CASE new_role WHEN 'sale_associate' THEN 1 WHEN 'manager' THEN 2 WHEN 'admin' THEN 3 ELSE 0 END AS new_level,
         CASE old_role WHEN 'sale_associate' THEN 1 WHEN 'manager' THEN 2 WHEN 'admin' THEN 3 ELSE 0 END AS old_level
  FROM with_old
)
SELECT change_id, id, changed_at, old_role, new_role FROM levels
WHERE op IN ('insert', 'update') AND new_level >= 2 AND new_level > coalesce(old_level, 0)"""

DORMANT_PRIVILEGED_ACCOUNTS_SQL = f"""
WITH current_profiles AS ({APPLY_PROFILE_CHANGES_SQL}),
{AUTHENTICATED_CTE_BODY},
last_seen AS (SELECT user_id, max(ts) AS last_authenticated FROM authenticated GROUP BY user_id)
SELECT p.id, p.role, l.last_authenticated
FROM current_profiles p LEFT JOIN last_seen l ON p.id = l.user_id
WHERE p.id IS NOT NULL AND p.role IN ('manager', 'admin')
  AND (l.last_authenticated IS NULL OR l.last_authenticated < TIMESTAMPTZ '2026-05-02 00:00:00+00')"""

# As-of lookup: DuckDB's ASOF join finds each attempt's last change at or
# before its time; changes at the same instant are first reduced to the one
# with the greatest change_id.
AS_OF_MATCHES_CTE = f"""
{CLEAN_CHANGES_CTE},
instant_changes AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) AS rn FROM clean_changes
  ) WHERE rn = 1
),
snapshot_matches AS (
  SELECT id AS s_id, count(*) AS s_count,
         CASE WHEN count(*) = 1 THEN min(full_name) END AS s_full_name,
         CASE WHEN count(*) = 1 THEN min(email) END AS s_email,
         CASE WHEN count(*) = 1 THEN min(role) END AS s_role
  FROM profiles WHERE id IS NOT NULL GROUP BY id
),
as_of_rows AS (
  SELECT c.attempt_id, ch.op AS ch_op, ch.changed_at AS ch_at, ch.full_name AS ch_full_name, ch.email AS ch_email,
         ch.role AS ch_role
  FROM checked c ASOF LEFT JOIN instant_changes ch ON c.user_id = ch.id AND c.ts >= ch.changed_at
),
matches AS (
  SELECT c.attempt_id AS m_attempt,
         CASE WHEN r.ch_at IS NOT NULL THEN CASE WHEN r.ch_op IN ('insert', 'update') THEN 1 ELSE 0 END
              ELSE coalesce(s.s_count, 0) END AS match_count,
         CASE WHEN r.ch_at IS NOT NULL THEN r.ch_full_name ELSE s.s_full_name END AS profile_full_name,
         CASE WHEN r.ch_at IS NOT NULL THEN r.ch_email ELSE s.s_email END AS profile_email,
         CASE WHEN r.ch_at IS NOT NULL THEN r.ch_role ELSE s.s_role END AS profile_role
  FROM checked c JOIN as_of_rows r ON c.attempt_id = r.attempt_id
  LEFT JOIN snapshot_matches s ON c.user_id = s.s_id
)"""

AS_OF_DECIDED_CTE = decided_cte(AS_OF_MATCHES_CTE, "LEFT JOIN matches m ON c.attempt_id = m.m_attempt")

CLASSIFY_ATTEMPTS_AS_OF_SQL = AS_OF_DECIDED_CTE + "\nSELECT * FROM decisions"

OUTCOME_DIFF_SQL = f"""
WITH snap AS ({DECIDED_CTE} SELECT * FROM decisions),
timed AS ({AS_OF_DECIDED_CTE} SELECT * FROM decisions)
SELECT s.attempt_id, s.ts, s.user_id, s.outcome AS snapshot_outcome, a.outcome AS as_of_outcome,
       s.detail AS snapshot_detail, a.detail AS as_of_detail
FROM snap s JOIN timed a ON s.attempt_id = a.attempt_id
WHERE s.outcome IS DISTINCT FROM a.outcome OR s.detail IS DISTINCT FROM a.detail
   OR s.destination IS DISTINCT FROM a.destination"""

TIME_TO_FIRST_SIGN_IN_SQL = f"""
WITH timed AS ({AS_OF_DECIDED_CTE} SELECT * FROM decisions),
first_routed AS (SELECT user_id, min(ts) AS first_routed FROM timed WHERE outcome = 'routed' GROUP BY user_id)
SELECT u.id, u.created_at, f.first_routed,
       (epoch_us(f.first_routed) - epoch_us(u.created_at)) / 1000000.0 AS seconds
FROM auth_users u LEFT JOIN first_routed f ON u.id = f.user_id
WHERE u.created_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND u.created_at < TIMESTAMPTZ '2026-06-01 00:00:00+00'"""

BLOCKED_ACCOUNTS_SQL = f"""
WITH current_profiles AS ({APPLY_PROFILE_CHANGES_SQL}),
timed AS ({AS_OF_DECIDED_CTE} SELECT * FROM decisions),
found AS (SELECT id, count(*) AS n, CASE WHEN count(*) = 1 THEN min(role) END AS role FROM current_profiles GROUP BY id),
judged AS (
  SELECT u.id, u.email, f.role,
         CASE WHEN f.n > 1 THEN 'profile_error' WHEN f.n IS NULL THEN 'profile_missing'
              WHEN f.role IS NULL OR f.role = '' THEN 'role_missing'
              WHEN f.role NOT IN (SELECT role FROM role_routes) THEN 'role_unknown' END AS reason
  FROM auth_users u LEFT JOIN found f ON u.id = f.id
)
SELECT j.id, j.email, j.reason, j.role,
       (SELECT count(*) FROM timed t WHERE t.user_id = j.id AND t.signed_out) AS signouts,
       (SELECT max(ts) FROM timed t WHERE t.user_id = j.id AND t.signed_out) AS last_signout
FROM judged j WHERE j.reason IS NOT NULL"""

ACCOUNT_TIMELINE_SQL = f"""
WITH {CLEAN_CHANGES_CTE},
timed AS ({AS_OF_DECIDED_CTE} SELECT d.*, c.email_norm FROM decisions d JOIN checked c USING (attempt_id)),
letters AS (SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS upper_case, 'abcdefghijklmnopqrstuvwxyz' AS lower_case),
typed AS (SELECT t.*, translate(email_norm, upper_case, lower_case) AS typed FROM timed t, letters WHERE user_id IS NULL AND email_norm <> ''),
named AS (SELECT id, translate(email, upper_case, lower_case) AS email FROM auth_users, letters WHERE email <> '')
SELECT id, created_at AS ts, 'account' AS source, 'created' AS event, CAST(NULL AS BIGINT) AS ref_id,
       CAST(NULL AS VARCHAR) AS client_id, CAST(NULL AS VARCHAR) AS detail, false AS by_email FROM auth_users
UNION ALL SELECT id, confirmed_at, 'account', 'confirmed', NULL, NULL, NULL, false FROM auth_users WHERE confirmed_at IS NOT NULL
UNION ALL SELECT id, changed_at, 'profile', op, change_id, NULL, role, false FROM clean_changes WHERE id IN (SELECT id FROM auth_users)
UNION ALL SELECT user_id, ts, 'attempt', outcome, attempt_id, client_id, detail, false FROM timed WHERE user_id IN (SELECT id FROM auth_users)
UNION ALL SELECT n.id, t.ts, 'attempt', t.outcome, t.attempt_id, t.client_id, t.detail, true FROM typed t JOIN named n ON t.typed = n.email"""
