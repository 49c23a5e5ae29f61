"""Plain-SQL statements of the profile jobs (DuckDB dialect), for checking them."""


PROFILES_SCAN_SQL = "SELECT id, full_name, email, role FROM profiles"

MISSING_ROLES_SQL = "SELECT id, full_name, email, role FROM profiles WHERE role IS NULL OR role = ''"

ROUTE_ROLES_SQL = """
SELECT p.id, p.full_name, p.email, p.role, r.destination
FROM profiles p LEFT JOIN role_routes r ON p.role = r.role"""

UNKNOWN_ROLES_SQL = """
SELECT id, full_name, email, role FROM profiles
WHERE role IS NOT NULL AND role <> '' AND role NOT IN (SELECT role FROM role_routes)"""

VALIDATE_PROFILES_SQL = """
WITH id_rows AS (SELECT id, count(*) AS n FROM profiles WHERE id IS NOT NULL GROUP BY id)
SELECT id, full_name, email, role, 'null_id' AS issue FROM profiles WHERE id IS NULL
UNION ALL
SELECT p.id, p.full_name, p.email, p.role, 'duplicate_id' FROM profiles p JOIN id_rows i ON p.id = i.id WHERE i.n > 1
UNION ALL
SELECT id, full_name, email, role, 'no_account' FROM profiles p
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM auth_users a WHERE a.id = p.id)
UNION ALL
SELECT id, full_name, email, role, 'missing_role' FROM profiles WHERE role IS NULL OR role = ''
UNION ALL
SELECT id, full_name, email, role, 'unknown_role' FROM profiles
WHERE role IS NOT NULL AND role <> '' AND role NOT IN (SELECT role FROM role_routes)"""

DUPLICATE_PROFILE_IDS_SQL = """
WITH versions AS (
  SELECT id, full_name, email, role, count(*) AS n FROM profiles WHERE id IS NOT NULL
  GROUP BY id, full_name, email, role
)
SELECT id, sum(n)::BIGINT AS row_count, count(*) = 1 AS identical
FROM versions GROUP BY id HAVING sum(n) >= 2"""

PROFILE_ROLE_COUNTS_SQL = """
SELECT p.role, count(*) AS row_count, min(r.destination) AS destination
FROM profiles p LEFT JOIN role_routes r ON p.role = r.role
GROUP BY p.role"""

USERS_WITHOUT_PROFILE_SQL = """
SELECT id, email, created_at, confirmed_at FROM auth_users a
WHERE NOT EXISTS (SELECT 1 FROM profiles p WHERE p.id = a.id)"""

PROFILES_WITHOUT_USER_SQL = """
SELECT id, full_name, email, role FROM profiles p
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM auth_users a WHERE a.id = p.id)"""

PROFILE_EMAIL_MISMATCH_SQL = """
SELECT p.id, p.email AS profile_email, a.email AS auth_email, lower(p.email) = lower(a.email) AS same_ignoring_case
FROM profiles p JOIN auth_users a ON p.id = a.id
WHERE p.email IS NOT NULL AND p.email <> '' AND a.email IS NOT NULL AND a.email <> '' AND p.email <> a.email"""

SHARED_PROFILE_EMAILS_SQL = """
SELECT lower(email) AS email_lower, count(DISTINCT id) AS id_count, count(*) AS row_count
FROM profiles WHERE id IS NOT NULL AND email IS NOT NULL AND email <> ''
GROUP BY lower(email) HAVING count(DISTINCT id) >= 2"""

# The point lookup for the least id, which the profile lookup job uses when none is given.
PROFILES_OF_LEAST_ID_SQL = """
SELECT id, full_name, email, role FROM profiles WHERE id = (SELECT min(id) FROM profiles)"""
