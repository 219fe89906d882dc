"""Account store operations over tables of accounts, registrations and edits.

Passwords are never part of these tables or results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wrenchlake.functions.text import full_match
from wrenchlake.functions.times import year_month
from wrenchlake.functions.labels import EMPLOYEE_LABEL, NEVER_LOGGED_IN, USER_LABEL
from wrenchlake.sources.tables import ACCOUNTS

ACCOUNT_COLUMNS = [f.name for f in ACCOUNTS.fields]
PROFILE_FIELDS = ["real_name", "phone", "email"]
ROLES = ["employee", "user"]
# Mainland mobile numbers, and a minimal address shape (something@host.tld).
PHONE_PATTERN = r"^1[3-9][0-9]{9}$"
EMAIL_PATTERN = r"^[^\s@]+@[^\s@]+\.[^\s@]+$"


def account_directory(accounts: DataFrame, role: str | None = None,
                      username: str | None = None) -> DataFrame:
    """Accounts without secrets, with role and login display labels,
    optionally only one role or one user."""
    if role is not None:
        accounts = accounts.where(F.col("role") == role)
    if username is not None:
        accounts = accounts.where(F.col("username") == username)
    return accounts.select(
        *ACCOUNT_COLUMNS,
        F.when(F.col("role") == "employee", F.lit(EMPLOYEE_LABEL)).otherwise(F.lit(USER_LABEL))
        .alias("role_label"),
        F.when(F.col("last_login").isNull(), F.lit(NEVER_LOGGED_IN)).alias("login_label"))


ACCOUNT_DIRECTORY_SQL = """
SELECT username, role, real_name, phone, email, created_at, last_login,
       CASE WHEN role = 'employee' THEN '员工' ELSE '用户' END AS role_label,
       CASE WHEN last_login IS NULL THEN '从未登录' END AS login_label
FROM user_accounts"""


def account_stats(accounts: DataFrame, as_of: str) -> DataFrame:
    """Totals by role and accounts whose last login falls on ``as_of``."""
    day = F.lit(as_of).cast("date")
    return (accounts.agg(F.count(F.lit(1)).alias("total_users"),
                         F.count_if(F.col("role") == "employee").alias("employee_count"),
                         F.count_if(F.to_date("last_login") == day).alias("active_today"))
            .select("total_users", "employee_count",
                    (F.col("total_users") - F.col("employee_count")).alias("user_count"),
                    "active_today"))


ACCOUNT_STATS_SQL = """
SELECT count(*) AS total_users, count(*) FILTER (WHERE role = 'employee') AS employee_count,
       count(*) - count(*) FILTER (WHERE role = 'employee') AS user_count,
       count(*) FILTER (WHERE last_login::DATE = DATE '2024-12-30') AS active_today
FROM user_accounts"""


def registration_trend(accounts: DataFrame) -> DataFrame:
    """Accounts created per month and the running total.  The running sum is a
    window over the monthly rows only (one row per month)."""
    monthly = (accounts.where(F.col("created_at").isNotNull())
               .groupBy(year_month(F.col("created_at")).alias("month"))
               .agg(F.count(F.lit(1)).alias("new_accounts")))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("cumulative_accounts", F.sum("new_accounts").over(running))


REGISTRATION_TREND_SQL = """
SELECT month, new_accounts, (sum(new_accounts) OVER (ORDER BY month))::BIGINT AS cumulative_accounts
FROM (SELECT strftime(created_at, '%Y-%m') AS month, count(*) AS new_accounts
      FROM user_accounts WHERE created_at IS NOT NULL GROUP BY 1)"""


def _blank(col):
    return col.isNull() | (col == "")


def registration_outcomes(signups: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each signup's first failing check, or 'accepted'.

    Signups are decided earliest first by (submitted_at, signup_id).  A
    username is held by an existing account or by an earlier accepted signup,
    and the first signup to be accepted for a free username is the earliest
    one passing every other check; that key is found with one aggregate per
    username, so no window has to hold all signups of a popular name.
    """
    key = F.struct("submitted_at", "signup_id")
    fields_ok = ~(_blank(F.col("username")) | _blank(F.col("role")) | _blank(F.col("real_name"))
                  | _blank(F.col("phone")) | _blank(F.col("email")))
    phone_ok = full_match(F.col("phone"), PHONE_PATTERN)
    email_ok = full_match(F.col("email"), EMAIL_PATTERN)
    role_ok = F.col("role").isin(ROLES)
    taken = accounts.select("username").distinct().withColumn("_exists", F.lit(True))
    checked = (signups.join(taken, "username", "left")
               .withColumn("_key", key)
               .withColumn("_eligible", fields_ok & phone_ok & email_ok
                           & F.col("_exists").isNull()))
    winners = (checked.where(F.col("_eligible") & role_ok)
               .groupBy("username").agg(F.min("_key").alias("_winner")))
    outcome = (F.when(~fields_ok, "missing_field")
               .when(~phone_ok, "bad_phone")
               .when(~email_ok, "bad_email")
               .when(F.col("_exists").isNotNull(), "username_taken")
               .when(F.col("_winner").isNotNull() & (F.col("_winner") < F.col("_key")),
                     "username_taken")
               .when(~role_ok, "bad_role")
               .otherwise("accepted"))
    return (checked.join(winners, "username", "left")
            .select("signup_id", "username", outcome.alias("outcome"),
                    "role", "real_name", "phone", "email", "submitted_at"))


def account_registration(signups: DataFrame, accounts: DataFrame) -> DataFrame:
    """Signup id, username and outcome of every registration."""
    return registration_outcomes(signups, accounts).select("signup_id", "username", "outcome")


ACCOUNT_REGISTRATION_SQL = r"""
WITH s AS (
  SELECT *, (username IS NULL OR username = '' OR role IS NULL OR role = '' OR real_name IS NULL
             OR real_name = '' OR phone IS NULL OR phone = '' OR email IS NULL OR email = '') AS miss,
         coalesce(regexp_full_match(phone, '1[3-9][0-9]{9}'), false) AS ph,
         coalesce(regexp_full_match(email, '[^\s@]+@[^\s@]+\.[^\s@]+'), false) AS em,
         username IN (SELECT username FROM user_accounts WHERE username IS NOT NULL) AS ex
  FROM account_signups),
w AS (SELECT username, submitted_at AS ws, signup_id AS wi FROM (
        SELECT *, row_number() OVER (PARTITION BY username ORDER BY submitted_at, signup_id) AS rn
        FROM s WHERE NOT miss AND ph AND em AND NOT ex AND role IN ('employee', 'user')) WHERE rn = 1)
SELECT s.signup_id, s.username,
  CASE WHEN miss THEN 'missing_field' WHEN NOT ph THEN 'bad_phone' WHEN NOT em THEN 'bad_email'
       WHEN ex THEN 'username_taken'
       WHEN w.username IS NOT NULL AND (w.ws < s.submitted_at OR (w.ws = s.submitted_at AND w.wi < s.signup_id))
         THEN 'username_taken'
       WHEN s.role NOT IN ('employee', 'user') THEN 'bad_role' ELSE 'accepted' END AS outcome
FROM s LEFT JOIN w ON s.username = w.username"""


def accepted_accounts(outcomes: DataFrame) -> DataFrame:
    """Accepted signups as new account rows (no password, never logged in)."""
    return (outcomes.where(F.col("outcome") == "accepted")
            .select("username", "role", "real_name", "phone", "email",
                    F.col("submitted_at").alias("created_at"),
                    F.lit(None).cast("timestamp_ntz").alias("last_login")))


def latest_profile_changes(edits: DataFrame) -> DataFrame:
    """Per username, the latest non-null value of each profile field by
    (edited_at, edit_id); fields never edited stay null."""
    def latest(field):
        keyed = F.when(F.col(field).isNotNull(), F.struct("edited_at", "edit_id", F.col(field).alias("v")))
        return F.max(keyed)["v"].alias(field)
    return edits.groupBy("username").agg(*[latest(f) for f in PROFILE_FIELDS])


def apply_profile_changes(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Accounts with changed fields replaced; other columns never change."""
    c = changes.select("username", *[F.col(f).alias(f"_new_{f}") for f in PROFILE_FIELDS])
    return (accounts.join(c, "username", "left")
            .select(*[F.coalesce(f"_new_{n}", n).alias(n) if n in PROFILE_FIELDS else F.col(n)
                      for n in ACCOUNT_COLUMNS]))


def account_profile_merge(accounts: DataFrame, edits: DataFrame) -> DataFrame:
    """Merge profile edits: per field the latest non-null change wins."""
    known = edits.join(accounts.select("username"), "username", "left_semi")
    return apply_profile_changes(accounts, latest_profile_changes(known))


def rejected_edits(edits: DataFrame, accounts: DataFrame) -> DataFrame:
    """Edits naming users absent from the account table."""
    return edits.join(accounts.select("username"), "username", "left_anti")


ACCOUNT_PROFILE_MERGE_SQL = """
WITH e AS (SELECT * FROM account_edits),
l AS (SELECT username,
        arg_max(real_name, (edited_at, edit_id)) FILTER (WHERE real_name IS NOT NULL) AS real_name,
        arg_max(phone, (edited_at, edit_id)) FILTER (WHERE phone IS NOT NULL) AS phone,
        arg_max(email, (edited_at, edit_id)) FILTER (WHERE email IS NOT NULL) AS email
      FROM e GROUP BY 1)
SELECT a.username, a.role, coalesce(l.real_name, a.real_name) AS real_name,
       coalesce(l.phone, a.phone) AS phone, coalesce(l.email, a.email) AS email,
       a.created_at, a.last_login
FROM user_accounts a LEFT JOIN l ON a.username = l.username"""


# Zone-less times are written as stored, whatever the session's time zone.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def accounts_json(accounts: DataFrame) -> DataFrame:
    """username and a JSON record of the other fields (nulls kept, times as
    yyyy-MM-ddTHH:mm:ss.ffffff)."""
    record = F.struct("role", "real_name", "phone", "email",
                      "created_at", "last_login")
    return accounts.select("username",
                           F.to_json(record, JSON_OPTIONS).alias("record"))


def account_documents(accounts: DataFrame) -> DataFrame:
    """One JSON document per account, keyed by username, as text lines."""
    record = F.struct("role", "real_name", "phone", "email",
                      "created_at", "last_login")
    return accounts.select(F.to_json(F.create_map("username", record), JSON_OPTIONS).alias("value"))
