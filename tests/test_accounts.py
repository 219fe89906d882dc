"""Accounts: registration decisions, profile merge, statistics, JSON documents."""

import datetime as dt
import json

from wrenchlake.operators import accounts as A
from wrenchlake.sources.documents import read_account_lines
from wrenchlake.sources.tables import ACCOUNTS, EDITS, SIGNUPS

T = dt.datetime

# Names, phones and addresses below are made up for the tests.
BASE = [("taken", "user", "张三", "13800000000", "a@b.cn", T(2024, 1, 1, 9, 0, 0, 123456), None),
        ("u2", "employee", "李四", "13900000000", "c@d.cn", T(2024, 2, 1), T(2024, 12, 30, 23, 59)),
        ("u3", "admin", "王五", None, None, T(2024, 2, 15), T(2024, 12, 29))]


def accounts(spark):
    return spark.createDataFrame(BASE, ACCOUNTS)


def test_registration_outcomes(spark):
    ok = ("13912345678", "x@y.cn")
    signups = spark.createDataFrame([
        (1, "taken", "user", "甲", *ok, T(2024, 1, 1)),              # existing account
        (2, "new", "admin", "乙", *ok, T(2024, 1, 2)),               # bad role, holds nothing
        (3, "new", "user", "丙", *ok, T(2024, 1, 3)),                # first good one: accepted
        (4, "new", "user", "丁", *ok, T(2024, 1, 3)),                # same time, larger id: taken
        (5, "new", "User", "戊", *ok, T(2024, 1, 4)),                # taken comes before bad role
        (6, "other", "user", "己", "12912345678", "x@y.cn", T(2024, 1, 5)),
        (7, "other", "user", "庚", "1391234567", "x@y.cn", T(2024, 1, 5)),
        (8, "other", "user", "辛", "13912345678", "x@y", T(2024, 1, 5)),
        (9, "other", "user", "", *ok, T(2024, 1, 5)),
        (10, None, "user", "壬", *ok, T(2024, 1, 5)),
        (11, "third", "employee", "癸", "13912345678\n", "x@y.cn", T(2024, 1, 6)),
    ], SIGNUPS)
    got = {r.signup_id: r.outcome for r in A.account_registration(signups, accounts(spark)).collect()}
    assert got == {1: "username_taken", 2: "bad_role", 3: "accepted", 4: "username_taken",
                   5: "username_taken", 6: "bad_phone", 7: "bad_phone", 8: "bad_email",
                   9: "missing_field", 10: "missing_field", 11: "bad_phone"}


def test_profile_merge_latest_non_null_wins(spark):
    edits = spark.createDataFrame([
        (1, "taken", "新名", None, None, T(2024, 3, 1)),
        (2, "taken", "旧名", "13700000000", None, T(2024, 2, 1)),   # earlier: phone only counts
        (3, "taken", "同时", None, None, T(2024, 3, 1)),             # same time, larger id wins
        (4, "ghost", "无人", None, None, T(2024, 3, 1)),
    ], EDITS)
    merged = {r.username: r for r in A.account_profile_merge(accounts(spark), edits).collect()}
    assert (merged["taken"].real_name, merged["taken"].phone, merged["taken"].email) == (
        "同时", "13700000000", "a@b.cn")
    assert merged["u2"].real_name == "李四" and len(merged) == 3
    assert [r.edit_id for r in A.rejected_edits(edits, accounts(spark)).collect()] == [4]


def test_stats_directory_trend(spark):
    acc = accounts(spark)
    s = A.account_stats(acc, "2024-12-30").collect()[0]
    assert (s.total_users, s.employee_count, s.user_count, s.active_today) == (3, 1, 2, 1)
    labels = {r.username: (r.role_label, r.login_label) for r in A.account_directory(acc).collect()}
    assert labels == {"taken": ("用户", "从未登录"), "u2": ("员工", None), "u3": ("用户", None)}
    trend = [(r.month, r.new_accounts, r.cumulative_accounts)
             for r in A.registration_trend(acc).orderBy("month").collect()]
    assert trend == [("2024-01", 1, 1), ("2024-02", 2, 3)]


def test_json_documents_round_trip(spark, scratch):
    acc = accounts(spark)
    A.account_documents(acc).write.text(f"{scratch}/docs")
    back = read_account_lines(spark, f"{scratch}/docs")
    assert sorted(back.collect()) == sorted(acc.collect())
    rec = {r.username: json.loads(r.record) for r in A.accounts_json(acc).collect()}
    assert rec["taken"] == {"role": "user", "real_name": "张三", "phone": "13800000000", "email": "a@b.cn",
                            "created_at": "2024-01-01T09:00:00.123456", "last_login": None}
    assert all("password" not in r for r in rec.values())
