"""Account jobs that write: registration import and profile merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wrenchlake.operators.accounts import (
    ACCOUNT_COLUMNS, accepted_accounts, account_profile_merge, registration_outcomes,
    rejected_edits)


def register_accounts(spark: SparkSession, signups: DataFrame, accounts: DataFrame,
                      accounts_path: str, quarantine_path: str, outcomes_path: str,
                      mode: str = "errorifexists") -> DataFrame:
    """Decide every signup, append the accepted ones to the accounts table at
    ``accounts_path`` and write the rejected ones with their outcome to
    ``quarantine_path``.  Outcomes are computed once, written, and the
    returned rows are read from that write.  Existing outcome and quarantine
    folders are an error unless ``mode`` is "overwrite"."""
    registration_outcomes(signups, accounts).write.mode(mode).parquet(outcomes_path)
    outcomes = spark.read.parquet(outcomes_path)
    accepted_accounts(outcomes).select(*ACCOUNT_COLUMNS).write.mode("append").parquet(accounts_path)
    (outcomes.where(F.col("outcome") != "accepted")
     .select("signup_id", "username", "outcome", "submitted_at")
     .write.mode(mode).parquet(quarantine_path))
    return outcomes.select("signup_id", "username", "outcome")


def merge_profiles(spark: SparkSession, accounts: DataFrame, edits: DataFrame, merged_path: str,
                   rejected_path: str, mode: str = "errorifexists") -> DataFrame:
    """Write the merged accounts table and the edits for unknown users
    (existing folders are an error unless ``mode`` is "overwrite")."""
    account_profile_merge(accounts, edits).write.mode(mode).parquet(merged_path)
    rejected_edits(edits, accounts).write.mode(mode).parquet(rejected_path)
    return spark.read.parquet(merged_path)
