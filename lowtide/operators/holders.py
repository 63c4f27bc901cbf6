"""Queries on clients, their account access rights (dispositions) and their loans."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowtide.functions.dates import is_past, classify_period
from lowtide.operators.salting import SaltingPlan

# Terminal statuses of matured loans.
FINAL_LOAN_STATUSES = ("defaulted", "paid_no_arrears")


def find_multi_link_clients(dispositions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return clients with more than one disposition that matches a row in ``accounts``."""
    link_counts = (
        dispositions.where(F.col("client_id").isNotNull())
        .join(accounts, "account_id", "left_semi")
        .groupBy("client_id", "account_id")
        .count()
    )
    return (
        link_counts.groupBy("client_id")
        .agg(F.sum("count").alias("n_links"), F.count("*").alias("n_accounts"))
        .where(F.col("n_links") > 1)
    )


def assign_disposition_periods(
    dispositions: DataFrame, accounts: DataFrame, snapshot_date: date
) -> DataFrame:
    """Join dispositions to accounts with a creation date, and add the period of that date."""
    dated_accounts = accounts.where(F.col("account_creation_date").isNotNull())
    return dispositions.join(dated_accounts, "account_id").select(
        *dispositions.columns,
        *dated_accounts.drop("account_id").columns,
        classify_period("account_creation_date", snapshot_date).alias("period"),
    )


def holder_transactions(
    transactions: DataFrame,
    dispositions: DataFrame,
    accounts: DataFrame,
    snapshot_date: date,
) -> DataFrame:
    """Join deduplicated transactions to every client with access to the account.

    Only transactions and accounts that predate the snapshot date are included.
    """
    holders = assign_disposition_periods(dispositions, accounts, snapshot_date).where(
        "period = 'past'"
    )
    detail_columns = ("transaction_date", "transaction_type", "transaction_amount")
    past_transactions = transactions.where(is_past("transaction_date", snapshot_date))
    deduplicated = past_transactions.select(
        "trans_id", "account_id", *detail_columns
    ).distinct()
    joined = SaltingPlan.fit(transactions, "account_id").join(
        deduplicated, holders, "trans_id"
    )
    return joined.select(
        "trans_id",
        "disp_id",
        "account_id",
        "client_id",
        "disp_type",
        *detail_columns,
        "district_id",
        "account_creation_date",
    )


def filter_matured_loans(loans: DataFrame, snapshot_date: date) -> DataFrame:
    """Return pre-snapshot loans with a terminal status, plus the count of such loans per status."""
    matured = loans.where(
        is_past("loan_date", snapshot_date)
        & F.col("loan_status").isin(*FINAL_LOAN_STATUSES)
    ).select("loan_id", "account_id", "loan_date", "loan_principal", "loan_status")
    status_counts = matured.groupBy("loan_status").agg(
        F.count("*").alias("n_with_status")
    )
    joined = matured.join(F.broadcast(status_counts), "loan_status")
    return joined.select(*matured.columns, "n_with_status")


def filter_ended_loans(loans: DataFrame, snapshot_date: date) -> DataFrame:
    """Return loans whose estimated end date is before the snapshot date, regardless of status."""
    return loans.where(is_past("estimated_loan_end_date", snapshot_date)).select(
        "loan_id",
        "loan_date",
        "loan_tenor_months",
        "estimated_loan_end_date",
        "loan_principal",
        "loan_status",
    )
