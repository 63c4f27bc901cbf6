"""Jobs that build and analyse the portfolio's balance history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lowtide.config import SNAPSHOT_DATE, DistressRules
from lowtide.functions.dates import is_past
from lowtide.operators import activity, balance, cleaning, distress, incidents
from lowtide.plans.portfolio import Portfolio
from lowtide.sources.inputs import read_input
from lowtide.sources.workspace import Layer, Workspace, publish

STRESS_FLOORS = (10000, 20000, 30000)
STRESS_DURATIONS = (10, 20, 40)


def eod_balance(
    spark: SparkSession,
    source: str,
    workspace: Workspace | None = None,
    column_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish each account's running balance, with one row per transaction and per inactive day.

    ``column_names`` maps schema column names to source file column names where they differ.
    """
    balance_df = Portfolio.load(spark, source, column_names=column_names).history.rows()
    return publish(balance_df, workspace, Layer.ELABORATION, "eod_balance")


def booking_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile source transactions as either included in a balance or excluded with a reason."""
    portfolio = Portfolio.load(spark, source)
    transactions_df = balance.to_signed_transactions(portfolio.transactions)
    return balance.reconcile_transactions(transactions_df, portfolio.accounts)


def daily_closing_balance(spark: SparkSession, source: str) -> DataFrame:
    """Return the closing balance and cash flows, with one row per account and day."""
    return balance.compute_daily_balances(Portfolio.load(spark, source).history)


def balance_preprocessing(
    spark: SparkSession,
    source: str,
    workspace: Workspace | None = None,
    rules: DistressRules = DistressRules(),
    for_scoring: bool = False,
) -> DataFrame:
    """Publish the history with usage, seniority, primary status, streaks and the distress flag.

    If ``for_scoring`` is set, the distress flag column ``target`` is dropped.
    """
    history_df = Portfolio.load(
        spark, source, rules, reread_history=True
    ).flagged.rows()
    history_df = history_df.drop("target") if for_scoring else history_df
    return publish(history_df, workspace, Layer.PRIMARY, "eod_balance_preprocessed")


def low_balance_episodes(
    spark: SparkSession, source: str, rules: DistressRules = DistressRules()
) -> DataFrame:
    """Return each continuous period in which an account was below the balance floor."""
    return distress.find_low_balance_episodes(
        Portfolio.load(spark, source, rules).flagged
    )


def stress_scenarios(
    spark: SparkSession,
    source: str,
    floors: Sequence[int] = STRESS_FLOORS,
    durations: Sequence[int] = STRESS_DURATIONS,
    rules: DistressRules = DistressRules(),
) -> DataFrame:
    """Count distressed primary accounts under alternative balance floors and durations."""
    return distress.run_stress_test(
        Portfolio.load(spark, source).history, floors, durations, rules
    )


def first_incidents(
    spark: SparkSession,
    source: str,
    workspace: Workspace | None = None,
    rules: DistressRules = DistressRules(),
) -> DataFrame:
    """Publish each account's first distress incident and its one-year observation window."""
    incidents_df = Portfolio.load(spark, source, rules).incidents
    return publish(incidents_df, workspace, Layer.PRIMARY, "incidents")


def matched_controls(
    spark: SparkSession, source: str, rules: DistressRules = DistressRules()
) -> DataFrame:
    """Match accounts without an incident to the window of an incident in the same district."""
    portfolio = Portfolio.load(spark, source, rules)
    return incidents.match_controls(portfolio.accounts, portfolio.incidents)


def matched_controls_across_districts(
    spark: SparkSession, source: str, rules: DistressRules = DistressRules()
) -> DataFrame:
    """Match more controls by forward-filling incident windows into subsequent districts."""
    portfolio = Portfolio.load(spark, source, rules)
    return incidents.match_controls(
        portfolio.accounts, portfolio.incidents, across_districts=True
    )


def fair_window(
    spark: SparkSession,
    source: str,
    workspace: Workspace | None = None,
    rules: DistressRules = DistressRules(),
) -> DataFrame:
    """Publish the flagged history of incident and control accounts over comparable windows."""
    history_df = Portfolio.load(spark, source, rules, reread_history=True).fair_window
    return publish(history_df, workspace, Layer.PROCESSING, "eod_balance_aggregation")


def training_core(
    spark: SparkSession,
    source: str,
    workspace: Workspace | None = None,
    rules: DistressRules = DistressRules(),
) -> DataFrame:
    """Publish the accounts in the training sample, labelled as incident or control."""
    labels_df = Portfolio.load(spark, source, rules).labels
    return publish(labels_df, workspace, Layer.PROCESSING, "core_training")


def training_history(
    spark: SparkSession,
    source: str,
    workspace: Workspace | None = None,
    rules: DistressRules = DistressRules(),
) -> DataFrame:
    """Publish the training sample's history, excluding columns that would leak the label."""
    history_df = Portfolio.load(
        spark, source, rules, reread_history=True
    ).training_history
    return publish(history_df, workspace, Layer.PROCESSING, "eod_balance_training")


def out_of_time_split(
    spark: SparkSession,
    source: str,
    split_date: date = SNAPSHOT_DATE,
    dark_days: int = 90,
    rules: DistressRules = DistressRules(),
) -> DataFrame:
    """Split the training sample by time, with a gap of ``dark_days`` between train and test."""
    portfolio = Portfolio.load(spark, source, rules)
    return incidents.split_by_time(
        portfolio.labels, portfolio.windows, split_date, dark_days, rules
    )


def incident_events(
    spark: SparkSession, source: str, rules: DistressRules = DistressRules()
) -> DataFrame:
    """Return each event where an established account reaches the required time below the floor."""
    return incidents.find_incident_events(Portfolio.load(spark, source, rules).flagged)


def incident_year_history(
    spark: SparkSession, source: str, rules: DistressRules = DistressRules()
) -> DataFrame:
    """Return the year of cash flow history preceding each incident event."""
    history = Portfolio.load(spark, source, rules, reread_history=True).flagged
    return incidents.get_year_before_events(
        history, incidents.find_incident_events(history)
    )


def good_and_bad_accounts(
    spark: SparkSession,
    source: str,
    rules: DistressRules = DistressRules(),
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Label accounts opened before the snapshot date by whether they ever had an incident event."""
    portfolio = Portfolio.load(spark, source, rules)
    past_accounts_df = portfolio.accounts.where(
        is_past("account_creation_date", snapshot_date)
    )
    return past_accounts_df.join(
        incidents.compute_account_outcomes(portfolio.flagged), "account_id"
    )


def district_distress_report(
    spark: SparkSession, source: str, rules: DistressRules = DistressRules()
) -> DataFrame:
    """Report the distress rate and the class balance of the training labels per district."""
    portfolio = Portfolio.load(spark, source, rules)
    districts_df = cleaning.districts(read_input(spark, source, "bank_district"))
    summary_df = portfolio.flagged.account_summary
    return incidents.build_district_report(
        portfolio.accounts, districts_df, summary_df, portfolio.labels
    )


def approx_active_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the monthly and cumulative counts of distinct accounts with transactions."""
    raw_df = read_input(spark, source, "bank_trans")
    return activity.estimate_active_accounts(cleaning.decode_transactions(raw_df))
