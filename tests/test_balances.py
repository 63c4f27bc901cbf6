"""Tests for balance histories, flags and incidents, using cases small enough to verify by hand."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from lowtide.config import ColumnMapping, DistressRules
from lowtide.operators import incidents
from lowtide.plans.balances import jobs
from lowtide.plans.definitions import definition
from lowtide.plans.portfolio import Portfolio
from lowtide.sources.inputs import input_path, read_input
from lowtide.sources.scratch import create_local_frame
from lowtide.sources.workspace import Layer
from tests import odd_bank
from tests.helpers import assert_same_rows, explain_plan, run_sql

TRANSACTIONS_SCHEMA = (
    "trans_id bigint, account_id bigint, transaction_date date, transaction_type string, "
    "transaction_amount bigint"
)
ACCOUNTS_SCHEMA = "account_id bigint, district_id bigint, account_creation_date date"


def march_date(day: int) -> date:
    return date(2021, 3, day)


def collect_ordered(df, *columns) -> list[tuple]:
    return [
        tuple(row)
        for row in df.orderBy("account_id", "row_no").select(*columns).collect()
    ]


def test_history_has_one_row_per_transaction_and_per_inactive_day(spark):
    transactions = [
        (4, 1, march_date(3), "outflow", 30),
        (3, 1, march_date(3), "inflow", 100),
        (3, 1, march_date(3), "inflow", 100),
        (1, 1, march_date(1), "inflow", 999),
        (5, 1, march_date(5), "withdrawal", 5),
        (6, 8, march_date(6), "inflow", 1),
        (7, 2, None, "inflow", 1),
    ]
    portfolio = Portfolio(
        create_local_frame(spark, transactions, TRANSACTIONS_SCHEMA),
        create_local_frame(
            spark, [(1, 1, march_date(2)), (2, 1, march_date(2))], ACCOUNTS_SCHEMA
        ),
    )
    columns = (
        "row_no",
        "trans_id",
        "balance_date",
        "daily_amount_flow",
        "end_of_day_balance",
    )
    assert collect_ordered(portfolio.history.rows(), *columns) == [
        (0, None, march_date(2), 0, 0),
        (1, 3, march_date(3), 100, 100),
        (2, 4, march_date(3), -30, 70),
        (3, None, march_date(4), 0, 70),
        (4, 5, march_date(5), 5, 75),
        (5, None, march_date(6), 0, 75),
    ]


def test_supports_column_mapping_with_string_ids_and_no_transaction_id(spark):
    mapping = ColumnMapping(
        "iban", None, "booked", "side", "sum", "opened", outflow_types=("debit", "cash")
    )
    transactions = [
        ("x", "2021-03-01", "credit", 9.5),
        *[("x", "2021-03-01", "cash", 2.0)] * 2,
    ]
    portfolio = Portfolio(
        create_local_frame(
            spark, transactions, "iban string, booked string, side string, sum double"
        ),
        create_local_frame(spark, [("x", "2021-03-01")], "iban string, opened string"),
        mapping=mapping,
    )
    balances = collect_ordered(
        portfolio.flagged.rows(), "account_id", "end_of_day_balance"
    )
    assert balances == [("x", 9.5), ("x", 7.5), ("x", 5.5)]


def test_distress_requires_full_low_balance_streak_on_primary_account(spark):
    rules = DistressRules(1, 3, balance_floor=50, duration_rows=2, history_days=0)
    transactions = [
        (1, 1, march_date(1), "inflow", 60),
        (2, 1, march_date(2), "outflow", 11),
        (3, 1, march_date(5), "inflow", 1),
        (4, 1, march_date(6), "outflow", 1),
    ]
    portfolio = Portfolio(
        create_local_frame(spark, transactions, TRANSACTIONS_SCHEMA),
        create_local_frame(spark, [(1, 4, march_date(1))], ACCOUNTS_SCHEMA),
        rules,
    )
    columns = (
        "n_transactions",
        "is_primary",
        "streak_id",
        "low_balance_streak",
        "target",
    )
    assert collect_ordered(portfolio.flagged.rows(), *columns) == [
        (0, False, 1, 0, False),
        (1, False, 2, 1, False),
        (1, False, 2, 2, False),
        (1, True, 2, 3, True),
        (2, True, 3, 0, False),
        (3, True, 4, 1, False),
    ]
    assert portfolio.incidents.collect() == [
        (1, march_date(4), 4, march_date(2), march_date(2))
    ]


def test_excludes_incident_whose_window_starts_on_first_calendar_date(spark):
    summary = [
        (1, march_date(1), march_date(6)),
        (2, march_date(3), march_date(7)),
        (3, march_date(3), None),
    ]
    incidents_df = incidents.first_incidents(
        create_local_frame(
            spark, summary, "account_id bigint, first_date date, distress_date date"
        ),
        create_local_frame(
            spark,
            [(account_id, None, march_date(1)) for account_id in (1, 2, 3)],
            ACCOUNTS_SCHEMA,
        ),
        DistressRules(duration_rows=2, history_days=3),
    )
    assert incidents_df.collect() == [
        (2, march_date(7), None, march_date(2), march_date(5))
    ]


def test_controls_match_nearest_preceding_incident(spark):
    district_by_account = {1: 1, 2: 1, 3: 1, 4: 2, 5: 2, 6: None, 7: None, 8: 1}
    accounts = [
        (*account_district, march_date(1))
        for account_district in district_by_account.items()
    ] + [(9, 1, None)]
    accounts = create_local_frame(spark, accounts, ACCOUNTS_SCHEMA)
    incidents_df = accounts.where("account_id IN (2, 5, 6)").withColumns(
        dict.fromkeys(("incident_date", "t0", "t1"), F.col("account_creation_date"))
    )
    for across_districts, expected in (
        (False, {3: 2, 8: 2}),
        (True, {3: 2, 8: 2, 4: 2}),
    ):
        controls = incidents.match_controls(accounts, incidents_df, across_districts)
        assert (
            dict(controls.select("account_id", "linked_account_id").collect())
            == expected
        )


def test_history_handles_heavily_duplicated_transaction(spark, tmp_path, small_groups):
    tables = dict(odd_bank.tables())
    duplicate_row = next(row for row in tables["bank_trans"] if row[1] == 9 and row[5])
    tables["bank_trans"] = tables["bank_trans"] + [duplicate_row] * 4000
    source = odd_bank.write_tables(tmp_path, tables)
    history = Portfolio.load(spark, source).history
    assert history.scan.has_heavy_ties
    assert_same_rows(history.rows(), run_sql(source, definition("eod_balance")))


def test_undated_transactions_on_skewed_account_add_no_rows(
    spark, tmp_path, small_groups
):
    accounts_opened_on_first_day = [
        (odd_bank.SKEWED_ACCOUNT_ID, 1, None, odd_bank.format_date_code(0))
    ]
    tables = odd_bank.tables() | {"bank_account": accounts_opened_on_first_day}
    source = odd_bank.write_tables(tmp_path, tables)
    history_df = Portfolio.load(spark, source).history.rows()
    assert_same_rows(history_df, run_sql(source, definition("eod_balance")))


def test_skewed_account_is_split_across_partitions(spark, odd_source, small_groups):
    spans = Portfolio.load(spark, odd_source).history.spans
    skewed_spans = spans.where(F.col("account_id") == odd_bank.SKEWED_ACCOUNT_ID)
    assert skewed_spans.select("_slice").distinct().count() > 5
    assert (
        "_slice"
        in explain_plan(spans).partition("Exchange hashpartitioning")[2].splitlines()[0]
    )


def test_flags_use_one_shuffle_and_one_sort_on_pruned_columns(spark, source):
    plan = explain_plan(
        Portfolio.load(spark, source).flagged.summarise_accounts(), "formatted"
    )
    assert plan.count(") Exchange") == 1 and plan.count(") Sort") == 1
    assert "date_code:string,type_code:string,amount:decimal(12,2)>" in plan


def test_supports_renamed_source_columns(spark, small_source, tmp_path, workspace):
    column_mapping = {"account_id": "konto", "amount": "castka"}
    for table_name in ("bank_trans", "bank_account"):
        renamed_df = read_input(spark, small_source, table_name).withColumnsRenamed(
            column_mapping
        )
        renamed_df.write.parquet(input_path(str(tmp_path), table_name))
    expected = run_sql(small_source, definition("eod_balance"))
    assert_same_rows(
        jobs.eod_balance(spark, str(tmp_path), workspace, column_mapping), expected
    )
    profile = workspace.table(Layer.ELABORATION, "eod_balance").profile()
    assert (profile.num_rows, profile.num_columns) == expected.shape
    assert profile.column_names == expected.column_names


def test_scoring_mode_omits_target_column(spark, small_source, workspace):
    jobs.balance_preprocessing(spark, small_source, workspace, for_scoring=True)
    published_df = workspace.table(Layer.PRIMARY, "eod_balance_preprocessed").read()
    assert (
        "low_balance_streak" in published_df.columns
        and "target" not in published_df.columns
    )


def test_approx_active_accounts_are_within_tolerance(spark, source):
    exact_counts_sql = """
        SELECT
            date_trunc('month', balance_date)::DATE AS month,
            count(DISTINCT account_id),
            (SELECT count(DISTINCT account_id) FROM bookings AS any_booking
             WHERE any_booking.balance_date <= last_day(max(bookings.balance_date)))
        FROM bookings GROUP BY month ORDER BY month
    """
    expected = list(
        zip(
            *run_sql(source, definition("bookings", exact_counts_sql))
            .to_pydict()
            .values()
        )
    )
    actual = sorted(jobs.approx_active_accounts(spark, source).collect())
    for (month, *estimates), (expected_month, *exact_counts) in zip(
        actual, expected, strict=True
    ):
        assert month == expected_month
        assert all(
            abs(estimate - exact) <= max(0.05 * exact, 2)
            for estimate, exact in zip(estimates, exact_counts)
        )
