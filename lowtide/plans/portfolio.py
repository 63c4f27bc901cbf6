"""Tables derived from a bank's accounts and transactions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lowtide.config import ColumnMapping, DistressRules
from lowtide.operators import balance, cleaning, distress, incidents, rolling
from lowtide.operators.matrix import FeatureMatrix
from lowtide.sources.inputs import input_fingerprint, published_table, read_input
from lowtide.sources.scratch import stage
from lowtide.sources.tables import Table

BALANCE_EXTRACTS = ("bank_trans", "bank_account")


def find_cleaned_tables(spark: SparkSession, source: str) -> list[Table]:
    """Return the cleaned transaction and account tables, or ``[]`` unless ``source`` has both."""
    table_names = (
        cleaning.EXTRACT_SPECS[extract].table for extract in BALANCE_EXTRACTS
    )
    tables = [published_table(spark, source, name) for name in table_names]
    return tables if all(table.exists() for table in tables) else []


def source_fingerprint(spark: SparkSession, source: str) -> str:
    """Return a fingerprint that changes when the source's transactions or accounts change."""
    latest_paths = [
        table.folder(table.profile().version)
        for table in find_cleaned_tables(spark, source)
    ]
    return " ".join(latest_paths) or input_fingerprint(spark, source, BALANCE_EXTRACTS)


@dataclass(frozen=True)
class Portfolio:
    """Lazily derives tables from cleaned transactions and accounts, memoizing each one.

    Set ``reread_history`` if a job reads the flagged history again after aggregating it. The
    history is then materialized to avoid recomputing it.
    """

    transactions: DataFrame
    account_table: DataFrame
    rules: DistressRules = DistressRules()
    mapping: ColumnMapping = ColumnMapping()
    reread_history: bool = False

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        source: str,
        rules: DistressRules = DistressRules(),
        reread_history: bool = False,
        column_names: Mapping[str, str] | None = None,
        mapping: ColumnMapping = ColumnMapping(),
    ) -> Portfolio:
        """Load a portfolio from a workspace layer of cleaned tables or a directory of raw extracts.

        ``column_names`` applies only to raw extracts; see ``read_input``.
        """
        if cleaned_tables := find_cleaned_tables(spark, source):
            transactions_df, accounts_df = (table.read() for table in cleaned_tables)
        else:
            raw_dfs = [
                read_input(spark, source, name, column_names)
                for name in BALANCE_EXTRACTS
            ]
            transactions_df = cleaning.decode_transactions(raw_dfs[0])
            accounts_df = cleaning.accounts(raw_dfs[1])
        return cls(transactions_df, accounts_df, rules, mapping, reread_history)

    @cached_property
    def accounts(self) -> DataFrame:
        return balance.standardize_accounts(self.account_table, self.mapping)

    @cached_property
    def history(self) -> balance.BalanceHistory:
        return balance.build_history(
            self.transactions, self.account_table, self.mapping
        )

    @cached_property
    def flagged(self) -> distress.FlaggedHistory:
        flagged_history = distress.flag_distress(self.history, self.rules)
        return flagged_history.staged() if self.reread_history else flagged_history

    @cached_property
    def incidents(self) -> DataFrame:
        return incidents.first_incidents(
            self.flagged.account_summary, self.accounts, self.rules
        )

    @cached_property
    def windows(self) -> DataFrame:
        return stage(incidents.build_training_windows(self.accounts, self.incidents))

    @cached_property
    def labels(self) -> DataFrame:
        return incidents.build_training_labels(
            self.windows, self.flagged.account_summary
        )

    @cached_property
    def fair_window(self) -> DataFrame:
        return self.flagged.rows(self.windows).drop("trans_id", "has_incident")

    @cached_property
    def training_spans(self) -> DataFrame:
        spans_df = self.flagged.within(self.windows, are_stored=True)
        return spans_df.select(*incidents.TRAINING_COLUMNS, "n_rows")

    @cached_property
    def training_history(self) -> DataFrame:
        history_df = self.flagged.rows(self.windows, number_streaks=False)
        return history_df.select(*incidents.TRAINING_COLUMNS)

    def training_matrix(self, feature_names: Sequence[str]) -> FeatureMatrix:
        """Compute the named features over each training account's window and attach its label."""
        return rolling.compute_named_features(
            self.training_spans, feature_names
        ).labelled(self.labels)

    def current_matrix(self, feature_names: Sequence[str]) -> FeatureMatrix:
        """Compute the named features over the full history of each currently primary account."""
        primary_accounts_df = self.flagged.account_summary.where("is_primary").select(
            "account_id"
        )
        spans_df = self.flagged.scan.look_up(self.flagged.spans, primary_accounts_df)
        return rolling.compute_named_features(spans_df, feature_names)
