"""Resumable pipeline that builds the training set as a sequence of materialized tables."""

from __future__ import annotations

import logging
from functools import cache, cached_property

from pyspark.sql import DataFrame

from lowtide.config import ColumnMapping, DistressRules
from lowtide.operators import incidents
from lowtide.operators.balance import BALANCE_COLUMNS, BalanceHistory, expand_spans
from lowtide.operators.distress import flag_distress
from lowtide.plans.portfolio import Portfolio, source_fingerprint
from lowtide.sources.scratch import stage
from lowtide.sources.tables import Table
from lowtide.sources.workspace import Layer, Workspace

log = logging.getLogger(__name__)

# Maps each stage to its output (layer, table name), in execution order.
STAGE_TABLES = {
    "eod_balance": (Layer.ELABORATION, "eod_balance"),
    "balance_preprocessing": (Layer.PRIMARY, "eod_balance_preprocessed"),
    "first_incidents": (Layer.PRIMARY, "incidents"),
    "fair_window": (Layer.PROCESSING, "eod_balance_aggregation"),
    "training_core": (Layer.PROCESSING, "core_training"),
    "training_history": (Layer.PROCESSING, "eod_balance_training"),
}


class TrainingSetBuild:
    """A single build attempt, in which each stage reads the output tables of upstream stages.

    A stage is up to date if its table is complete and was built from the same source files and
    configuration. Stale or partially written tables are rebuilt. With ``reuse_earlier=False``,
    only tables written by this attempt count as up to date. Since there is nothing to resume in
    that mode, both balance tables are written from a single replay of the transactions.
    """

    def __init__(
        self,
        source: str,
        workspace: Workspace,
        rules: DistressRules = DistressRules(),
        reuse_earlier: bool = True,
        mapping: ColumnMapping = ColumnMapping(),
    ):
        self.workspace = workspace
        self.rules = rules
        self._portfolio = Portfolio.load(
            workspace.spark, source, rules, mapping=mapping
        )
        self._reuse_earlier = reuse_earlier
        self._made_from = (
            f"{source_fingerprint(workspace.spark, source)} {rules} {mapping}"
        )
        self.attempt_no = workspace.write_document(
            "attempts", {"made_from": self._made_from}
        )

    def table(self, name: str) -> Table:
        return self.workspace.table(*STAGE_TABLES[name])

    def is_done(self, name: str) -> bool:
        metadata = self.table(name).notes()
        is_reusable = (
            self._reuse_earlier or metadata.get("attempt_no") == self.attempt_no
        )
        return is_reusable and metadata.get("made_from") == self._made_from

    def run(self, last_stage: str = "training_history") -> None:
        """Build missing or stale stages, up to and including ``last_stage``."""
        builders = {
            "eod_balance": self._eod_balance,
            "balance_preprocessing": self._balance_preprocessing,
            "first_incidents": self._first_incidents,
            "fair_window": self._fair_window,
            "training_core": self._training_core,
            "training_history": self._training_history,
        }
        if not (self._reuse_earlier or self.is_done("eod_balance")):
            get_flagged = cache(lambda: self._portfolio.flagged.staged())
            builders["eod_balance"] = lambda: expand_spans(get_flagged().spans).select(
                *BALANCE_COLUMNS
            )
            builders["balance_preprocessing"] = lambda: get_flagged().rows()
        stage_names = list(STAGE_TABLES)
        for name in stage_names[: stage_names.index(last_stage) + 1]:
            if self.is_done(name):
                log.info("stage %s is up to date", name)
            else:
                self.store(name, builders[name]())

    def store(self, name: str, df: DataFrame) -> None:
        metadata = {"made_from": self._made_from, "attempt_no": self.attempt_no}
        profile = self.table(name).replace(df, metadata)
        log.info(
            "stage %s: %d rows, %d columns", name, profile.num_rows, profile.num_columns
        )

    @cached_property
    def windows(self) -> DataFrame:
        """The training window for each account, derived from the stored incidents table."""
        first_incidents = self._read("first_incidents")
        return stage(
            incidents.build_training_windows(self._portfolio.accounts, first_incidents)
        )

    def _read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def _eod_balance(self) -> DataFrame:
        return self._portfolio.history.rows()

    def _balance_preprocessing(self) -> DataFrame:
        history = BalanceHistory.from_rows(self._read("eod_balance"))
        return flag_distress(history, self.rules).staged().rows()

    def _first_incidents(self) -> DataFrame:
        summary = stage(
            incidents.summarise_flagged_rows(self._read("balance_preprocessing"))
        )
        return incidents.first_incidents(summary, self._portfolio.accounts, self.rules)

    def _fair_window(self) -> DataFrame:
        flagged = self._read("balance_preprocessing").drop("trans_id")
        return incidents.filter_rows_in_windows(flagged, self.windows)

    def _training_core(self) -> DataFrame:
        return incidents.label_sample_accounts(
            self._read("fair_window"), self._read("first_incidents")
        )

    def _training_history(self) -> DataFrame:
        return self._read("fair_window").select(*incidents.TRAINING_COLUMNS)
