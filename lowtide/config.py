"""Business parameters of the distress model and their defaults."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

# Exclusive cutoff date for the historical data available to analysts.
SNAPSHOT_DATE = date(1997, 1, 1)

# Minimum validation ROC AUC for a model to be promoted and to skip retraining.
AUC_GOAL = 0.7

# Value imputed for missing features in model input.
MISSING_VALUE_FILL = -1.0

SEED = 42


@dataclass(frozen=True)
class DistressRules:
    """Thresholds that define primary accounts, distress and the training lookback window.

    An account is primary once it has ``min_transactions`` transactions and ``min_seniority_days``
    days of tenure. It is in distress once its balance has been below ``balance_floor`` for
    ``duration_rows`` consecutive rows. Training uses the ``history_days`` before that period.
    """

    min_transactions: int = 50
    min_seniority_days: int = 30
    balance_floor: int = 20000
    duration_rows: int = 20
    history_days: int = 365


@dataclass(frozen=True)
class ColumnMapping:
    """Mapping from the balance inputs to columns in the caller's transaction and account tables.

    If ``trans_id`` is None, rows are not deduplicated and same-day rows keep their table order.
    """

    account_id: str = "account_id"
    trans_id: str | None = "trans_id"
    transaction_date: str = "transaction_date"
    transaction_type: str = "transaction_type"
    transaction_amount: str = "transaction_amount"
    account_creation_date: str = "account_creation_date"
    district_id: str = "district_id"
    outflow_types: tuple[str, ...] = ("outflow",)


@dataclass(frozen=True)
class SelectionLimits:
    """Thresholds for the five statistical feature selection filters."""

    max_missing_rate: float = 0.1
    min_variation: float = 0.8
    max_kurtosis: float = 3.0
    max_correlation: float = 0.7
    max_vif: float = 8.0
