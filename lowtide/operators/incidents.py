"""Build distress incidents, their matched controls, and the resulting training sample."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowtide.config import DistressRules
from lowtide.functions.dates import date_literal
from lowtide.operators.balance import clip, expand_spans
from lowtide.operators.distress import FlaggedHistory
from lowtide.operators.salting import SaltingPlan
from lowtide.operators.scans import add_running_aggregates
from lowtide.session import fits_broadcast

# History columns that are safe to compute features from. The others would leak the label.
TRAINING_COLUMNS = (
    "account_id",
    "row_no",
    "balance_date",
    "end_of_day_balance",
    "daily_amount_flow",
    "n_transactions",
    "days_since_account_creation",
    "low_balance_streak",
    "district_id",
    "daily_amount_inflow",
    "daily_amount_outflow",
)


def summarise_flagged_rows(flagged_rows: DataFrame) -> DataFrame:
    """Return each account's first balance date and first distress date from stored flagged rows."""
    return flagged_rows.groupBy("account_id").agg(
        F.min("balance_date").alias("first_date"),
        F.min(F.when(F.col("target"), F.col("balance_date"))).alias("distress_date"),
    )


def first_incidents(
    summary: DataFrame, accounts: DataFrame, rules: DistressRules = DistressRules()
) -> DataFrame:
    """Return each account's first incident with its observation window, ``t0`` to ``t1``.

    The window ends at the latest possible start of the low-balance streak. Incidents whose window
    does not fit within the recorded history are excluded. ``summary`` must have ``first_date``
    and ``distress_date`` per account.
    """
    history_start = summary.agg(F.min("first_date")).scalar()
    t0 = F.date_sub("distress_date", rules.duration_rows + rules.history_days)
    return (
        summary.where(t0 > history_start)
        .join(accounts, "account_id")
        .select(
            "account_id",
            F.col("distress_date").alias("incident_date"),
            "district_id",
            t0.alias("t0"),
            F.date_sub("distress_date", rules.duration_rows).alias("t1"),
        )
    )


def _link_to_incidents(
    accounts: DataFrame, incidents: DataFrame, across_districts: bool = False
) -> DataFrame:
    """Return incident and control accounts; ``link`` is the incident that defines their window."""
    link = F.struct(
        F.col("district_id").alias("linked_district_id"),
        F.col("account_id").alias("linked_account_id"),
        F.col("incident_date").alias("linked_incident_date"),
        "t0",
        "t1",
    )
    has_incident = F.col("own").isNotNull()
    is_candidate = (
        F.col("district_id").isNotNull() & F.col("account_creation_date").isNotNull()
    )
    eligible_accounts = (
        accounts.join(
            incidents.select("account_id", link.alias("own")), "account_id", "left"
        )
        .where(has_incident | is_candidate)
        .select("account_id", "district_id", "own")
    )
    partition_keys = [] if across_districts else ["district_id"]
    sort_keys = [
        name for name in ("district_id", "account_id") if name not in partition_keys
    ]
    matchable_incident = F.when(F.col("district_id").isNotNull(), F.col("own"))
    return (
        add_running_aggregates(
            eligible_accounts,
            partition_keys,
            sort_keys,
            maxima={"nearest": matchable_incident},
            n_rows=accounts.count(),
        )
        .withColumns(
            {"has_incident": has_incident, "link": F.coalesce("own", "nearest")}
        )
        .where(F.col("link").isNotNull())
    )


def match_controls(
    accounts: DataFrame, incidents: DataFrame, across_districts: bool = False
) -> DataFrame:
    """Assign each account without an incident the window of the nearest preceding incident account.

    Accounts are ordered by district and id. Matching on district and dates controls for location
    and time, so the remaining differences reflect financial behaviour. ``across_districts`` also
    forward-fills windows into the next district, which yields more but less comparable controls.
    """
    linked = _link_to_incidents(accounts, incidents, across_districts)
    return linked.where(~F.col("has_incident")).select(
        "account_id",
        "district_id",
        "link.linked_account_id",
        *(["link.linked_district_id"] if across_districts else []),
        "link.linked_incident_date",
        "link.t0",
        "link.t1",
    )


def build_training_windows(accounts: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return the window and ``has_incident`` flag of every incident and control account."""
    linked = _link_to_incidents(accounts, incidents)
    return linked.select(
        "account_id", "district_id", "link.t0", "link.t1", "has_incident"
    )


def filter_rows_in_windows(flagged_rows: DataFrame, windows: DataFrame) -> DataFrame:
    """Filter stored flagged rows to their account's window and add ``district_id``."""
    if fits_broadcast(windows):
        joined = flagged_rows.join(F.broadcast(windows), "account_id")
    else:
        joined = SaltingPlan.fit(flagged_rows, "account_id").join(
            flagged_rows, windows, "row_no"
        )
    is_in_window = F.col("balance_date").between(F.col("t0"), F.col("t1"))
    return joined.where(is_in_window).select(*flagged_rows.columns, "district_id")


def build_training_labels(windows: DataFrame, summary: DataFrame) -> DataFrame:
    """Label the accounts that have history inside their window."""
    return (
        windows.join(summary, "account_id")
        .where(F.col("first_date") <= F.col("t1"))
        .select("account_id", F.col("has_incident").alias("target"))
    )


def split_by_time(
    labels: DataFrame,
    windows: DataFrame,
    split_date: date,
    gap_days: int,
    rules: DistressRules,
) -> DataFrame:
    """Assign folds by outcome date: train before ``split_date``, test from ``gap_days`` after it.

    Outcomes in the gap go to the ``dark`` fold. Each control is in the same fold as its matched
    incident. Unlike a random holdout, this measures out-of-time performance.
    """
    outcome_date = F.date_add("t1", rules.duration_rows)
    days_since_split = F.datediff(outcome_date, date_literal(split_date))
    fold = (
        F.when(days_since_split < 0, "train")
        .when(days_since_split < gap_days, "dark")
        .otherwise("test")
    )
    return labels.join(windows, "account_id").select(
        *labels.columns, outcome_date.alias("outcome_date"), fold.alias("fold")
    )


def compute_past_incident_features(
    spans: DataFrame, rules: DistressRules = DistressRules()
) -> DataFrame:
    """Compute the frequency, duration and recency of each account's low-balance streaks."""
    streak = F.col("low_balance_streak")
    n_rows = F.col("n_rows")
    is_low = streak > 0
    last_row = F.col("row_no") + n_rows - 1
    last_streak = F.when(is_low, streak + n_rows - 1).otherwise(0)
    return spans.groupBy("account_id").agg(
        (F.sum(is_low.cast("int") * n_rows) / F.sum(n_rows)).alias("low_balance_share"),
        F.count_if(streak == 1).alias("n_falls"),
        F.count_if(F.lit(rules.duration_rows).between(streak, last_streak)).alias(
            "n_full_streaks"
        ),
        F.max(last_streak).alias("longest_streak"),
        (F.max(last_row) - F.max(F.when(is_low, last_row))).alias("rows_since_low"),
    )


def label_sample_accounts(sample_rows: DataFrame, incidents: DataFrame) -> DataFrame:
    """Label the accounts that appear in the stored rows of the training sample."""
    accounts = sample_rows.select("account_id").distinct()
    return accounts.join(incidents, "account_id", "left").select(
        "account_id", F.col("incident_date").isNotNull().alias("target")
    )


def _offset_to_established(rules: DistressRules) -> Column:
    """Return the number of rows from a span's start until the account is established.

    "Established" is the variant of primary status used for exploratory analysis. It counts all
    rows, including days without transactions.
    """
    return F.greatest(
        F.lit(0),
        rules.min_transactions - F.col("row_no"),
        rules.min_seniority_days - F.col("days_since_account_creation"),
    )


def _offset_to_full_streak(rules: DistressRules) -> Column:
    """Return the row offset from a span's start at which its streak reaches ``duration_rows``.

    The result is null unless the span has a low balance.
    """
    return F.when(
        F.col("low_balance_flag"), rules.duration_rows - F.col("low_balance_streak")
    )


def _has_event(rules: DistressRules) -> Column:
    return _offset_to_full_streak(rules).between(
        _offset_to_established(rules), F.col("n_rows") - 1
    )


def find_incident_events(history: FlaggedHistory) -> DataFrame:
    """Return each row where an established account's low-balance streak hits ``duration_rows``."""
    offset = _offset_to_full_streak(history.rules)
    return history.spans.where(_has_event(history.rules)).select(
        "account_id",
        (F.col("row_no") + offset).alias("row_no"),
        F.date_add("balance_date", offset.cast("int")).alias("incident_date"),
        "end_of_day_balance",
    )


def _month_index(day: Column | str) -> Column:
    return F.year(day) * 12 + F.month(day)


def _explode_month_indices(first_day: Column, last_day: Column) -> Column:
    return F.explode(F.sequence(_month_index(first_day), _month_index(last_day)))


def get_year_before_events(history: FlaggedHistory, events: DataFrame) -> DataFrame:
    """Return the balance rows for the 12 months up to each event.

    Events and spans are joined on account, slice and month. For an account with many of both, this
    limits the range comparison to pairs that are close in time.
    """
    year_start = F.add_months("incident_date", -12)
    year_end = F.col("incident_date")
    event_months = events.select(
        "account_id",
        F.col("row_no").alias("incident_row_no"),
        "incident_date",
        _explode_month_indices(year_start, year_end).alias("month"),
    )
    span_end = F.date_add("balance_date", F.col("n_rows") - 1)
    spans = history.spans.withColumn(
        "month", _explode_month_indices(F.col("balance_date"), span_end)
    )
    first_shared_month = _month_index(F.greatest("balance_date", year_start))
    overlaps = history.scan.join(spans, event_months, ["month"]).where(
        F.col("month") == first_shared_month
    )
    return expand_spans(clip(overlaps, year_start, year_end)).select(
        "account_id",
        "incident_row_no",
        "row_no",
        "incident_date",
        "balance_date",
        "end_of_day_balance",
        "daily_amount_flow",
    )


def compute_account_outcomes(history: FlaggedHistory) -> DataFrame:
    """Count incidents per account and flag if it was ever distressed or sound once established."""
    rules = history.rules
    established_offset = _offset_to_established(rules)
    distress_offset = F.coalesce(_offset_to_full_streak(rules), F.col("n_rows"))
    n_events = F.count_if(_has_event(rules))
    has_distress = F.greatest(established_offset, distress_offset) < F.col("n_rows")
    has_sound_row = established_offset < F.least(distress_offset, F.col("n_rows"))
    return history.spans.groupBy("account_id").agg(
        n_events.alias("n_incidents"),
        F.when(n_events > 0, "bad").otherwise("good").alias("outcome"),
        F.bool_or(has_distress).alias("ever_distressed"),
        F.bool_or(has_sound_row).alias("ever_sound"),
    )


def build_district_report(
    accounts: DataFrame, districts: DataFrame, summary: DataFrame, labels: DataFrame
) -> DataFrame:
    """Count primary, distressed, and positively and negatively labelled accounts per district."""
    counts = (
        accounts.where(F.col("district_id").isNotNull())
        .join(summary, "account_id", "left")
        .join(labels, "account_id", "left")
        .groupBy("district_id")
        .agg(
            F.count("*").alias("n_accounts"),
            F.count_if("is_primary").alias("n_primary"),
            F.count("distress_date").alias("n_distressed"),
            F.count_if("target").alias("n_positive"),
            F.count_if(~F.col("target")).alias("n_negative"),
        )
    )
    district_names = districts.select("district_id", "district_name", "region")
    return district_names.join(counts, "district_id", "right").withColumn(
        "distress_rate", F.try_divide("n_distressed", "n_primary")
    )
