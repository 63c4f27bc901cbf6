"""Ledgers: tables to which a stream appends the bookings of each batch.

A copy has the date of its original, so a delivery is compared with the ledger's bookings of its
own days only. One that follows the calendar finds all older files ruled out by their statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowtide.functions.dates import date_literal
from lowtide.sources.tables import Table


def split_latest_batch(ledger: Table) -> tuple[DataFrame, DataFrame]:
    """The bookings of the last batch, and those of all batches before it."""
    before = ledger.profile().version - 1
    return ledger.read_appended(after_version=before), ledger.read_appended(
        up_to_version=before
    )


def filter_to_delivery_dates(delivery: DataFrame, bookings: DataFrame) -> DataFrame:
    """The bookings on the days of a stored delivery. The calendar bounds the list of these."""
    dates = delivery.select("booking_date").distinct()
    found = dates.toArrow()
    days = found["booking_date"].to_pylist()
    first = date_literal(min(days, default=None))
    last = date_literal(max(days, default=None))
    listed = F.broadcast(delivery.sparkSession.createDataFrame(found, dates.schema))
    within = bookings.where(F.col("booking_date").between(first, last))
    return within.join(listed, "booking_date", "left_semi")
