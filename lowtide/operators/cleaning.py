"""Convert the bank's coded extracts to typed tables with English labels.

Cleaning never drops rows with invalid values: unparseable dates become null and unrecognized codes
become 'unknown'. Only exact duplicates of redelivered transactions and orders are removed.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowtide.functions import codes
from lowtide.functions.codes import decode, unicode_lower
from lowtide.functions.dates import parse_date_code, try_add_days
from lowtide.session import spread

# Loan terms are given in months; the estimated end date assumes the maximum month length.
DAYS_PER_LOAN_MONTH = 31


def accounts(raw: DataFrame) -> DataFrame:
    frequency = decode(F.col("frequency"), codes.STATEMENT_FREQUENCIES)
    return raw.select(
        "account_id",
        "district_id",
        frequency.alias("account_statement_frequency"),
        parse_date_code(F.col("date_code")).alias("account_creation_date"),
    )


def decode_transactions(raw: DataFrame) -> DataFrame:
    """Decode transactions and drop counterparty details. Keeps duplicates, so needs no shuffle."""
    return raw.select(
        "trans_id",
        "account_id",
        parse_date_code(F.col("date_code")).alias("transaction_date"),
        decode(F.col("type_code"), codes.TRANSACTION_TYPES).alias("transaction_type"),
        decode(F.col("operation"), codes.TRANSACTION_OPERATIONS).alias(
            "transaction_operation"
        ),
        F.col("amount").alias("transaction_amount"),
        F.col("balance").alias("account_balance_after_transaction"),
        decode(F.col("k_symbol"), codes.PAYMENT_PURPOSES).alias("k_symbol"),
    )


def transactions(raw: DataFrame, *columns: str) -> DataFrame:
    """Decode and deduplicate transactions. Pass ``columns`` to prune the rest before the shuffle."""
    decoded = decode_transactions(raw)
    projected = decoded.select("trans_id", *columns) if columns else decoded
    # Repartition first: duplicates are rare, so map-side deduplication would buffer a whole file.
    return spread(projected, raw.count(), "trans_id").distinct()


def loans(raw: DataFrame) -> DataFrame:
    loan_date = parse_date_code(F.col("date_code"))
    term_days = F.col("duration").cast("long") * DAYS_PER_LOAN_MONTH
    return raw.select(
        "loan_id",
        "account_id",
        loan_date.alias("loan_date"),
        F.col("amount").alias("loan_principal"),
        F.col("duration").alias("loan_tenor_months"),
        F.col("payments").alias("loan_monthly_installment"),
        decode(F.col("status"), codes.LOAN_STATUSES, default=None).alias("loan_status"),
        try_add_days(loan_date, term_days).alias("estimated_loan_end_date"),
    )


def cards(raw: DataFrame) -> DataFrame:
    return raw.select(
        "card_id",
        "disp_id",
        F.col("type_code").alias("card_type"),
        parse_date_code(F.substring("issued", 1, 6)).alias("card_issued_date"),
    )


def payment_orders(raw: DataFrame) -> DataFrame:
    return raw.select(
        "order_id",
        "account_id",
        F.col("bank_to").alias("order_bank_to"),
        F.col("account_to").alias("order_account_to"),
        F.col("amount").alias("order_amount"),
        decode(F.col("k_symbol"), codes.PAYMENT_PURPOSES).alias("k_symbol"),
    ).distinct()


def dispositions(raw: DataFrame) -> DataFrame:
    role = unicode_lower(F.col("type_code"))
    return raw.select("disp_id", "client_id", "account_id", role.alias("disp_type"))


def districts(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("a1").alias("district_id"),
        unicode_lower(F.col("a2")).alias("district_name"),
        unicode_lower(F.col("a3")).alias("region"),
        F.col("a4").alias("num_inhabitants"),
        F.col("a10").alias("ratio_urban"),
        F.col("a11").alias("average_salary"),
    )


def clients(raw: DataFrame) -> DataFrame:
    """Return clients without the birth number, which is PII that reveals age and sex."""
    return raw.select("client_id", "district_id")


class ExtractSpec(NamedTuple):
    """The output table name, cleaning function and date column of an extract.

    The values of ``private_columns`` must not be written anywhere.
    """

    table: str
    clean: Callable[[DataFrame], DataFrame]
    date_column: str | None = None
    private_columns: tuple[str, ...] = ()


EXTRACT_SPECS = {
    "bank_account": ExtractSpec("accounts", accounts, "account_creation_date"),
    "bank_card": ExtractSpec("cards", cards, "card_issued_date"),
    "bank_client": ExtractSpec("clients", clients, private_columns=("birth_number",)),
    "bank_disp": ExtractSpec("dispositions", dispositions),
    "bank_district": ExtractSpec("districts", districts),
    "bank_loan": ExtractSpec("loans", loans, "loan_date"),
    "bank_order": ExtractSpec("payment_orders", payment_orders),
    "bank_trans": ExtractSpec("transactions", transactions, "transaction_date"),
}
