"""Lookup tables for the bank's codes, and text normalisation."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mappings from the Czech codes in the extracts to the English labels in the cleaned tables.
STATEMENT_FREQUENCIES = {
    "POPLATEK MESICNE": "monthly",
    "POPLATEK TYDNE": "weekly",
    "POPLATEK PO OBRATU": "transaction",
}
LOAN_STATUSES = {
    "A": "paid_no_arrears",
    "B": "defaulted",
    "C": "running_no_arrears",
    "D": "running_with_arrears",
}
TRANSACTION_TYPES = {"PRIJEM": "inflow", "VYDAJ": "outflow", "VYBER": "withdrawal"}
TRANSACTION_OPERATIONS = {
    "VYBER KARTOU": "credit_card_withdrawal",
    "VYBER": "withdrawal",
    "VKLAD": "deposit",
    "PREVOD Z UCTU": "outgoing_transfer_to_bank",
    "PREVOD NA UCET": "incoming_transfer_from_bank",
}
PAYMENT_PURPOSES = {
    "POJISTNE": "insurance_payment",
    "SLUZBY": "payment_for_statement",
    "UROK": "interest_credited",
    "SANKC. UROK": "sanction_interest",
    "SIPO": "household_payment",
    "DUCHOD": "old_age_pension",
    "UVER": "loan_payment",
    "LEASING": "leasing_payment",
}


def decode(
    code: Column, mapping: Mapping[str, str], default: str | None = "unknown"
) -> Column:
    """Look up ``code`` in ``mapping`` by exact match, falling back to ``default``."""
    lookup = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
    return F.coalesce(F.try_element_at(lookup, code), F.lit(default))


def unicode_lower(text: Column) -> Column:
    """Lowercase text using Unicode rules, independent of the executor locale."""
    return F.lower(F.collate(text, "UNICODE")).cast("string collate UTF8_BINARY")
