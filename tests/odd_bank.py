"""A small banking dataset covering edge cases in the business rules.

All accounts, people, transactions and malformed lines are synthetic. The data is skewed: one
account has a third of the transactions, and one district has 40% of the accounts.
"""

from __future__ import annotations

import json
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from functools import cache
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lowtide.functions.feature_names import ARCHIVE_FEATURES, SERVING_FEATURES
from lowtide.sources.inputs import SCHEMAS, input_path

FIRST_DAY = date(1995, 1, 1)
N_DAYS = 900
N_ACCOUNTS = 40
SKEWED_ACCOUNT_ID = 7

INVALID_DATE_CODES = (
    None,
    "",
    " 960101",
    "960101 ",
    "960101\n",
    "1996-01-01",
    "970229",
    "961301",
)
INVALID_DATE_CODES += ("+60101", "96010", "９６０１０１", "960100", "960431")
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "sipo",
    "SIPO ",
    'say "a;b,c"',
    "back\\slash\\",
    "two\nlines",
    "\r\n",
)
EDGE_CASE_TEXTS += ('""', "null", "#hash", "\ttab", "ŽLUŤ", "long " * 500)


def format_date_code(day_offset: int) -> str:
    return (FIRST_DAY + timedelta(day_offset)).strftime("%y%m%d")


def write_rows(path: Path | str, table_name: str, rows: Sequence[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(directory: Path, rows_by_table: Mapping[str, Sequence[tuple]]) -> str:
    for table_name, rows in rows_by_table.items():
        write_rows(input_path(str(directory), table_name), table_name, rows)
    return str(directory)


@cache
def tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    choice = rng.choice
    amounts = (None, Decimal("0.00"), Decimal("-5.10"), Decimal("1200.55"))
    date_codes = (
        *INVALID_DATE_CODES,
        "961231",
        "970101",
        "680101",
        "690101",
        "000229",
        "950617",
    )
    roles = ("OWNER", "Disponent ", None, "MAJITELİ", "ΟΔΟΣ", "ŘÍDÍCÍ")
    loan_terms = (None, 0, -3, 12, 60, 2**31 - 1, -(2**31))
    orders = [
        (n, n, "AB", None, choice(amounts), choice(("SIPO", *EDGE_CASE_TEXTS)))
        for n in range(40)
    ]
    return {
        "bank_account": _generate_accounts(rng),
        "bank_trans": _generate_transactions(rng),
        "bank_card": [
            (
                n,
                n,
                choice(("gold", " Junior", None)),
                date_code and date_code + choice(("", " 00:00:00")),
            )
            for n, date_code in enumerate(date_codes)
        ],
        "bank_client": [
            (n, choice(("705101", None)), choice((1, 99, None))) for n in range(20)
        ],
        "bank_disp": [
            (
                n,
                choice((None, *range(30))),
                rng.randrange(N_ACCOUNTS + 5),
                choice(roles),
            )
            for n in range(70)
        ],
        "bank_district": [
            (
                n,
                name,
                "Jih ",
                population,
                1,
                2,
                3,
                4,
                5,
                40.5,
                9000,
                "?",
                None,
                100,
                "?",
                7,
            )
            for n, name, population in (
                (1, "ŽĎÁR", 100),
                (2, "ŽĎÁR", None),
                (3, None, 5),
            )
        ],
        "bank_loan": [
            (
                n,
                n,
                choice(date_codes),
                choice(amounts),
                choice(loan_terms),
                choice(amounts),
                choice((*"ABCDa", "A ", None)),
            )
            for n in range(200)
        ],
        "bank_order": orders + orders[:3],
        "feature_archive": _generate_archive(rng),
        "model_runs": _generate_runs(),
        "model_scores": _generate_scores(rng),
        "scoring_lines": _generate_lines(rng),
    }


def _generate_accounts(rng: random.Random) -> list[tuple]:
    creation_dates = {
        1: None,
        2: "970229",
        3: format_date_code(N_DAYS + 5),
        4: format_date_code(N_DAYS - 1),
        5: format_date_code(-400),
    }
    creation_dates[SKEWED_ACCOUNT_ID] = format_date_code(200)
    return [
        (
            account_id,
            rng.choice((1, 1, 1, 1, 2, 2, 3, 3, 99, None)),
            rng.choice(("POPLATEK MESICNE", "POPLATEK TYDNE", "poplatek tydne", None)),
            creation_dates.get(
                account_id, format_date_code(rng.choice((0, 3, 40, 90, 600)))
            ),
        )
        for account_id in range(N_ACCOUNTS)
    ]


def _generate_transactions(rng: random.Random) -> list[tuple]:
    """Generate transaction rows.

    Account 0 has no valid dates, and the last two account IDs are missing from the accounts table.
    """
    transactions = [(0, date_code, "PRIJEM", 100) for date_code in INVALID_DATE_CODES]
    transactions += [
        (SKEWED_ACCOUNT_ID, date_code, "PRIJEM", 100)
        for date_code in INVALID_DATE_CODES * 30
    ]
    for account_id in range(1, N_ACCOUNTS + 2):
        days = [
            rng.randrange(N_DAYS)
            for _ in range(1500 if account_id == SKEWED_ACCOUNT_ID else 130)
        ]
        days += [500] * 700 if account_id == SKEWED_ACCOUNT_ID else []
        balance_cents = 0
        decline_day = rng.choice((300, 480, 560, 700, N_DAYS, N_DAYS, N_DAYS))
        for day in sorted(days):
            # Track a target that drops below the balance floor to produce low-balance streaks of varying length.
            target_cents = (
                0 if day < 200 else 4_000_000 if day < decline_day else 1_980_000
            )
            flow = (
                target_cents
                - balance_cents
                + rng.choice((0, rng.randrange(-90_000, 90_000)))
            )
            balance_cents += flow
            type_code = (
                "VYDAJ" if flow < 0 else rng.choice(("PRIJEM", "VYBER", "vydaj", None))
            )
            transactions.append(
                (
                    account_id,
                    format_date_code(day),
                    type_code,
                    abs(flow) or rng.choice((0, None)),
                )
            )
    transactions.append((9, format_date_code(450), "VYDAJ", -250))
    rows = [
        (
            trans_id,
            account_id,
            date_code,
            type_code,
            rng.choice(("VKLAD", "VYBER KARTOU", "vklad", None)),
        )
        + (
            None if amount_cents is None else Decimal(amount_cents) / 100,
            Decimal("1.00"),
        )
        + (rng.choice(("UROK", "SANKC. UROK", *EDGE_CASE_TEXTS)), None, None)
        for trans_id, (account_id, date_code, type_code, amount_cents) in enumerate(
            transactions
        )
    ]
    rows += rng.sample(rows, 200)
    rng.shuffle(rows)
    return rows


def _generate_archive(rng: random.Random) -> list[tuple]:
    rows = []
    for account_id in range(120):
        values = [rng.lognormvariate(0, 1) - 0.5 for _ in ARCHIVE_FEATURES]
        values[1] = 2 * values[0] + values[2]
        values[3] = rng.choice((None, nan, inf, -inf, values[3], values[3]))
        values[4] = None if account_id < 12 else values[4]
        values[5], values[6], values[7] = 0.0, 0.1, None
        values[8] = values[8] if account_id < 3 else None
        values[9] = 3.0 if account_id < 3 else values[9]
        values[16] = rng.choice((0.0, -(2.0**-52), 1.0))
        rows.append((account_id, rng.choice((True, False, False, None)), *values))
    return rows


def _generate_runs() -> list[tuple]:
    std_feature = "f_f_end_of_day_balance__rolling_std_10_days_skew"
    count_feature = "f_f_n_transactions__rolling_median_300_days_median"
    flow_feature = "f_f_daily_amount_flow__rolling_kurt_3_days_sum"
    min_feature = "f_f_daily_amount_inflow__rolling_min_20_days_min"
    long_window_feature = "f_f_daily_amount_outflow__rolling_mean_9999_days_max"
    feature_names = [
        std_feature,
        None,
        count_feature,
        std_feature,
        flow_feature,
        f"{std_feature}_ratio_{min_feature}",
        f"{long_window_feature}_ratio_{count_feature}",
        "",
    ]
    feature_names += [
        std_feature + "\n",
        std_feature.upper(),
        std_feature.replace("10", "010"),
        "_ratio_".join([std_feature] * 3),
    ]
    run_time = datetime(1998, 3, 29, 12, 0, 0, 123456, UTC)
    return [
        (5, "distress", 0.7, 0.4, run_time, "random_forest", feature_names),
        (1, "distress", 0.9, None, run_time, "random_forest", []),
        (9, "distress", 0.95, 0.5, None, None, None),
        (
            2,
            "Distress",
            nan,
            0.5,
            run_time - timedelta(1),
            "random_forest",
            [flow_feature],
        ),
        (3, "Distress", 0.8, 0.5, run_time - timedelta(2), "random_forest", [None]),
        (4, "churn ", None, nan, None, "random_forest", [count_feature, count_feature]),
        (7, "churn", 0.6999, 0.1, None, "random_forest", [min_feature]),
    ]


def _generate_scores(rng: random.Random) -> list[tuple]:
    """Generate model score rows.

    Run 1 is large, run 2 has many ties, run 3 has a constant score, run 4 has a single class, and
    run 5 performs worse than chance.
    """
    rows = []
    for account_id in range(1500):
        run_id = rng.choice((1, 1, 1, 1, 1, 1, 2, 3, 4, 5))
        target = rng.random() < 0.3
        score = (rng.random() + 0.4 * target) / 1.4
        score = {2: round(score, 1), 3: 0.5, 5: float(not target)}.get(run_id, score)
        if rng.random() < 0.05:
            score = rng.choice((None, nan, -0.1, 1.5))
        fold = rng.choice(("train", "test") * 10 + ("TEST", None))
        rows.append(
            (
                account_id,
                run_id,
                fold,
                score,
                rng.choice((target and run_id != 4,) * 20 + (None,)),
            )
        )
    return rows + rows[:50] + [(1, 6, "test", 0.25, True), (1, 7, "train", 0.25, False)]


def _generate_lines(rng: random.Random) -> list[tuple]:
    def format_result(account_id, probability) -> str:
        prediction = {"probability_negative": 0.5, "probability_positive": probability}
        return json.dumps(
            {"prediction": prediction, "instance": [account_id, "1.5"], "more": 1}
        )

    results = [
        format_result(str(rng.randrange(45)), rng.choice((0.1, 0.25, 1, 7.5)))
        for _ in range(90)
    ]
    results += [
        format_result(account_id, 0.5)
        for account_id in (3, "007", "-3", " 3", "account_id", 2**63)
    ]
    results += [
        format_result(None, 0.5),
        format_result(3.5, 0.5),
        format_result(3, "0.5"),
        format_result(3, None),
    ]
    results += [
        format_result(3, 0.5)[:-1],
        format_result(3, 0.5) + "}",
        format_result(3, 0.5).upper(),
        None,
        "",
        "[]",
    ]
    results += [
        format_result(3, "NaN"),
        format_result([3], 0.5),
        format_result(3, 0.5).replace('"', "'"),
        "null",
    ]
    results += [
        f"[{format_result(3, 0.5)}]",
        format_result(3, 0.5).replace('"1.5"', '{"a": [1]}, null'),
    ]

    values = [float(number) for number in range(12)]
    features_by_name = dict(reversed(list(zip(SERVING_FEATURES, values))))
    instances = [
        values,
        ["17", *values],
        [17.5, *values],
        [None, "2e3", *values[2:]],
        features_by_name,
    ]
    instances += [
        {**features_by_name, "account_id": 4, "extra": "x"},
        dict(list(features_by_name.items())[1:]),
    ]
    instances += [
        [edge_case, *values[1:]]
        for edge_case in ("n/a", "NaN", True, [1], " 1", "1e999", "")
    ]
    instances += [values[1:], values + [1, 2], None, 5, "text", []]
    requests = [
        json.dumps({"instances": payload})
        for payload in (instances, [values], [], {}, None)
    ]
    requests += [requests[0][:-2], json.dumps({"Instances": [values]}), None, ""]

    file_lines = [("a.results-0.jsonl", line) for line in results]
    file_lines += [("a.requests-0.jsonl", line) for line in requests] + [
        ("a.RESULTS", results[0])
    ]
    rows = [
        (
            n,
            f"batch-{n % 2}",
            file_name,
            datetime(1998, 9, rng.randint(1, 3), tzinfo=UTC),
            line,
        )
        for n, (file_name, line) in enumerate(file_lines)
    ]
    return rows + rows[::2]
