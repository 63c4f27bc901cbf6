"""Generate possibly overlapping PII candidate spans and extract features to classify them."""

from __future__ import annotations

from collections.abc import Callable
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from lowtide.functions.arrays import constant_array, let
from lowtide.llm.pii.offsets import chunk_text, slice_chunked_text, prefix_scan

CONTEXT_CHARS = 40
OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Keywords that typically precede each kind of PII. Kinds are reported in this order.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write", "correo", "courriel"),
    "ip": ("ip", "host", "server", "address", "client", "login"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "iban": ("iban", "account", "transfer", "konto", "compte", "cuenta"),
    "ssn": ("ssn", "social security", "taxpayer"),
    "secret": ("token", "key", "secret", "password", "bearer"),
}
PII_KINDS = tuple(CONTEXT_KEYWORDS)
# Preceding keywords and trailing units that suggest a number is not PII.
NEGATIVE_KEYWORDS = (
    "order",
    "invoice",
    "tracking",
    "serial",
    "isbn",
    "version",
    "build",
    "commit",
    "checksum",
    "sha256",
    "total",
    "population",
    "timestamp",
)
UNITS = ("usd", "eur", "km", "kg", "ms", "bytes", "people", "views")


def _count_matches(value: Column, pattern: str) -> Column:
    return F.regexp_count(value, F.lit(pattern))


def _has_digit_count(value: Column, min_digits: int, max_digits: int) -> Column:
    return _count_matches(value, "[0-9]").between(min_digits, max_digits)


def _has_ipv4_octets(value: Column) -> Column:
    return value.rlike(rf"\A{OCTET_PATTERN}(?:\W++{OCTET_PATTERN}){{3}}\z")


def _passes_luhn_check(value: Column, fewest_digits: int = 16) -> Column:
    """Check that the value has ``fewest_digits`` to 19 digits and a valid Luhn checksum.

    The checksum doubles every second digit from the right and sums the resulting digits.
    """
    digits = F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)).cast(
        "array<int>"
    )
    terms = F.transform(
        digits,
        lambda digit, i: digit + i % 2 * (digit - F.when(digit > 4, 9).otherwise(0)),
    )
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return _has_digit_count(value, fewest_digits, 19) & (checksum % 10 == 0)


class CandidatePattern(NamedTuple):
    """A regex for one PII kind. Matches that pass ``is_certain`` are always redacted."""

    kind: str
    pattern: str
    is_certain: Callable[[Column], Column] | None = None


# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows on very
# long words.
CANDIDATE_PATTERNS = (
    CandidatePattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    CandidatePattern("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_ipv4_octets),
    CandidatePattern("card", r"[0-9](?:[ -]?[0-9])++", _passes_luhn_check),
    CandidatePattern(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: _has_digit_count(value, 8, 15),
    ),
    CandidatePattern(
        "email",
        r"(?iU)(?<![\w.%+-])[\w.%+-]++ ?(?:@|[\[(]at[\])]) ?[\w-]++"
        r"(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\w-]++)++",
    ),
    CandidatePattern(
        "email", r"(?iU)(?<![\w.%+-])[\w.%+-]++ at [\w.-]++(?: dot [\w-]++)++"
    ),
    CandidatePattern(
        "ip", r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\]|\(\.\))[0-9]{1,3}){3}(?![0-9])"
    ),
    CandidatePattern(
        "ip",
        r"(?i)(?<![\w:])(?=[a-f:]{0,39}[0-9])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}(?![\w:])",
    ),
    CandidatePattern("card", r"(?<![0-9])(?:[0-9]{4}[ .-]?){3}[0-9]{1,4}(?![0-9])"),
    CandidatePattern("card", r"(?<![0-9])(?:[0-9]{4}[ .-]){3}[0-9]{4}(?![ .-]?[0-9])"),
    CandidatePattern(
        "card", r"(?<![0-9])[0-9]{4}[ .-][0-9]{6}[ .-][0-9]{4,5}(?![0-9])"
    ),
    CandidatePattern(
        "phone",
        r"(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])"
        r"[0-9]{3,4}[ .-]?[0-9]{3,5}(?![0-9])",
    ),
    CandidatePattern("phone", r"(?<![\w+])\+?[0-9](?:[ .-]?[0-9]){6,14}(?!\w)"),
    CandidatePattern(
        "iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b"
    ),
    CandidatePattern("ssn", r"(?<![\w-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])"),
    CandidatePattern("secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{20,}+=*+"),
)
# Every candidate pattern requires one of these, so texts without any are scanned only once.
PREFILTER_PATTERN = r"[0-9@\])]| (?i:dot) "


def candidates(text: Column) -> Column:
    """Return all matches with ``kind``, ``start``, ``end``, ``is_certain`` and ``features``."""

    def extract_matches(candidate_pattern: CandidatePattern) -> Column:
        matches = F.regexp_extract_all(text, F.lit(candidate_pattern.pattern), 0)
        return let(
            matches,
            lambda values: F.struct(
                values.alias("values"),
                F.when(
                    F.size(values) > 0, F.split(text, candidate_pattern.pattern)
                ).alias("gaps"),
            ),
        )

    spans = F.flatten(
        F.transform(F.array(*map(extract_matches, CANDIDATE_PATTERNS)), _locate_matches)
    )
    with_features = let(
        chunk_text(text),
        lambda chunks: F.transform(spans, _make_feature_extractor(chunks)),
    )
    return F.when(text.rlike(PREFILTER_PATTERN), with_features).otherwise(F.array())


def _locate_matches(found: Column, generator_no: Column) -> Column:
    """Compute each match's offsets from the cumulative lengths of the gaps and matches."""
    values, gaps = found["values"], found["gaps"]
    strides = F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value))
    return F.zip_with(
        values,
        prefix_scan(strides, add),
        lambda value, end: F.struct(
            generator_no.alias("generator_no"),
            constant_array([pattern.kind for pattern in CANDIDATE_PATTERNS], "string")[
                generator_no
            ].alias("kind"),
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        ),
    )


def _make_feature_extractor(chunks: Column) -> Callable[[Column], Column]:
    def extract_features(match: Column) -> Column:
        kind, start, end, value = (
            match[name] for name in ("kind", "start", "end", "value")
        )
        left_context = slice_chunked_text(
            chunks, F.greatest(start - CONTEXT_CHARS, F.lit(0)), start
        )
        right_context = slice_chunked_text(chunks, end, end + CONTEXT_CHARS)
        features = F.concat(
            _to_double_array([match["generator_no"], *_format_features(value)]),
            let(
                left_context,
                lambda text: _to_double_array(_left_context_features(kind, text)),
            ),
            let(
                right_context,
                lambda text: _to_double_array(_right_context_features(text)),
            ),
        )
        certainty_checks = [
            F.when(match["generator_no"] == i, pattern.is_certain(value))
            for i, pattern in enumerate(CANDIDATE_PATTERNS)
            if pattern.is_certain
        ]
        return F.struct(
            kind.alias("kind"),
            start.alias("start"),
            end.alias("end"),
            F.coalesce(*certainty_checks, F.lit(False)).alias("is_certain"),
            features.alias("features"),
        )

    return extract_features


def _to_double_array(features: list[Column]) -> Column:
    return F.array(*[feature.cast("double") for feature in features])


def _format_features(value: Column) -> list[Column]:
    count_patterns = (
        "[0-9]",
        "[0-9]+",
        "[A-Z]",
        "[g-z]",
        " ",
        r"\.",
        "-",
        ":",
        "/",
        r"[\[(]",
        "@",
    )
    flag_patterns = (
        r"\A\+",
        r"\A0",
        r"[0-9]{4}\z",
        r"\A[a-z]{2,4}[_-]",
        r"\b(?:19|20)[0-9]{2}\b",
    )
    return [
        F.length(value),
        *[_count_matches(value, pattern) for pattern in count_patterns],
        *[value.rlike(pattern) for pattern in flag_patterns],
        _has_ipv4_octets(value),
        _passes_luhn_check(value, fewest_digits=13),
    ]


def _left_context_features(kind: Column, text: Column) -> list[Column]:
    def has_nearby_keyword(keywords: tuple[str, ...]) -> Column:
        return text.rlike(
            rf"(?iU)(?<!\p{{L}})(?:{'|'.join(keywords)})(?!\p{{L}})[^0-9\n]{{0,20}}\z"
        )

    return [
        F.coalesce(
            *[
                F.when(kind == pii_kind, has_nearby_keyword(keywords))
                for pii_kind, keywords in CONTEXT_KEYWORDS.items()
            ]
        ),
        has_nearby_keyword(NEGATIVE_KEYWORDS),
        text.rlike(r"""[=:] ?["']?\z"""),
        text.rlike(r"\w[.,/-]?\z"),
        text.rlike(r"[0-9] \z"),
    ]


def _right_context_features(text: Column) -> list[Column]:
    patterns = (rf"(?i)\A (?:{'|'.join(UNITS)})\b", r"\A[.,/-]?\w", r"\A [0-9]")
    return [text.rlike(pattern) for pattern in patterns]
