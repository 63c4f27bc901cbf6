"""Synthetic annotated sentences for bootstrapping a model when no labelled data is available.

The templates define the default policy: which formats are PII on their own, which only after a
context keyword, and which never. All values are randomly generated, not real personal data.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lowtide.functions.arrays import constant_array
from lowtide.llm.pii.candidates import (
    CONTEXT_KEYWORDS,
    NEGATIVE_KEYWORDS,
    PII_KINDS,
    UNITS,
)

# Each placeholder in a template is replaced with a random character from its alphabet.
PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": string.digits + "abcdef",
    "*": string.digits + string.ascii_letters,
}

ALWAYS_PII_TEMPLATES = {
    "email": (
        "~~~~ [at] ~~~~~~ [dot] com",
        "~~~.~~~~~(at)~~~~~.org",
        "~~~~~## at ~~~~~~~ dot net",
        "~~~~ @ ~~~~~.com",
        "~~é~~@~~ü~~~.de",
    ),
    "ip": (
        "1##[.]##[.]1##[.]#",
        "2001:db8:%%%%::%%%:%%%%",
        "2a0#:%%%%:%%%:%%:%%%%:%%%%:%%%:%%%%",
    ),
    "card": ("4### #### #### ####", "5###-####-####-####", "37## ###### #####"),
    "phone": ("(###) ###-####", "+1 (###) ###-####", "+## ### #### ####"),
    "iban": ("DE## #### #### #### #### ##", "GB##^^^^##############"),
    "secret": (
        "sk-#*******************************",
        "ghp_#***********************************",
    ),
}
DEFAULT_PII_TEMPLATES = {
    "card": ("####.####.####.####",),
    "phone": (
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0# ## ## ## ##",
        "0###/#######",
    ),
    "ssn": ("###-##-####",),
    "iban": ("FR#########################",),
}
KEYWORD_DEPENDENT_PII_TEMPLATES = {
    "card": ("3##############", "4############", "################"),
    "phone": ("##########", "###-####", "### ### ####", "0##########"),
    "ssn": ("#########", "### ## ####"),
    "secret": (
        "#" + "%" * 31,
        "%" * 39 + "#",
        "#" + "%" * 63,
        "*" * 23 + "#",
        "#" + "*" * 39,
    ),
}
NON_PII_TEMPLATES = (
    "20##-0#-1#",
    "1#.0#.19##",
    "19##-20##",
    "1#:3#:4#",
    "###.###.###",
    "# ### ###",
    "#.################",
    "4##.###.7##.###",
    "978-#-##-######-#",
    "## ## ### # ## ###",
    "####",
    "##",
    "#" * 22,
    "~~~~-~~~~~~-~~~-20##-~~~~~",
    "~~~/~~~~~~/####/~~~~~~~~",
    "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%",
)

PREFIXES = (
    "",
    "It was ",
    "as noted, ",
    "Wie gesagt.\n",
    "et puis ",
    "in 2019 ",
    "see (",
    "row 7 ",
)
CONNECTORS = (" ", ": ", " is ", " = ", ' = "', " number ", "=", " us on ")
SUFFIXES = (
    "",
    ".",
    " and so on",
    ", she said",
    ".\nThen",
    '" it reads',
    ") too",
    " 42",
    "!! ",
)

PLAIN, ANNOUNCED, EXCUSED, MEASURED = range(4)
EXAMPLES_PER_TASK = 4_000


def generate_seed_examples(
    spark: SparkSession, n_examples: int = 8_000, seed: int = 0
) -> DataFrame:
    """Generate rows of ``text`` and its PII ``spans``, each with one value in a random context."""

    def random_index(salt: str, size: Column | int, *extra_cols: Column) -> Column:
        return F.pmod(
            F.xxhash64("id", F.lit(f"{salt}{seed}"), *extra_cols), F.lit(size)
        ).cast("int")

    def random_choice(salt: str, options: Column | Sequence[str]) -> Column:
        options = (
            options
            if isinstance(options, Column)
            else constant_array(options, "string")
        )
        return options[random_index(salt, F.size(options))]

    def fill_placeholder(char: Column, i: Column) -> Column:
        replacements = [
            F.when(
                char == placeholder,
                F.lit(alphabet).substr(
                    random_index("", len(alphabet), i) + 1, F.lit(1)
                ),
            )
            for placeholder, alphabet in PLACEHOLDER_ALPHABETS.items()
        ]
        return F.coalesce(*replacements, char)

    spec_schema = (
        "struct<kind:string, marks:string, cues:array<string>, personal_in:array<int>>"
    )
    context, spec = F.col("setting"), F.col("format")
    keyword = F.when(context == ANNOUNCED, random_choice("cue", spec["cues"])).when(
        context == EXCUSED, random_choice("excuse", NEGATIVE_KEYWORDS)
    )
    unit = F.when(
        context == MEASURED, F.concat(F.lit(" "), random_choice("unit", UNITS))
    )
    parts = (
        spark.range(n_examples, numPartitions=n_examples // EXAMPLES_PER_TASK + 1)
        .withColumn(
            "format",
            random_choice(
                "format", constant_array(_build_template_specs(), spec_schema)
            ),
        )
        .withColumn("setting", random_index("setting", MEASURED + 1))
        .select(
            spec["kind"].alias("kind"),
            F.array_contains(spec["personal_in"], context).alias("is_personal"),
            F.concat_ws(
                "",
                random_choice("opening", PREFIXES),
                F.concat(keyword, random_choice("link", CONNECTORS)),
            ).alias("before"),
            F.array_join(
                F.transform(F.split(spec["marks"], ""), fill_placeholder), ""
            ).alias("value"),
            F.concat_ws("", unit, random_choice("closing", SUFFIXES)).alias("after"),
        )
    )
    start = F.length("before")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    return parts.select(
        F.concat("before", "value", "after").alias("text"),
        F.when(F.col("is_personal"), F.array(span)).otherwise(F.array()).alias("spans"),
    )


def _build_template_specs() -> list[dict]:
    policies = (
        (ALWAYS_PII_TEMPLATES, (PLAIN, ANNOUNCED, EXCUSED, MEASURED)),
        (DEFAULT_PII_TEMPLATES, (PLAIN, ANNOUNCED)),
        (KEYWORD_DEPENDENT_PII_TEMPLATES, (ANNOUNCED,)),
        ({None: NON_PII_TEMPLATES}, ()),
    )
    fallback_keywords = [CONTEXT_KEYWORDS[kind][0] for kind in PII_KINDS]
    return [
        {
            "kind": kind,
            "marks": template,
            "cues": CONTEXT_KEYWORDS.get(kind, fallback_keywords),
            "personal_in": pii_contexts,
        }
        for templates_by_kind, pii_contexts in policies
        for kind, templates in templates_by_kind.items()
        for template in templates
    ]
