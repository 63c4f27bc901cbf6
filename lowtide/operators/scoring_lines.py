"""Parse and format the scoring service's JSON Lines results and requests.

Malformed lines and instances are flagged rather than dropped, so that jobs can quarantine them.
Parsing is stateless and works on streaming DataFrames; deduplication is left to callers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowtide.functions.json_values import (
    parse_account_id,
    allow_duplicate_keys,
    parse_digits,
    get_array_elements,
    finite_number,
    get_json_field,
    parse_json_strict,
    parse_json_object,
)
from lowtide.operators.scans import rank_descending
from lowtide.sources.scratch import stage

PROBABILITY_COLUMNS = ("probability_negative", "probability_positive")

RESULT_SCHEMA = (
    "instance array<string>, "
    "prediction struct<probability_negative double, probability_positive double>"
)


def filter_result_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("file_name").contains("results"))


def filter_request_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("file_name").contains("requests"))


def _with_document(lines: DataFrame, document: Column) -> DataFrame:
    # Wrap in explode() so that the payload is parsed only once. With a plain column, predicate
    # pushdown would repeat the parse for every filter on a derived value.
    return lines.withColumn("document", F.explode(F.array(document)))


def parse_results(lines: DataFrame) -> DataFrame:
    """Parse each line's ``payload``, adding ``account_id``, both probabilities and ``is_valid``."""
    parsed_cols = {
        "account_id": parse_digits(F.get("document.instance", 0)),
        **{name: F.col("document.prediction")[name] for name in PROBABILITY_COLUMNS},
    }
    has_account_id, has_negative, has_positive = (
        F.col(name).isNotNull() for name in parsed_cols
    )
    documents = _with_document(
        lines, parse_json_object(F.col("payload"), RESULT_SCHEMA)
    )
    parsed_df = documents.withColumns(parsed_cols).drop("document")
    return parsed_df.withColumn(
        "is_valid", has_account_id & has_negative & has_positive
    )


def format_results(scored_df: DataFrame) -> DataFrame:
    """Format scored accounts and their ``features`` as ``instance`` and ``prediction`` columns."""
    feature_values = F.col("features").cast("array<string>")
    instance = F.array_prepend(feature_values, F.col("account_id").cast("string"))
    return scored_df.select(
        instance.alias("instance"), F.struct(*PROBABILITY_COLUMNS).alias("prediction")
    )


def get_latest_scores(results: DataFrame) -> DataFrame:
    """Return the latest result and the result count for each account, given valid results."""
    columns = ("line_id", "batch_name", "written_at", *PROBABILITY_COLUMNS)
    latest = F.max_by(F.struct(*columns), F.struct("written_at", "line_id"))
    return (
        results.groupBy("account_id")
        .agg(latest.alias("latest"), F.count("*").alias("n_scores"))
        .select("account_id", "latest.*", "n_scores")
    )


def rank_accounts(latest_scores: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rank scored accounts by their probability of distress, overall and within their district."""
    score_col = "probability_positive"
    enriched_df = latest_scores.select("account_id", "batch_name", score_col).join(
        accounts.select("account_id", "district_id"), "account_id", "left"
    )
    ranked_df = rank_descending(
        stage(enriched_df), [], score_col, "account_id", "risk_rank"
    )
    ranked_df = rank_descending(
        ranked_df, ["district_id"], score_col, "account_id", "district_rank"
    )
    has_district = F.col("district_id").isNotNull()
    return ranked_df.withColumn(
        "district_rank", F.when(has_district, F.col("district_rank"))
    )


def align_requests(
    lines: DataFrame,
    feature_names: Sequence[str],
    passthrough_cols: Sequence[str] = ("line_id",),
) -> DataFrame:
    """Explode requests into one row per instance, with values in the order of ``feature_names``.

    An instance is either an array of feature values, optionally prefixed with an account id, or an
    object keyed by feature name. A line without an array of instances produces one invalid row
    with a null ``instance_no``. For duplicate JSON keys, the last value is used.
    """
    allow_duplicate_keys(lines.sparkSession)
    requests = _with_document(lines, parse_json_strict(F.col("payload"))).select(
        *passthrough_cols,
        get_array_elements(get_json_field(F.col("document"), "$.instances")).alias(
            "instances"
        ),
    )
    instances = requests.where(~F.array_size("instances").eqNullSafe(0)).select(
        *passthrough_cols, F.posexplode_outer("instances").alias("position", "instance")
    )

    n_features = len(feature_names)
    instance = F.col("instance")
    elements = F.col("listed")
    has_id = F.array_size(elements) == n_features + 1
    values_by_name = F.array(
        *[get_json_field(instance, f'$["{name}"]') for name in feature_names]
    )
    values = (
        F.when(has_id, F.slice(elements, 2, n_features))
        .when(F.array_size(elements) == n_features, elements)
        .otherwise(values_by_name)
    )
    raw_account_id = F.when(has_id, F.get(elements, 0)).otherwise(
        get_json_field(instance, "$.account_id")
    )
    instances = (
        instances.withColumn("listed", get_array_elements(instance))
        .withColumns({"values": values, "identifier": raw_account_id})
        .withColumn("features", F.transform("values", finite_number))
    )

    valid_flags = F.zip_with(
        "values",
        "features",
        lambda raw, parsed: parsed.isNotNull() | F.is_variant_null(raw),
    )
    return instances.withColumn(
        "is_valid", F.forall(valid_flags, lambda is_valid: is_valid)
    ).select(
        *passthrough_cols,
        (F.col("position") + 1).alias("instance_no"),
        "is_valid",
        F.when(F.col("is_valid"), parse_account_id(F.col("identifier"))).alias(
            "account_id"
        ),
        F.when(F.col("is_valid"), F.col("features")).alias("features"),
    )
