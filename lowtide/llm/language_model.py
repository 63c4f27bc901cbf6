"""Score texts with a class-based bigram language model (Brown et al., 1992).

    P(word | previous word) = P(class | previous class) * P(word | class)

Exact counts of all training words are stored in a vocabulary table that grows with the corpus.
Exchange clustering assigns a class to every word that occurs at least ``min_count`` times. Rarer
words share the unknown word's class. The end-of-text token, which also serves as the start token
of the next text, has its own class.

Scoring takes two passes. The first looks up frequent ("listed") words in a size-bounded broadcast
and treats all other words as unknown. The second joins those words with the vocabulary table and
corrects the scores using their actual counts and classes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowtide.llm.batches import (
    BATCH_BYTES,
    TextSplits,
    build_list_array,
    map_text_batches,
    apply_text_kernel,
    segment_sums,
    split_words,
)
from lowtide.llm.corpus import stage_and_clean_shuffle
from lowtide.llm.word_classes import (
    NEIGHBOURS_SCHEMA,
    WordShards,
    count_neighbours,
    run_exchange_clustering,
)
from lowtide.operators.lookups import is_frequent
from lowtide.operators.salting import SaltingPlan
from lowtide.operators.scans import add_row_numbers
from lowtide.sources.scratch import stage

# Special token IDs, which precede those of the listed words. Each is also the token's class ID.
END, UNLISTED = 0, 1
N_SPECIAL_TOKENS = 2
MAX_LISTED_WORD_BYTES = 64


@dataclass(frozen=True)
class ClassModelSettings:
    """Training settings for the class-based model.

    Words that occur at least ``min_count`` times are clustered into ``n_classes`` classes.
    ``added_count`` is the additive smoothing constant for emissions. ``broadcast_words`` limits
    the number of words broadcast to executors and does not affect classes or scores.
    """

    n_classes: int = 64
    min_count: int = 10
    sweeps: int = 10
    added_count: float = 0.1
    broadcast_words: int = 300_000


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based bigram model.

    ``counts`` and ``classes`` are indexed by token ID: special tokens, then ``listed_words``.
    ``other_words`` holds the rest of the vocabulary as ``word``, its count ``n`` and its ``class``.
    ``other_mass`` is the sum of those words' smoothed counts per class.
    """

    listed_words: pa.Array
    counts: np.ndarray
    classes: np.ndarray
    class_pairs: np.ndarray
    other_words: DataFrame
    other_mass: np.ndarray
    n_tokens: int
    n_distinct: int
    added_count: float

    @property
    def total_mass(self) -> float:
        """Sum of the smoothed counts of all tokens, including the unknown word."""
        return self.n_tokens + self.added_count * (self.n_distinct + 1)

    @property
    def class_mass(self) -> np.ndarray:
        mass = np.bincount(
            self.classes, self.counts + self.added_count, len(self.class_pairs)
        )
        return mass + self.other_mass

    @property
    def emissions(self) -> np.ndarray:
        """P(token | class). The ``UNLISTED`` entry is the probability of the unknown word."""
        return (self.counts + self.added_count) / self.class_mass[self.classes]

    @property
    def transitions(self) -> np.ndarray:
        """P(class | previous class), with Witten-Bell smoothing towards the class priors."""
        pairs, mass = self.class_pairs, self.class_mass
        n_successors = np.maximum(np.count_nonzero(pairs, axis=1, keepdims=True), 1)
        return (pairs + n_successors * mass / mass.sum()) / (
            pairs.sum(axis=1, keepdims=True) + n_successors
        )


def fit_class_model(
    documents: DataFrame, settings: ClassModelSettings = ClassModelSettings()
) -> ClassModel:
    """Fit the model on the full ``text`` of each row, without deduplicating rows.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated by an end token. A null or
    empty text has only the end token. If the input is empty, the model treats every token as
    unknown.
    """
    vocabulary = stage_and_clean_shuffle(
        map_text_batches(documents, _count_words, "word string, n bigint")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    n_distinct, n_tokens, n_end_tokens = vocabulary.agg(
        F.count("*"), F.sum("n"), F.sum(F.when(F.isnull("word"), F.col("n")))
    ).first()
    is_short = F.octet_length("word") <= MAX_LISTED_WORD_BYTES
    is_listed = is_short & is_frequent(
        vocabulary.where(is_short), "n", settings.broadcast_words
    )
    words = vocabulary.where(F.isnotnull("word"))
    n_classes = N_SPECIAL_TOKENS + settings.n_classes
    is_clustered = F.col("n") >= settings.min_count

    indexed_words, n_token_ids = _index_words_by_frequency(words.where(is_clustered))
    shards = WordShards.fit(
        documents.sparkSession,
        n_token_ids,
        n_tokens or 0,
        N_SPECIAL_TOKENS + settings.broadcast_words,
    )
    bigram_counts = _count_bigrams(documents, indexed_words, is_listed, shards)
    classes, class_pairs = run_exchange_clustering(
        bigram_counts, shards, n_classes, N_SPECIAL_TOKENS, settings.sweeps
    )
    word_classes = stage(
        indexed_words.join(classes, "number").drop("number")
    ).unionByName(words.where(~is_clustered).withColumn("class", F.lit(UNLISTED)))

    listed = word_classes.where(is_listed).toArrow()
    listed = listed.sort_by([("n", "descending"), ("word", "ascending")])
    other_words = word_classes.where(~is_listed)
    other_mass = np.zeros(n_classes)
    for class_id, n_occurrences, n_words in (
        other_words.groupBy("class").agg(F.sum("n"), F.count("*")).collect()
    ):
        other_mass[class_id] = n_occurrences + settings.added_count * n_words
    return ClassModel(
        listed_words=listed["word"].combine_chunks(),
        counts=np.r_[n_end_tokens or 0, 0, listed["n"].to_numpy()],
        classes=np.r_[END, UNLISTED, listed["class"].to_numpy()],
        class_pairs=class_pairs,
        other_words=other_words,
        other_mass=other_mass,
        n_tokens=n_tokens or 0,
        n_distinct=n_distinct,
        added_count=settings.added_count,
    )


def score_texts(documents: DataFrame, model: ClassModel) -> DataFrame:
    """Score each row of ``doc_id`` and ``text``, including rows with duplicate or null IDs.

    ``score`` is the log10 probability of the full text and ``perplexity`` is the inverse
    probability per token. ``base_score`` is the log10 probability under a unigram model with the
    same counts. ``n_known`` is how many of the ``n_tokens`` were seen in training. Null texts are
    treated as empty, and extra columns are ignored.
    """
    unigrams = (model.counts + model.added_count) / model.total_mass
    # Transitions into empty classes are never used, so substitute 1 to avoid log(0).
    transitions = np.log10(np.where(model.class_mass > 0, model.transitions, 1))
    broadcast_tables = documents.sparkSession.sparkContext.broadcast(
        {
            "listed_words": model.listed_words,
            "is_known": model.counts > 0,
            "classes": model.classes,
            "unigrams": np.log10(unigrams),
            "emissions": np.log10(model.emissions),
            "transitions": transitions,
        }
    )
    first_pass = apply_text_kernel(
        lambda texts: _compute_scores(texts, **broadcast_tables.value),
        "n_tokens bigint, n_known bigint, base_score double, score double, "
        "unlisted array<struct<word string, place int, before int, after int>>",
        BATCH_BYTES,
    )
    scored = stage(
        documents.select("doc_id", first_pass.alias("scores")).select(
            F.monotonically_increasing_id().alias("row_no"), "doc_id", "scores.*"
        )
    )
    # Log ratio of a word's smoothed count to the unknown word's. It applies to both models.
    count_correction = F.log10(F.col("n") + model.added_count) - math.log10(
        model.added_count
    )
    unlisted = scored.select("row_no", F.inline("unlisted"))
    class_context = F.when(
        F.col("class") != UNLISTED, F.struct("place", "before", "class", "after")
    )
    corrections = (
        SaltingPlan.from_counts(model.other_words, "word", "n")
        .join(unlisted, model.other_words, "row_no")
        .groupBy("row_no")
        .agg(
            F.count("*").alias("n_found"),
            F.sum(count_correction).alias("worth"),
            F.sort_array(F.collect_list(class_context)).alias("classed"),
        )
        .withColumn(
            "class_worth",
            _class_score_correction("classed", transitions, model.class_mass),
        )
    )
    score = F.col("score") + F.zeroifnull("worth") + F.zeroifnull("class_worth")
    return scored.join(corrections, "row_no", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("n_found")).alias("n_known"),
        (F.col("base_score") + F.zeroifnull("worth")).alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _split_lowercase_words(texts: pa.Array) -> TextSplits:
    return split_words(pc.ascii_lower(texts))


def _count_words(texts: pa.Array):
    """Count word occurrences in a batch. End tokens are counted under a null word."""
    words, counts = pc.value_counts(_split_lowercase_words(texts).values).flatten()
    return {
        "word": pa.concat_arrays([words, pa.nulls(1, words.type)]),
        "n": np.append(counts, len(texts)),
    }


def _to_token_ids(words: TextSplits, listed_words: pa.Array) -> np.ndarray:
    """Convert a batch of words to token IDs, appending ``END`` to each text.

    The result ends with ``END``, so rolling it by one gives each token's predecessor.
    """
    word_indices = (
        pc.index_in(words.values, listed_words)
        .fill_null(UNLISTED - N_SPECIAL_TOKENS)
        .to_numpy()
    )
    return np.insert(word_indices + N_SPECIAL_TOKENS, np.cumsum(words.counts), END)


def _index_words_by_frequency(words: DataFrame) -> tuple[DataFrame, int]:
    """Return the words with IDs in ``number``, most frequent first, and the next unused ID."""
    n_words = words.count()
    with_sort_key = words.withColumn("rarity", -F.col("n"))
    ranked = add_row_numbers(with_sort_key, [], ["rarity", "word"], "rank", n_words)
    token_id = (F.col("rank") - 1 + N_SPECIAL_TOKENS).alias("number")
    return stage(ranked.select("word", "n", token_id)), N_SPECIAL_TOKENS + n_words


def _count_bigrams(
    documents: DataFrame,
    indexed_words: DataFrame,
    is_listed: Column,
    shards: WordShards,
) -> DataFrame:
    """Count the bigrams of all texts, mapping words not in ``indexed_words`` to ``UNLISTED``.

    Each batch of texts is dictionary-encoded and staged. Listed words get their token IDs from a
    broadcast lookup, and the rest from a join with one row per batch and distinct word.
    """
    listed = indexed_words.where(is_listed).select("word", "number").toArrow()
    lookup = documents.sparkSession.sparkContext.broadcast(listed)

    def encode_batch(texts: pa.Array):
        words = _split_lowercase_words(texts)
        encoded = pc.dictionary_encode(words.values)
        dictionary = encoded.dictionary
        codes = np.insert(
            encoded.indices.to_numpy(), np.cumsum(words.counts), len(dictionary)
        )
        token_ids = lookup.value["number"].take(
            pc.index_in(dictionary, lookup.value["word"])
        )
        token_ids = token_ids.combine_chunks()
        unlisted = dictionary.filter(token_ids.is_null())
        return {
            "n_bytes": [codes.nbytes],
            "codes": [pa.compress(codes.tobytes(), "zstd", asbytes=True)],
            "numbers": build_list_array(token_ids.cast(pa.int32()), [len(token_ids)]),
            "unlisted": build_list_array(unlisted, [len(unlisted)]),
        }

    def decode_and_count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n_bytes, codes, listed_ids, matches in zip(*batch.columns):
                token_ids = np.append(
                    listed_ids.values.fill_null(UNLISTED), END
                ).astype(np.int64)
                if matches.is_valid:
                    positions, matched_ids = (
                        field.to_numpy() for field in matches.values.flatten()
                    )
                    token_ids[np.flatnonzero(token_ids == UNLISTED)[positions]] = (
                        matched_ids
                    )
                data = pa.decompress(codes.as_buffer(), n_bytes.as_py(), "zstd")
                tokens = token_ids[np.frombuffer(data, np.int32)]
                yield count_neighbours(np.roll(tokens, 1), tokens, shards)

    schema = "n_bytes bigint, codes binary, numbers array<int>, unlisted array<string>"
    encoded_batches = map_text_batches(documents, encode_batch, schema)
    encoded_batches = stage(
        encoded_batches.withColumn("batch_no", F.monotonically_increasing_id())
    )
    unlisted_ids = (
        encoded_batches.select(
            "batch_no", F.posexplode("unlisted").alias("place", "word")
        )
        .join(indexed_words.where(~is_listed), "word")
        .groupBy("batch_no")
        .agg(F.collect_list(F.struct("place", "number")).alias("found"))
    )
    joined = encoded_batches.join(unlisted_ids, "batch_no", "left").select(
        "n_bytes", "codes", "numbers", "found"
    )
    return joined.mapInArrow(decode_and_count, NEIGHBOURS_SCHEMA)


def _compute_scores(
    texts: pa.Array, listed_words, is_known, classes, unigrams, emissions, transitions
):
    words = _split_lowercase_words(texts)
    tokens = _to_token_ids(words, listed_words)
    lengths = words.counts + 1
    class_ids = classes[tokens]
    is_unlisted = tokens[tokens != END] == UNLISTED
    log_probs = transitions[np.roll(class_ids, 1), class_ids] + emissions[tokens]
    positions = np.flatnonzero(tokens == UNLISTED).astype(np.int32)
    unlisted = pa.StructArray.from_arrays(
        [
            words.values.filter(is_unlisted),
            positions,
            class_ids[positions - 1],
            class_ids[positions + 1],
        ],
        ["word", "place", "before", "after"],
    )
    return {
        "n_tokens": lengths,
        "n_known": segment_sums(is_known[tokens], lengths),
        "base_score": segment_sums(unigrams[tokens], lengths, np.float64),
        "score": segment_sums(log_probs, lengths, np.float64),
        "unlisted": build_list_array(unlisted, segment_sums(is_unlisted, words.counts)),
    }


def _class_score_correction(
    words_col: str, transitions: np.ndarray, class_mass: np.ndarray
) -> Column:
    """Compute the score change from assigning actual classes to words first scored as unknown.

    ``words_col`` is an array sorted by position. Each element holds a word's position, the class
    assumed for the previous token, its own class and the class assumed for the next token.
    """

    def compute_correction(word_lists: pa.Array) -> pa.Array:
        row_indices = pc.list_parent_indices(word_lists).to_numpy()
        positions, left_class, word_class, right_class = (
            field.to_numpy() for field in word_lists.flatten().flatten()
        )
        # Correct the transition between two adjacent words only once, at the second word.
        is_second = (np.diff(row_indices, prepend=-1) == 0) & (
            np.diff(positions, prepend=0) == 1
        )
        actual_left_class = np.where(is_second, np.roll(word_class, 1), left_class)
        incoming = (
            transitions[actual_left_class, word_class]
            - transitions[left_class, UNLISTED]
        )
        outgoing = (
            transitions[word_class, right_class] - transitions[UNLISTED, right_class]
        ) * ~np.roll(is_second, -1)
        emission = np.log10(class_mass[UNLISTED] / class_mass[word_class])
        return pa.array(
            np.bincount(row_indices, incoming + outgoing + emission, len(word_lists)),
            pa.float64(),
        )

    return F.arrow_udf(compute_correction, "double")(words_col)
