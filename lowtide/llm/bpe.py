"""Distributed byte-level BPE tokenization using a table of distinct words.

Texts are split into words and aggregated so that each distinct word is tokenized only once. The
token ids are then mapped back to the word positions. Ids of common words are broadcast to avoid
hot join keys. Rare words are joined with the word table, grouped by document and merged into the
document's ``outline``: its varint-encoded common-word indices, about a third the size of the text.
Decoding looks up each id in a broadcast table of token bytes.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lowtide.llm.batches import (
    build_list_array,
    iter_block_slices,
    concat_bytes,
    limit_arrow_batch_size,
    map_text_batches,
    release_memory,
    segment_offsets,
    segment_sums,
)
from lowtide.llm.corpus import stage_and_clean_shuffle, sanitize_text
from lowtide.operators.lookups import is_frequent
from lowtide.operators.salting import SaltingPlan

MAX_COMMON_WORDS = 800_000
MAX_COMMON_WORD_BYTES = 32
OUTLINE_BLOCK_BYTES = DECODE_BLOCK_IDS = 1 << 20
SPLIT_BLOCK_BYTES = VARINT_BLOCK_NUMBERS = 1 << 18

# Unicode whitespace code points and their 1- to 3-byte UTF-8 encodings, used for suffix matching.
WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE_UTF8_SUFFIXES = [
    int.from_bytes(chr(code).encode()) for code in WHITESPACE_CODE_POINTS
]

# Bytes that map to themselves in a vocabulary. The rest map to consecutive code points from U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a ``tokenizers`` JSON file, in a form that can be sent to executors."""

    definition: str

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a local tokenizer file, resolving relative paths against ``TOKENIZER_DIR`` if set.

        Raises ``ValueError`` if the tokenizer's output for a word depends on the surrounding text.
        """
        config = json.loads(
            Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text("utf-8")
        )
        pre_tokenizer = config.get("pre_tokenizer") or {}
        model = config["model"]
        has_cross_word_tokens = any(
            token["lstrip"] or token["rstrip"] or re.search(r"[\s.,]", token["content"])
            for token in config["added_tokens"]
        )
        if (
            (model.get("type", "BPE"), pre_tokenizer.get("type"))
            != ("BPE", "ByteLevel")
            or pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True)
            or config.get("normalizer")
            or model.get("dropout")
            or has_cross_word_tokens
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        return cls(json.dumps(config | {"truncation": None, "padding": None}))

    def pieces(self) -> dict[int, bytes]:
        """Return a mapping from token id to token bytes."""
        config = json.loads(self.definition)
        non_printable_bytes = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        code_point_to_byte = dict(enumerate(non_printable_bytes, start=0x100))
        return {
            token_id: piece.translate(code_point_to_byte).encode("latin-1")
            for piece, token_id in config["model"]["vocab"].items()
        } | {token["id"]: token["content"].encode() for token in config["added_tokens"]}


def split_for_tokenizer(texts: pa.Array) -> pa.ListArray:
    """Split each text into words that tokenize the same in isolation as in context.

    Splits occur only where the byte-level pre-tokenizer always ends a token: before a space or
    newline not preceded by whitespace, between a letter and a period or comma, and between such a
    newline and a letter. The tokenizer splits the words further using its own character tables.
    """
    return pa.concat_arrays(
        [
            _split_block(texts[block])
            for block in iter_block_slices(texts, SPLIT_BLOCK_BYTES)
        ]
    )


def _split_block(texts: pa.Array) -> pa.ListArray:
    data = np.frombuffer(concat_bytes(texts) + bytes(3), np.uint8)
    is_letter = np.isin(np.arange(256), list(string.ascii_letters.encode()))
    is_boundary = np.zeros(len(data), bool)

    separators = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    is_boundary[separators], suffix = True, np.zeros(len(separators), np.int32)
    for lookback in range(3):
        suffix |= data[separators - lookback - 1].astype(np.int32) << 8 * lookback
        is_boundary[separators[np.isin(suffix, WHITESPACE_UTF8_SUFFIXES)]] = False
        is_continuation = suffix >> 8 * lookback + 6 == 0b10
        separators = separators[is_continuation]
        suffix = suffix[is_continuation]
    line_starts = np.flatnonzero(is_boundary & (data == ord("\n"))) + 1
    is_boundary[line_starts] = is_letter[data[line_starts]]
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_boundary[punctuation] = is_letter[data[punctuation - 1]]

    text_offsets = np.r_[0, np.cumsum(pc.binary_length(texts))]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return build_list_array(words, np.diff(word_offsets.searchsorted(text_offsets)))


def build_word_table(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct ``word`` with its count ``n`` and its varint-encoded token ``ids``."""
    tokenizer_json = vocabulary.definition

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Tokenizer.from_str(tokenizer_json).encode
        for batch in batches:
            ids = [
                encode(word, add_special_tokens=False).ids
                for word in batch["word"].to_pylist()
            ]
            yield batch.append_column(
                "ids", _encode_varints(pa.array(ids, pa.list_(pa.int32())))
            )
        del encode
        release_memory()

    def count_words(texts: pa.Array):
        words, counts = pc.value_counts(split_for_tokenizer(texts).values).flatten()
        release_memory()
        return {"word": words, "n": counts}

    word_counts = map_text_batches(documents, count_words, "word string, n bigint")
    word_counts = word_counts.groupBy("word").agg(F.sum("n").alias("n"))
    return word_counts.mapInArrow(encode_words, "word string, n bigint, ids binary")


def encode_texts(
    documents: DataFrame,
    vocabulary: Vocabulary,
    max_common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Tokenize the full ``text`` of each document, returning ``doc_id`` and token ``ids``.

    The ids match the tokenizer's output with ``add_special_tokens=False``; special tokens that
    appear in the text are encoded as their ids. Returns one row per input row, even for duplicate
    or null ``doc_id`` values. Null text yields an empty list, and other columns are ignored.
    ``max_common_words`` limits the broadcast size and does not affect the result.
    """
    sc = documents.sparkSession.sparkContext
    word_table = stage_and_clean_shuffle(build_word_table(documents, vocabulary))
    is_short = F.octet_length("word") <= MAX_COMMON_WORD_BYTES
    is_common = is_short & is_frequent(
        word_table.where(is_short), "n", max_common_words
    )
    common_table = (
        word_table.where(is_common)
        .toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])
    )
    broadcast_words = sc.broadcast(common_table["word"].combine_chunks())
    broadcast_ids = sc.broadcast(_decode_varints(common_table["ids"].combine_chunks()))

    join_keys = {"id_hash": F.hash("doc_id"), "text_hash": F.xxhash64("text")}
    texts_df = documents.select("doc_id", sanitize_text().alias("text")).withColumns(
        join_keys
    )

    def split_and_index(texts: pa.Array) -> tuple[pa.ListArray, pa.Array]:
        word_lists = split_for_tokenizer(texts)
        word_indices = pc.index_in(word_lists.values, broadcast_words.value)
        release_memory()
        return word_lists, word_indices

    def find_rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _extract_rare_words(
                batch.drop_columns("text"), *split_and_index(batch["text"])
            )
            for batch in batches
        )

    @F.arrow_udf("binary")
    def encode_word_indices(texts: pa.Array) -> pa.Array:
        word_lists, word_indices = split_and_index(texts)
        return _encode_varints(
            build_list_array(word_indices.fill_null(0), word_lists.value_lengths())
        )

    @F.arrow_udf("array<int>")
    def assemble_ids(encoded_indices: pa.Array, rare_words: pa.Array) -> pa.Array:
        blocks = iter_block_slices(encoded_indices, OUTLINE_BLOCK_BYTES)
        chunks = [
            _assemble_token_ids(
                encoded_indices[block], rare_words[block], broadcast_ids.value
            )
            for block in blocks
        ]
        release_memory()
        return pa.concat_arrays(chunks)

    rare_occurrences = texts_df.drop("doc_id").mapInArrow(
        find_rare_words, "id_hash int, text_hash bigint, position int, word string"
    )
    rare_word_table = word_table.where(~is_common)
    rare_words_by_doc = stage_and_clean_shuffle(
        SaltingPlan.from_counts(rare_word_table, "word", "n")
        .join(rare_occurrences, rare_word_table, "id_hash")
        .select(*join_keys, "position", "ids")
        # Each task has few words per document, so map-side aggregation would only add overhead.
        .repartition(*join_keys)
        .groupBy(*join_keys)
        .agg(F.collect_set(F.struct("position", "ids")).alias("rare"))
    )
    return (
        texts_df.select(
            "doc_id", *join_keys, encode_word_indices("text").alias("outline")
        )
        # A broadcast join would run both UDFs in one task, permanently doubling the Python workers.
        .join(rare_words_by_doc.hint("merge"), list(join_keys), "left").select(
            "doc_id", assemble_ids("outline", "rare").alias("ids")
        )
    )


def decode_ids(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the ``ids`` column with the decoded ``text``, including special tokens.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8
    becomes U+FFFD. Other columns are preserved. Each task looks up ids in a broadcast token table,
    which keeps a row's ids together and in order without a shuffle.
    """
    limit_arrow_batch_size()
    pieces_by_id = vocabulary.pieces()
    piece_table = pa.record_batch(
        {
            "id": pa.array(pieces_by_id.keys(), pa.int32()),
            "piece": [*pieces_by_id.values()],
        }
    )
    broadcast_pieces = encoded_df.sparkSession.sparkContext.broadcast(piece_table)

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        blocks = iter_block_slices(id_lists, DECODE_BLOCK_IDS, pc.list_value_length)
        return pa.concat_arrays(
            [
                _decode_id_lists(id_lists[block], broadcast_pieces.value)
                for block in blocks
            ]
        )

    return encoded_df.withColumn("text", decode("ids")).drop("ids")


def _extract_rare_words(
    join_keys: pa.RecordBatch, word_lists: pa.ListArray, word_indices: pa.Array
) -> pa.RecordBatch:
    flat_positions = np.flatnonzero(word_indices.is_null())
    text_offsets = word_lists.offsets.to_numpy()
    row_indices = text_offsets.searchsorted(flat_positions, side="right") - 1
    return (
        join_keys.take(row_indices)
        .append_column(
            "position", pa.array(flat_positions - text_offsets[row_indices], pa.int32())
        )
        .append_column("word", word_lists.values.take(flat_positions))
    )


def _encode_varints(int_lists: pa.ListArray) -> pa.Array:
    """Encode each list of integers as LEB128 bytes."""
    blocks = iter_block_slices(int_lists, VARINT_BLOCK_NUMBERS, pc.list_value_length)
    return pa.concat_arrays(
        [_encode_varint_block(int_lists[block]) for block in blocks]
    )


def _encode_varint_block(int_lists: pa.ListArray) -> pa.Array:
    values = int_lists.flatten().to_numpy()
    byte_widths = 1 + sum(
        (values >> shift > 0).view(np.int8) for shift in (7, 14, 21, 28)
    )
    shifted = np.repeat(values, byte_widths) >> _varint_bit_shifts(byte_widths)
    data = shifted.astype(np.uint8) | (shifted > 127).view(np.uint8) << 7
    offsets = np.r_[
        0, np.cumsum(segment_sums(byte_widths, int_lists.value_lengths().to_numpy()))
    ]
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(int_lists), buffers)


def _decode_varints(encoded: pa.Array) -> pa.ListArray:
    data = np.frombuffer(concat_bytes(encoded), np.uint8)
    byte_widths = np.diff(np.flatnonzero(data < 128), prepend=-1)
    values = segment_sums(
        (data & 127) << _varint_bit_shifts(byte_widths), byte_widths, np.int32
    )
    return build_list_array(
        values, segment_sums(data < 128, pc.binary_length(encoded).to_numpy())
    )


def _varint_bit_shifts(byte_widths: np.ndarray) -> np.ndarray:
    """Return the bit offset of each varint byte within the integer it encodes."""
    start_offsets = np.repeat(
        segment_offsets(byte_widths).astype(np.int32), byte_widths
    )
    return 7 * (np.arange(len(start_offsets), dtype=np.int32) - start_offsets)


def _assemble_token_ids(
    encoded_indices: pa.Array, rare_words: pa.ListArray, common_ids: pa.ListArray
) -> pa.ListArray:
    """Fill in the rare words at their positions, then expand each word into its token ids."""
    index_lists = _decode_varints(encoded_indices)
    word_indices = np.array(index_lists.values)
    n_words = index_lists.value_lengths().to_numpy()
    positions, rare_ids = rare_words.flatten().flatten()
    n_rare = rare_words.value_lengths().fill_null(0)
    flat_positions = np.repeat(segment_offsets(n_words), n_rare) + positions.to_numpy()
    word_indices[flat_positions] = len(common_ids) + np.arange(len(flat_positions))
    ids_per_word = pa.concat_arrays([common_ids, _decode_varints(rare_ids)]).take(
        word_indices
    )
    return build_list_array(
        ids_per_word.values,
        segment_sums(ids_per_word.value_lengths().to_numpy(), n_words),
    )


def _decode_id_lists(id_lists: pa.ListArray, piece_table: pa.RecordBatch) -> pa.Array:
    token_bytes = (
        piece_table["piece"]
        .take(pc.index_in(id_lists.flatten(), piece_table["id"]))
        .fill_null(b"")
    )
    text_bytes = pc.binary_join(
        build_list_array(token_bytes, id_lists.value_lengths().fill_null(0)), b""
    )
    return pa.array(
        [raw.decode("utf-8", "replace") for raw in text_bytes.to_pylist()], pa.string()
    )
