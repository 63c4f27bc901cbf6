"""Test BPE encoding and decoding against the tokenizers library applied to whole texts."""

from __future__ import annotations

import hashlib
import struct
import sys
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lowtide.llm import jobs
from lowtide.llm.bpe import (
    Vocabulary,
    decode_ids,
    encode_texts,
    split_for_tokenizer,
    build_word_table,
)
from lowtide.llm.corpus import read_table
from tests.llm.odd_rows import (
    create_edge_case_documents,
    table,
    create_texts_df,
    add_conflicting_columns,
)

WHITESPACE_CHARS = [
    chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
] + ["\u180e", "\u200b"]
TEXT_FRAGMENTS = (
    *" \n.,a",
    "  ",
    "Zé",
    "à",
    "'s",
    "'",
    "12",
    "😀",
    "漢",
    "<|endoftext|>",
    "<|",
    "\r\n",
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return Tokenizer.from_str(vocabulary.definition)


@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS * 3 + (*WHITESPACE_CHARS,)), max_size=30
        ).map("".join)
    )
)
@settings(deadline=None, database=None, derandomize=True, max_examples=400)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    words_per_text = split_for_tokenizer(pa.array(texts, pa.string())).to_pylist()
    for text, words in zip(texts, words_per_text, strict=True):
        assert "".join(words) == text
        assert [
            token_id for word in words for token_id in tokenizer.encode(word).ids
        ] == tokenizer.encode(text).ids


def test_word_table_has_one_row_per_distinct_word(spark, vocabulary):
    word_counts = build_word_table(
        create_texts_df(spark, ["to be, to be.\nto", "to"]), vocabulary
    ).select("word", "n")
    assert dict(word_counts.collect()) == {
        "to": 3,
        " be": 2,
        ",": 1,
        " to": 1,
        ".": 1,
        "\n": 1,
    }


@pytest.mark.parametrize("common_words", [0, 300, 10**6])
def test_edge_case_documents_round_trip(spark, vocabulary, tokenizer, common_words):
    long_text = " ".join(f"{i}<|endoftext|>" for i in range(20_000))
    documents = create_edge_case_documents(
        spark, "word", "ids", "position", "text_hash"
    ).unionByName(create_texts_df(spark, [long_text]), allowMissingColumns=True)
    encoded = encode_texts(documents, vocabulary, common_words)
    actual = decode_ids(
        encoded.withColumn("kept_ids", encoded.ids), vocabulary
    ).collect()
    originals = [(row.doc_id, row.text or "") for row in documents.collect()]
    expected = [
        (doc_id, (*tokenizer.encode(text).ids,), text) for doc_id, text in originals
    ]
    assert Counter((doc_id, (*ids,), text) for doc_id, ids, text in actual) == Counter(
        expected
    )


def test_decoding_malformed_and_unknown_ids_matches_reference(
    spark, vocabulary, tokenizer
):
    id_lists = [
        [],
        list(range(50_257)),
        tokenizer.encode("😀é").ids[1:],
        [5, 99_999, 6],
    ]
    rows = [*((ids, ids) for ids in id_lists), (None, []), ([None, -1, 7], [7])]
    encoded = add_conflicting_columns(
        table(spark, rows, "ids array<int>, usable array<int>"), "text"
    )
    for row in decode_ids(encoded, vocabulary).collect():
        assert row.text == tokenizer.decode(row.usable, skip_special_tokens=False)


def test_handles_empty_input_and_rejects_unsupported_tokenizer(spark, vocabulary):
    assert decode_ids(
        encode_texts(create_texts_df(spark, []), vocabulary), vocabulary
    ).isEmpty()
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load("word_bpe_49k.json")


def test_round_trip_job_digests_match_reference(spark, source, tokenizer):
    expected = []
    for row in read_table(spark, source, "documents").collect():
        ids = tokenizer.encode(row.text).ids
        payloads = (struct.pack(f"<{len(ids)}I", *ids), row.text.encode())
        expected.append(
            (
                row.doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sorted(jobs.bpe_round_trip(spark, source).collect()) == sorted(expected)


def test_split_memory_overhead_is_smaller_than_input():
    batch = pa.array(["one two, three. " * 100] * 5000)
    split_for_tokenizer(batch[:1])
    tracemalloc.start()
    try:
        words_per_text = split_for_tokenizer(batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(words_per_text) == len(batch) and words_per_text[0] == words_per_text[-1]
    assert peak_bytes - words_per_text.nbytes < batch.nbytes / 4
