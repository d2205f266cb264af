import base64
import os
from pathlib import Path

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from bidloom.llm.bpe import (
    DEFAULT_RANK_FILE,
    TOKENIZER_DIR_ENV_VAR,
    SPLIT_PATTERN,
    ByteBpeTokenizer,
    split_at_safe_boundaries,
)
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    to_sorted_tuples,
    with_colliding_columns,
)

EDGE_CASE_TOKEN_LISTS = st.lists(
    st.sampled_from(
        [*"as'tll1²é漢.!，  \n\r\t\x1c\x85\xa0\u0301\U0001f600", "'re", "<|endoftext|>"]
    )
)


@pytest.fixture(scope="module")
def library():
    lines = (
        Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_RANK_FILE)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=400, deadline=None)
@given(EDGE_CASE_TOKEN_LISTS.map("".join), st.integers(1, 6))
def test_splitting_at_safe_boundaries_preserves_regex_matches(text, segment_chars):
    matches = [
        match
        for segment in split_at_safe_boundaries(text, segment_chars)
        for match in regex.findall(SPLIT_PATTERN, segment)
    ]
    assert matches == regex.findall(SPLIT_PATTERN, text)


def test_segmented_encoding_matches_tiktoken_and_round_trips(spark, library):
    rows = [
        (1, "It's <|endoftext|>  \n\n  漢字，漢字。 12²x" * 9),
        (2, "a" + "\n" * 99 + " b" + " " * 50),
    ]
    rows += make_edge_case_rows()
    docs_df = with_colliding_columns(create_documents_df(spark, rows))
    tokenizer = ByteBpeTokenizer(spark, segment_chars=7)
    expected = [
        (row[0], library.encode_ordinary(row[1] or ""), (row[1] or "").encode())
        for row in rows
    ]
    encoded_df = tokenizer.encode(docs_df.selectExpr("*", "1 AS token_ids"))
    decoded_df = tokenizer.decode(encoded_df.selectExpr("*", "token_ids AS ids"))
    assert to_sorted_tuples(
        decoded_df.select("doc_id", "ids", "decoded").collect()
    ) == to_sorted_tuples(expected)
    round_trip_df = tokenizer.round_trip(
        docs_df.withColumn("n", tokenizer.count())
    ).select("doc_id", "n", "packed_ids", "decoded")
    assert to_sorted_tuples(round_trip_df.collect()) == to_sorted_tuples(
        (doc_id, len(ids), np.array(ids, "<u4").tobytes(), content)
        for doc_id, ids, content in expected
    )


def test_encodes_whitespace_run_that_overflows_regex_engine(spark):
    docs_df = spark.sql("SELECT concat('a', repeat(' ', 1200000), 'b') AS text")
    assert (
        ByteBpeTokenizer(spark).round_trip(docs_df).first().decoded
        == b"a" + b" " * 1_200_000 + b"b"
    )


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark, library):
    partial_char_ids = library.encode_ordinary("\U0001f600")[:1]
    df = spark.createDataFrame(
        [(partial_char_ids,), (None,), ([10**6],), ([-1],), ([None],)],
        "token_ids array<int>",
    )
    assert [row.decoded for row in ByteBpeTokenizer(spark).decode(df).collect()] == [
        b"\xf0\x9f\x98",
        b"",
        None,
        None,
        None,
    ]
