"""Check the full-table queries' derived columns against Python references, using sample data and edge cases."""

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken

from bidloom.llm import bpe, queries
from tests.llm.support import DOCUMENT_SCHEMA, make_edge_case_rows, to_sorted_tuples
from tests.llm.test_main_text import reference_main_texts
from tests.llm.test_quality import reference_quality_counts
from tests.support import dom


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir):
    sample_rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    edge_case_rows = [
        *make_edge_case_rows(first_id=10**6)[:7],
        (-1, "CC BY-NC, then: under the MIT\nlicense; cc by nc"),
    ]
    return {row["doc_id"]: row["text"] for row in sample_rows} | {
        row[0]: row[1] for row in edge_case_rows
    }


@pytest.fixture(scope="module")
def rows_of(spark, texts, tmp_path_factory):
    """Return a function that runs a query on the test corpus and collects the selected columns as sorted tuples."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in texts.items()]
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENT_SCHEMA), corpus_dir / "documents.parquet"
    )
    return lambda query, columns: to_sorted_tuples(
        query(spark, str(corpus_dir)).select(*columns.split()).collect()
    )


@pytest.fixture(scope="module")
def contents(texts):
    return {doc_id: (text or "").encode() for doc_id, text in texts.items()}


@pytest.fixture(scope="module")
def token_ids(texts):
    lines = (
        Path(os.environ[bpe.TOKENIZER_DIR_ENV_VAR], bpe.DEFAULT_RANK_FILE)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    tokenizer = tiktoken.Encoding(
        "whole", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return {
        doc_id: tokenizer.encode_ordinary(text or "") for doc_id, text in texts.items()
    }


def test_exact_copies(rows_of, contents):
    groups = defaultdict(list)
    for doc_id, content in contents.items():
        groups[content.lower()].append(doc_id)
    assert rows_of(
        queries.exact_copies, "doc_id keep_id group_size kept text_sha256"
    ) == to_sorted_tuples(
        (doc_id, max(ids), len(ids), doc_id == max(ids), sha256(text))
        for text, ids in groups.items()
        for doc_id in ids
    )


def test_quality_verdicts(rows_of, texts):
    columns = (
        "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed"
    )
    expected = (
        (doc_id, *reference_quality_counts(text)) for doc_id, text in texts.items()
    )
    assert rows_of(queries.quality_verdicts, columns) == to_sorted_tuples(expected)


def test_token_digests(rows_of, contents, token_ids):
    assert rows_of(
        queries.token_digests, "doc_id n_tokens ids_sha256 decoded_sha256"
    ) == to_sorted_tuples(
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4").tobytes()),
            sha256(contents[doc_id]),
        )
        for doc_id, ids in token_ids.items()
    )


def test_shuffled_shards(rows_of, contents):
    rows = rows_of(
        queries.shuffled_shards, "doc_id size text_crc32 law grown_shard shard slot"
    )
    expected = (
        (doc_id, len(content) + 1, zlib.crc32(content), "rows", None)
        for doc_id, content in contents.items()
    )
    assert to_sorted_tuples(row[:5] for row in rows) == to_sorted_tuples(expected)
    shard_sizes = Counter(position * 16 // len(rows) for position in range(len(rows)))
    assert sorted(row[5:] for row in rows) == [
        (shard, slot) for shard in range(16) for slot in range(shard_sizes[shard])
    ]


def test_packed_batches(rows_of, token_ids):
    assert rows_of(
        queries.packed_batches, "doc_id token_start n_tokens"
    ) == to_sorted_tuples(
        (doc_id, start, len(ids[start : start + 2048]))
        for doc_id, ids in token_ids.items()
        for start in range(0, max(len(ids), 1), 2048)
    )


def test_license_labels(rows_of, contents):
    labels = {
        "under the mit license": "mit",
        "apache license version 2": "apache-2",
        "cc by nc": "cc-by-nc",
    }

    def reference_license_columns(content):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", content.lower().decode())
        ngrams = (
            (start, " ".join(words[start : start + n]))
            for n in (3, 4)
            for start in range(len(words) - n + 1)
        )
        matches = {start: labels[ngram] for start, ngram in ngrams if ngram in labels}
        first = min(matches, default=None)
        last = max(matches, default=None)
        return (
            len(words),
            len(matches),
            first,
            last,
            ",".join(sorted(set(matches.values()))),
        )

    actual = rows_of(
        queries.license_labels, "doc_id n_words n_base first_word last_word base_labels"
    )
    assert actual == to_sorted_tuples(
        (doc_id, *reference_license_columns(content))
        for doc_id, content in contents.items()
    )


def test_main_texts(spark, sample_dir):
    pages_by_host, expected = defaultdict(list), []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        pages_by_host[page["url"].lower().split("/")[2]].append(page)
    for pages in pages_by_host.values():
        for page, text in zip(
            pages, reference_main_texts(page["html"] for page in pages), strict=True
        ):
            [article] = dom.parse(page["html"]).below("article")
            assert text.split() == " ".join(article.texts()).split()
            expected.append((page["page_id"], page["url"], text, len(text)))
    actual_df = queries.main_texts(spark, sample_dir).select(
        "page_id", "url", "text", "n_chars"
    )
    assert to_sorted_tuples(actual_df.collect()) == to_sorted_tuples(expected)
