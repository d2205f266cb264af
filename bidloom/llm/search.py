"""Exact BM25 top-k search: index shards within each input partition, search them independently and merge the hits.

No text is shuffled. The index has one row per shard and term, so it can be saved as Parquet, and a search shuffles
only the compressed posting lists of the query terms. Scores are integers, so ranks do not depend on partitioning.

Shards are searched in waves, each about sixteen times larger than the last. A query's k-th best score so far becomes
the minimum score for later shards. This lets them skip most posting lists, and each wave adds about 16 * k hits per
query to the merge, regardless of its shard count.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.llm import postings
from bidloom.llm.texts import map_texts, slice_by_size, split_words, whole_text
from bidloom.operators.keyed import top_n_per_key, look_up, prefilter_by_keys
from bidloom.sources.scratch import materialise
from bidloom.sources.tables import empty_table

INDEX_SCHEMA = "shard bigint, term string, n_docs bigint, skips binary, data binary"
# Sentinel term that no text contains. Its row holds the shard's documents as ``_DOC_ENTRY_DTYPE`` records sorted by ID.
_DOC_TABLE_TERM = ""
_DOC_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("lacks_id", "?"), ("norm", "<i8")])
_HIT_SCHEMA = pa.schema(
    {"item_id": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()}
)

# Lower-cases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALISATION_TABLE = np.frombuffer(
    bytes(
        code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
    ).lower(),
    "u1",
)


def build_index(
    docs: DataFrame,
    k1_tenths: int = 8,
    b_percent: int = 90,
    shard_bytes: int = 12 << 20,
    block_size: int = 64,
) -> DataFrame:
    """Build an ``INDEX_SCHEMA`` inverted index from ``(doc_id, text)``, with about ``shard_bytes`` of text per shard.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Texts are never truncated.
    Null and empty texts have no terms and are excluded from corpus statistics. Every row is a separate document,
    including duplicates and rows with a null ID. Other columns are ignored; empty input gives an empty index.
    """
    n_terms = map_texts(_count_terms, "bigint")
    n_docs, total_terms = (
        docs.select(n_terms.alias("n"))
        .agg(F.count_if(F.col("n") > 0), F.sum("n"))
        .first()
    )

    def compute_norms(doc_lengths: np.ndarray) -> np.ndarray:
        return k1_tenths * (
            100 - b_percent + b_percent * doc_lengths * n_docs // total_terms
        )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, rows in enumerate(
            _iter_shards(batches, shard_bytes), TaskContext.get().partitionId() << 32
        ):
            rows = rows.sort_by("doc_id")
            terms, doc_indices = split_words(rows["text"].combine_chunks())
            terms = terms.dictionary_encode()
            norms = compute_norms(np.bincount(doc_indices))
            posting_lists = postings.encode_posting_lists(
                terms.indices.to_numpy(), doc_indices, norms, block_size
            )
            yield _build_doc_table_row(shard_id, rows["doc_id"], norms)
            yield _build_posting_rows(shard_id, terms.dictionary, posting_lists)

    texts_df = docs.select(F.col("doc_id").cast("bigint"), whole_text().alias("text"))
    return texts_df.mapInArrow(index_partition, INDEX_SCHEMA)


def search(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    terms_per_batch: int = 50_000,
) -> DataFrame:
    """Return the top ``k`` positive-scoring ``(item_id, rank, doc_id, score)`` hits for each ``(item_id, text)`` query.

    Each term counts once per query, weighted by its index-wide IDF, ``floor(1000 * ln((N + 1) / (df + 0.5)))``.
    Ties are broken by document ID, nulls last. Rows that share an ``item_id``, including null, form one query. A query
    with no indexed terms returns no rows. Queries run in batches of about ``terms_per_batch`` terms, so any number works.
    """
    if k < 1:
        raise ValueError(f"a search returns at least one document per item, not {k}")
    terms = F.explode(F.array_distinct(map_texts(_tokenize, "array<string>"))).alias(
        "term"
    )
    query_terms_df = (
        queries_df.select(F.col("item_id").cast("bigint"), terms)
        .filter(F.col("term") != _DOC_TABLE_TERM)
        .distinct()
    )
    query_terms_df = materialise(query_terms_df, "search-terms")
    batch_id = F.pmod(
        F.xxhash64("item_id"), F.lit(query_terms_df.count() // terms_per_batch + 1)
    ).alias("batch")
    query_terms_df = query_terms_df.select(
        batch_id,
        "item_id",
        F.explode(F.array("term", F.lit(_DOC_TABLE_TERM))).alias("term"),
    )
    postings_df = materialise(
        prefilter_by_keys(index_df, query_terms_df, ["term"]).withColumn(
            "wave", _shard_wave()
        ),
        "posting-lists",
    )
    doc_tables_df = postings_df.filter(F.col("term") == _DOC_TABLE_TERM)
    docs_per_wave = dict(doc_tables_df.groupBy("wave").agg(F.sum("n_docs")).collect())
    idf = F.floor(
        1000 * F.ln((2 * sum(docs_per_wave.values()) + 2) / (2 * F.sum("n_docs") + 1))
    )
    weights_df = materialise(
        postings_df.groupBy("term").agg(idf.alias("weight")), "term-weights"
    )

    top_k_df = empty_table(
        index_df.sparkSession, "item_id bigint, rank int, doc_id bigint, score bigint"
    )
    for wave in sorted(docs_per_wave):
        min_scores_df = top_k_df.filter(F.col("rank") == k).select(
            "item_id", F.col("score").alias("floor")
        )
        query = F.struct("item_id", F.zeroifnull("floor").alias("floor"))
        queries_by_term_df = (
            query_terms_df.join(min_scores_df, "item_id", "left")
            .groupBy("batch", "term")
            .agg(F.collect_set(query).alias("items"))
        )
        shard_hits_df = _search_shards(
            postings_df.filter(F.col("wave") == wave),
            queries_by_term_df.join(weights_df, "term"),
            k,
        )
        hits_df = shard_hits_df.union(top_k_df.drop("rank"))
        merged_df = top_n_per_key(
            hits_df,
            ["item_id"],
            [F.desc("score"), F.asc_nulls_last("doc_id")],
            k,
            "rank",
        )
        top_k_df = materialise(merged_df.select(*top_k_df.columns), "best-hits")
    return top_k_df


def _shard_wave() -> Column:
    """Assign each shard to a wave by the number of hex digits in its hash. There are at most 16 waves, most empty."""
    return F.length(F.hex(F.xxhash64("shard")))


def _search_shards(
    postings_df: DataFrame, queries_by_term_df: DataFrame, k: int
) -> DataFrame:
    # Compressed posting lists are CPU-heavy for their size, so fix the partition count to prevent AQE coalescing.
    n_partitions = int(
        postings_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    grouped = (
        look_up(postings_df, queries_by_term_df, ["term"])
        .repartition(n_partitions, "shard", "batch")
        .groupBy("shard", "batch")
    )
    return grouped.applyInArrow(
        lambda rows: _search_shard(rows, k),
        "item_id bigint, doc_id bigint, score bigint",
    )


def _normalise_texts(texts: pa.Array) -> pa.Array:
    """Lower-case ASCII letters and replace non-alphanumeric ASCII characters with spaces."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = _NORMALISATION_TABLE[
        np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    ]
    return _array_from_buffers(data, offsets - offsets[0], pa.string())


def _array_from_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(data.view(np.uint8)),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def _tokenize(texts: pa.Array) -> pa.Array:
    return pc.ascii_split_whitespace(_normalise_texts(texts))


def _count_terms(texts: pa.Array) -> pa.Array:
    trimmed = pc.ascii_trim_whitespace(_normalise_texts(texts))
    n_tokens = pc.list_value_length(pc.ascii_split_whitespace(trimmed))
    return pc.min_element_wise(n_tokens, pc.binary_length(trimmed)).cast(pa.int64())


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    """Yield normalised documents in tables of about ``shard_bytes``, skipping documents with no terms."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]), shard_bytes // 8 + 1
        ):
            chunk = pa.table(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "text": _normalise_texts(batch["text"][row_slice]),
                }
            )
            buffer.append(chunk.filter(pc.match_substring_regex(chunk["text"], "[^ ]")))
            buffered_bytes += buffer[-1].nbytes if len(buffer[-1]) else 0
            if buffered_bytes >= shard_bytes:
                yield pa.concat_tables(buffer)
                buffer, buffered_bytes = [], 0
    if buffered_bytes:
        yield pa.concat_tables(buffer)


def _build_doc_table_row(
    shard_id: int, doc_ids: pa.ChunkedArray, norms: np.ndarray
) -> pa.RecordBatch:
    doc_table = np.rec.fromarrays(
        [doc_ids.fill_null(0).to_numpy(), doc_ids.is_null().to_numpy(), norms],
        dtype=_DOC_ENTRY_DTYPE,
    )
    row = {
        "shard": shard_id,
        "term": _DOC_TABLE_TERM,
        "n_docs": len(doc_table),
        "skips": b"",
        "data": doc_table.tobytes(),
    }
    return pa.RecordBatch.from_pylist([row])


def _build_posting_rows(
    shard_id: int, terms: pa.Array, posting_lists: postings.EncodedPostingLists
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": np.full(len(terms), shard_id),
            "term": terms,
            "n_docs": posting_lists.n_docs,
            "skips": _array_from_buffers(
                posting_lists.skips,
                posting_lists.skip_offsets * postings.SKIP_ENTRY_DTYPE.itemsize,
                pa.binary(),
            ),
            "data": _array_from_buffers(
                posting_lists.data, posting_lists.data_offsets, pa.binary()
            ),
        }
    )


def _search_shard(rows: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` hits for each query in a batch, given one shard's document table and posting lists."""
    is_doc_table = pc.equal(rows["term"], _DOC_TABLE_TERM)
    doc_table = np.frombuffer(
        rows["data"].filter(is_doc_table)[0].as_py(), _DOC_ENTRY_DTYPE
    )
    posting_lists = rows.filter(pc.invert(is_doc_table))
    if not len(posting_lists):
        return _HIT_SCHEMA.empty_table()
    lists_by_query = defaultdict(list)
    for list_id, queries in enumerate(posting_lists["items"].to_pylist()):
        for query in queries:
            lists_by_query[query["item_id"], query["floor"]].append(list_id)
    searcher = postings.ShardSearcher(
        posting_lists["skips"].to_pylist(),
        posting_lists["data"].to_pylist(),
        doc_table["norm"].copy(),
    )
    weights = posting_lists["weight"].to_numpy()
    results = (
        searcher.search(np.array(list_ids), weights[list_ids], k, min_score)
        for (_, min_score), list_ids in lists_by_query.items()
    )
    docs, scores = zip(*results, strict=True)
    item_ids = [
        item_id
        for (item_id, _), query_docs in zip(lists_by_query, docs, strict=True)
        for _ in query_docs
    ]
    hit_entries = doc_table[np.concatenate(docs)]
    doc_ids = pa.array(
        hit_entries["doc_id"].copy(), mask=hit_entries["lacks_id"].copy()
    )
    return pa.table([item_ids, doc_ids, np.concatenate(scores)], schema=_HIT_SCHEMA)
