"""Helpers for building small DataFrames of synthetic documents."""

from random import Random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "th er an re on ing ble sh".split(),
    "bb": "sch ung keit ein ü ge zu pf".split(),
    "cc": "ción ado ñ que os rr ez í".split(),
}

# Column names that the operators use internally, for testing name collisions with input columns.
COLLIDING_COLUMNS = (
    "digest fingerprint row kept kept_id size node root bucket block draw record label n_words first locator "
    "host part total rank _word _word_no _key_hash"
).split()


def generate_text(seed, n_words, lang="aa"):
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def create_documents_df(spark, rows, partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` tuples, optionally extended with ``lang`` and ``source``."""
    records = [
        dict(
            zip(
                DOCUMENT_SCHEMA.names,
                (*row, *("aa", "web")[len(row) - 2 :]),
                strict=True,
            )
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).repartition(partitions)


def with_colliding_columns(df):
    return df.selectExpr("*", *(f"'theirs' AS {name}" for name in COLLIDING_COLUMNS))


def make_edge_case_rows(first_id=1000):
    """Return rows covering nulls in each column, texts without words, a very long text and a duplicate row."""
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        "\x00",
        "one",
        "no\xa0break\u2003here \U0001f600",
        generate_text("long", 40_000),
    ]
    rows = [(first_id + i, text, "aa", "web") for i, text in enumerate(texts)]
    duplicate_row = (first_id + 50, generate_text("repeated", 80), None, None)
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (None, generate_text("nameless", 80), "aa", None),
    ]


def to_sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)
