"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "one",
    "Ünï \U0001f69a 中文\N{EM SPACE}\x00 İẞ ΣΑΣ",
    "x" * 70_000,
]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu é ñ".split()


def generate_text(seed, num_words):
    """Generate a text of random pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def insert_words(text, seed, *new_words):
    """Return the text with the given words inserted at random positions."""
    rng, words = random.Random(seed), text.split(" ")
    for word in new_words:
        words.insert(rng.randint(0, len(words)), word)
    return " ".join(words)


def make_arrow_table(name, rows):
    """Build an Arrow table from tuples in column order. Omitted trailing columns are null."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name], row)) for row in rows],
        pa.schema(SCHEMAS[name].items()),
    )


def table(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows)).coalesce(2)


def make_documents_df(spark, texts):
    """Build a documents DataFrame with sequential ids starting at 0."""
    return table(spark, "documents", enumerate(texts))


def write_corpus(folder, **tables):
    """Write the corpus tables to ``folder`` as Parquet. Unspecified tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_sorted_by_id(df, key="doc_id"):
    """Collect a DataFrame as a list of dicts sorted by ``key``."""
    return df.toArrow().sort_by(key).to_pylist()
