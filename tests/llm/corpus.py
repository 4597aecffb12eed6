"""Synthetic texts and reference implementations for testing the corpus operators."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from dimflow.schema import as_struct

DOCS_SCHEMA = "doc_id long, text string"

SYLLABLES = {
    "aa": "the an er ing st on re ly wh ou ed ha".split(),
    "bb": "sch ung ei ver ü keit ge zu pf ä ber ß".split(),
    "cc": "при ст во не ка ли то ра ж ый ен до".split(),
}

# Null and duplicate IDs, duplicate rows, and texts that are null, empty, blank or unusual.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\v\f "),
    (903, "x"),
    (904, "no break here \x00 \x1c é \U0001f600 İ"),
    (None, "a row without an id"),
    (None, None),
    (905, "the very same row"),
    (905, "the very same row"),
    (906, "one id"),
    (906, "two texts"),
    (-(2**63), "least id"),
    (2**63 - 1, "greatest id"),
]

CLASHING_NAMES = (
    "key doc row data size label draw copies weight target seed count node first ranges "
    "spans secrets SCORE predicted kept n_words n_tokens vector shard rank dotted.name"
).split()


def generate_prose(seed, n_words, language="aa"):
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    text_rng = random.Random(seed)
    vocabulary_rng = random.Random(language)
    vocabulary = [
        "".join(
            vocabulary_rng.choices(SYLLABLES[language], k=vocabulary_rng.randint(1, 4))
        )
        for _ in range(1500)
    ]
    sampled_words = text_rng.choices(
        vocabulary, [1 / (rank + 3) for rank in range(1500)], k=n_words
    )
    separators = text_rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=n_words)
    return "".join(
        word + separator for word, separator in zip(sampled_words, separators)
    )


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def write_corpus(
    output_dir, texts, labels=((903, 1), (904, 0), (905, None), (None, 1))
):
    """Write the corpus tables from (ID, text) pairs, adding the ``CLASHING_NAMES`` columns.

    If ``texts`` is empty, all tables are written with no rows.
    """
    documents = [
        (
            doc_id,
            text,
            ["aa", "bb", None][i % 3],
            ["x", "y", None][i % 3],
            text and len(text) or 0,
        )
        for i, (doc_id, text) in enumerate(texts)
    ]
    vectors = [
        (0, [1.0]),
        (1, [0.5]),
        (1, [0.5]),
        (20, None),
        (None, [1.0]),
        (2, [None]),
    ]
    tables = {
        "documents": (
            f"{DOCS_SCHEMA}, lang string, source string, n_chars long",
            documents,
        ),
        "labels": ("doc_id long, quality int", labels),
        "embeddings": ("vec_id long, embedding array<float>", vectors),
    }
    for name, (ddl, rows) in tables.items():
        schema = to_arrow_schema(as_struct(ddl))
        records = [dict(zip(schema.names, row)) for row in rows if texts]
        table = pa.Table.from_pylist(records, schema)
        for extra_col in CLASHING_NAMES:
            table = table.append_column(extra_col, pa.repeat("mine", len(table)))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
