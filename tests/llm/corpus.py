"""Small test corpora. All text is synthetic."""

import os
import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import create_df, collect_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
COMMON_WORDS = (
    "the of and to in a is that for it as with was on be by at this are from".split()
)
SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi wo zu".split()
# Column names that the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "row doc text_hash key size rank length ids line node tile kept copies source_key host path spans score "
    "severity shard offset start n_rows vector words row_key row_hash number digest mark"
).split()


def get_sample_dir(name="sf0.01"):
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def read_sample_rows(table="documents", name="sf0.01"):
    return collect_rows(pq.read_table(f"{get_sample_dir(name)}/{table}.parquet"))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words):
    """Generate a line of random words, about a third of which are common English words."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(COMMON_WORDS)
            if rng.random() < 1 / 3
            else "".join(rng.choices(SYLLABLES, k=4))
        )
        for _ in range(n_words)
    )


def documents(spark, rows, with_conflicting_columns=True):
    """Build a DataFrame from ``(doc_id, text)``, ``(doc_id, text, source)`` or ``(doc_id, text, source, lang)`` rows."""
    padded_rows = [(*row, *("web", "en")[len(row) - 2 :]) for row in rows]
    df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, text, lang, source, None)
            for doc_id, text, source, lang in padded_rows
        ],
    )
    return add_conflicting_columns(df) if with_conflicting_columns else df


def add_conflicting_columns(df):
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\n"),
    (
        4,
        "Été à l'île, n’est-ce pas? 😀 中文  x  \u3000 ΟΔΟΣ. é <|endoftext|> it's 12,5.\r\n\n end ",
    ),
    (5, generate_text(5, 30_000)),
    (6, generate_text(6, 80)),
    (6, generate_text(6, 80)),
    (6, generate_text(7, 80)),
    (-7, generate_text(8, 60), None, None),
    (None, generate_text(9, 70)),
    (None, None, None, None),
]


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
