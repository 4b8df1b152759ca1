"""Small synthetic corpora for the tests."""

import random

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f ",
    "one",
    "One  TWO\tthree\n\nfour ",
    "Žluťoučký kůň ÚPĚL\u00a0ódy 漢字 🙂🙂\u2003x \u0085y",
    "it's 12,5.7. a.b,c \n d\n\n\ne  <|endoftext|>\n<|endoftext|>x \x00 \x1c z",
    "ha " * 400,
]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "row rows words lines rest spans stretches key rank size shared digest pool position ids tree "
    "found score lang_pred count hub family start end offset length tokens token payload host "
    "n_words n_hit component_id _range _key_doc_id"
).split()


def generate_text(seed, n_words, vocabulary=5000):
    """Generate a text of random words, some containing non-ASCII letters."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(
        f"{'é' if word_id % 7 == 0 else 'w'}{word_id}" for word_id in word_ids
    )


def documents(spark, texts):
    """Create a documents DataFrame from a ``{doc_id: text}`` dict or a list (ids start at 0)."""
    pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_df(spark, "doc_id long, text string", *pairs).coalesce(3)


def with_conflicting_columns(df):
    """Add columns that collide with the operators' internal names, plus one with a dotted name."""
    names = [name for name in [*CONFLICTING_COLUMNS, "a.b"] if name not in df.columns]
    return df.select("*", *(F.lit("mine").alias(name) for name in names))


def create_dirty_docs(spark, texts):
    """Create documents equivalent to ``texts``, with duplicates, a null id and conflicting columns."""
    first_id, first_text = next((i, text) for i, text in enumerate(texts) if text)
    dirty_rows = [(first_id, first_text), (first_id, None), (None, first_text)]
    return with_conflicting_columns(
        documents(spark, texts).union(
            create_df(spark, "doc_id long, text string", *dirty_rows).coalesce(1)
        )
    )


def read_sample_rows(data_dir, table):
    """Read a sample table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def unpack_token_ids(packed_ids):
    """Decode a binary value of little-endian uint32s into a list of token ids."""
    return np.frombuffer(packed_ids, "<u4").tolist()
