"""Synthetic test corpora and reference implementations of logic shared by several operators."""

import random
import re

import numpy as np
import pyarrow as pa

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id size label bucket chunk group salt count score rank start length ids offset spans row "
    "found text_hash is_copy sequence_id component_id"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "a",
    "  two  spaces \n\n and,lines. it's\r\n",
    "naïve café 北京 🙂 x  y　 z \n\x00 end",
    "1234 ... !!!",
    "a <|endoftext|> b.<|endoftext|>",
    "z" * 3000,
]

SYLLABLES = {
    "aa": "ba ke li mo nu ta re so".split(),
    "bb": "sch ung ei ch ver tz ö pf".split(),
    "cc": "é qu oi eau ç ment ille è".split(),
}


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    """Generate random sentences of synthetic words."""
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def create_df(spark, rows, schema="doc_id long, text string", partitions=3):
    """Create a DataFrame with extra columns that collide with the operators' internal names."""
    df = spark.createDataFrame(list(rows), schema).coalesce(partitions)
    extra_columns = [
        f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns)


def collect_rows(df) -> list[dict]:
    """Collect all rows as dictionaries."""
    return df.toArrow().to_pylist()


def split_words(text: str | None) -> list[bytes]:
    """Lowercase the ASCII letters and split on ASCII whitespace."""
    return re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())


def unpack_token_ids(ids: bytes) -> list[int]:
    """Decode a buffer of little-endian uint32 token IDs."""
    return np.frombuffer(ids, "<u4").tolist()


def strings(texts) -> pa.Array:
    """Convert texts to the Arrow array that operator tasks receive, with nulls as empty strings."""
    return pa.array([text or "" for text in texts], pa.string())


def find_connected_components(ids, edges) -> dict:
    """Map each ID to the smallest ID in its connected component."""
    labels = {node: node for node in ids}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
