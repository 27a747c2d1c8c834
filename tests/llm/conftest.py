"""Shared fixtures for the corpus operator tests."""

import io
import pickle

import pytest
from pyspark import SparkContext
from tokenizers import Tokenizer

from citygauge.llm.queries import BYTE_BPE, WORD_BPE
from citygauge.llm.skew import HOT_KEY_ROWS, MAX_LOOKUP_BYTES
from citygauge.llm.tokens import resolve_tokenizer_path


class ExecutorUnpickler(pickle.Unpickler):
    def find_class(self, module, name):
        assert not module.startswith(
            "citygauge"
        ), f"executors can't import {module}.{name}"
        return super().find_class(module, name)


@pytest.fixture(autouse=True)
def only_plain_broadcasts(monkeypatch):
    """Reject broadcast values that need the citygauge package to be unpickled.

    The package isn't installed on executors and, unlike a task, a broadcast doesn't ship its code.
    """
    broadcast = SparkContext.broadcast

    def checked_broadcast(context, value):
        ExecutorUnpickler(io.BytesIO(pickle.dumps(value))).load()
        return broadcast(context, value)

    monkeypatch.setattr(SparkContext, "broadcast", checked_broadcast)


@pytest.fixture
def as_if_skewed(spark):
    """Force skew handling on small tables: lower the hot key threshold and shuffle all lookups."""
    settings = {HOT_KEY_ROWS.name: "6", MAX_LOOKUP_BYTES.name: "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def small_tiles(spark):
    """Lower the hot key threshold so that buckets are split into tiles of a few rows."""
    spark.conf.set(HOT_KEY_ROWS.name, "6")
    yield
    spark.conf.unset(HOT_KEY_ROWS.name)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference byte-level BPE encoder that calls the tokenizers library directly."""
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_BPE)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def word_ids():
    """Return a reference word-level BPE encoder that drops whitespace and appends EOS ID 2."""
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(WORD_BPE)))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
