"""Operators that prepare text corpora and embeddings for training language models.

This subpackage is largely self-contained: it uses a few shared helpers, and nothing else in the
library depends on it. `queries` applies each operator to a directory of tables.
"""
