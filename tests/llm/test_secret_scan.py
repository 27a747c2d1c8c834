"""Test secret detection against reference regexes, and classification by ownership.

All credentials in this file are fake test data.
"""

import random
import re

import pytest

from citygauge.llm.secret_scan import SecretScan, redact
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, generate_text

SCHEMA = "doc_id long, text string, repository string, owner string"
OWN, COPIED, FORKED = (f"ghp_{letter}7Kq2Zr9Lm4Xv8Tb1Nc6Wd3" for letter in "abc")
HEX_SECRET = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"


def find_base_spans(text, whole_matches=False):
    key_names = "password|passwd|secret|token|api_?key"
    rules = [
        (
            "assign",
            rf"""({key_names})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(
            pattern, text or "", re.A | (re.I if kind == "assign" else 0)
        )
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def create_secret_scan(spark, rows):
    return SecretScan(create_df(spark, rows, SCHEMA), "repository", "owner")


def test_base_kinds_match_reference_regexes(spark):
    rng = random.Random(10)
    parts = [
        "token",
        "API_key",
        "apikey",
        "toKen",
        "Passwd",
        "AKIA",
        "Z9" * 4,
        HEX_SECRET[:12],
        "abc",
    ]
    parts += ["=", ": ", " ", '"', "'", "\n", "🙂", "é"]
    texts = [*EDGE_CASE_TEXTS, *("".join(rng.choices(parts, k=60)) for _ in range(400))]
    texts += [
        f"{generate_text(rng, 200_000)} secret = {HEX_SECRET}",
        "token: token: abcdef",
    ]
    rows = [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
    actual = (
        create_secret_scan(
            spark, [*rows, rows[20], (None, f"🙂 {HEX_SECRET}", "r", "o")]
        )
        .with_spans()
        .collect()
    )

    assert len(actual) == len(rows) + 2
    base_kinds = ("assign", "access", "hex")
    assert {span.kind for row in actual for span in row.spans} >= set(base_kinds)
    for row in actual:
        assert [
            span[:3] for span in row.spans if span.kind in base_kinds
        ] == find_base_spans(row.text)
        assert row.text_hash == "extra"


@pytest.mark.usefixtures("as_if_skewed")
def test_ownership_distinguishes_examples_from_live_credentials(spark):
    rows = [
        (n, f"see {COPIED} and {HEX_SECRET} {n % 2}", f"r{n}", f"o{n % 7}")
        for n in range(40)
    ]
    rows += [(40 + n, f"use {OWN}", f"r{n}", "one owner") for n in range(30)]
    rows += [(70 + n, f"use {FORKED}", "r", f"o{n}") for n in range(3)]
    rows += [(80, "password=changeme ghp_xxxxxxxxxxxxxxxxxxxxxxxx", "r", None)]
    scan = create_secret_scan(spark, rows * 2)

    assert sorted(row[1:] for row in scan.ownership().collect()) == [
        *[(1, 1, "placeholder")] * 2,
        (3, 3, "shared"),
        (30, 1, "live"),
        *[(40, 7, "example")] * 2,
    ]
    spans = {row.doc_id: row.spans for row in scan.with_spans().collect()}
    reported = {
        i: [(span.kind, span.verdict) for span in spans[i]] for i in (0, 40, 70, 80)
    }
    assert reported == {
        0: [("hex", "example")],
        40: [("vendor", "live")],
        70: [],
        80: [("assign", "placeholder")],
    }


def test_redaction_masks_overlapping_spans_once(spark):
    texts = [None, "clean", f'é token="{HEX_SECRET}.x" 🙂 {OWN}', HEX_SECRET]
    docs_df = create_secret_scan(
        spark, [(doc_id, text, "r", "o") for doc_id, text in enumerate(texts)]
    ).with_spans()
    redacted = sorted(docs_df.select("doc_id", redact("text", "spans", "#")).collect())
    assert [text for _, text in redacted] == [None, "clean", 'é token="#" 🙂 #', "#"]


def test_redaction_masks_100k_spans_in_one_document(spark):
    lines = [f"{i:032x}  file é{i}" for i in range(100_000)]
    docs_df = create_secret_scan(spark, [(1, "\n".join(lines), "r", "o")]).with_spans()
    redacted = docs_df.select(redact("text", "spans", "#")).first()[0]
    assert redacted.split("\n") == [f"#{line[32:]}" for line in lines]


def test_empty_table(spark):
    assert create_secret_scan(spark, []).with_spans().collect() == []
