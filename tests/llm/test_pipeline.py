"""Test that each pipeline stage drops or modifies only the intended documents.

The toxic word and the credential are fake test data.
"""

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    SYLLABLES,
    create_df,
    generate_text,
    unpack_token_ids,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SECRET = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"


def write_tables(spark, data_dir, rows, labels):
    create_df(spark, rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_stages_filter_and_redact_while_preserving_clean_documents(
    spark, plain_ids, tmp_path
):
    rng = random.Random(19)
    languages = dict(enumerate([*SYLLABLES] * 40))
    texts = {
        doc_id: generate_text(rng, 70, language)
        for doc_id, language in languages.items()
    }
    toxic_ids = set(range(90, 120))
    texts |= {
        doc_id: f"{texts[doc_id]} snorkwit {generate_text(rng, 5)}"
        for doc_id in toxic_ids
    }
    unknown_language = {200: None, 201: "", 202: "12 34 ...", 203: "совсем другой язык"}
    duplicates = {210: texts[1], 211: texts[2].upper().lower() + " oi", 212: texts[1]}
    texts |= (
        unknown_language
        | duplicates
        | {220: generate_text(rng, 30_000), 221: generate_text(rng, 40)}
    )
    texts[3] += f' token = "{SECRET}" ba'
    rows = [
        (i, text, languages.get(i), None if i % 7 else "s", None)
        for i, text in texts.items()
    ]
    rows += [rows[5], (None, generate_text(rng, 40), "aa", "s", 1)]
    write_tables(spark, tmp_path, rows, [(i, int(i in toxic_ids)) for i in range(112)])

    pieces = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()

    expected_doc_ids = {*texts, None}
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [unknown_language, toxic_ids, {*duplicates, None}, ()]
    ):
        docs_df = spark.read.parquet(f"{tmp_path}/out/{name}")
        expected_doc_ids -= set(dropped_ids)
        assert {row.doc_id for row in docs_df.collect()} == expected_doc_ids
        assert (
            docs_df.schema == spark.read.parquet(f"{tmp_path}/documents.parquet").schema
        )
        assert {
            row[column] for row in docs_df.collect() for column in CONFLICTING_COLUMNS
        } == {"extra"}

    texts[3] = texts[3].replace(SECRET, "[REDACTED]")
    assert dict(docs_df.select("doc_id", "n_chars").dropna().collect()) == {
        3: len(texts[3])
    }
    token_ids = {doc_id: [] for doc_id in expected_doc_ids}
    for piece in sorted(pieces):
        token_ids[piece.doc_id] += unpack_token_ids(piece.ids)
    assert token_ids == {
        doc_id: [*plain_ids(texts[doc_id]), 0] for doc_id in expected_doc_ids
    }


def test_language_filter_uses_prediction_instead_of_label(spark):
    rng = random.Random(22)
    languages = [*SYLLABLES] * 20
    rows = [
        (n, generate_text(rng, 70, lang), lang, "s", 0)
        for n, lang in enumerate(languages)
    ]
    rows += [
        (90, generate_text(rng, 70, "aa"), "bb", "s", 0),
        (91, generate_text(rng, 70, "bb"), None, "s", 0),
    ]
    docs_df = create_df(spark, [*rows, (92, "12 ...", None, "s", 0)], SCHEMA)
    filtered_df = corpus_pipeline.keep_languages(spark, docs_df, "", ["bb"])
    assert {row.doc_id for row in filtered_df.collect()} == {*range(1, 60, 3), 91}

    unlabelled_df = docs_df.selectExpr("* EXCEPT (lang)", "string(NULL) AS lang")
    assert corpus_pipeline.keep_languages(spark, unlabelled_df, "").count() == len(rows)
    with pytest.raises(ValueError, match="no document is labelled bb"):
        corpus_pipeline.keep_languages(spark, unlabelled_df, "", ["bb"])


def test_empty_table(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[1:]])
def test_later_stages_keep_null_and_empty_texts(spark, tmp_path, name):
    rows = [(1, None, None, None, None), (2, None, "aa", "s", 0), (3, "", "aa", "s", 0)]
    write_tables(spark, tmp_path, rows, [(1, 1), (3, 0)])
    stage = dict(corpus_pipeline.STAGES)[name]
    output_rows = stage(spark, create_df(spark, rows, SCHEMA), str(tmp_path)).collect()
    assert sorted(row.doc_id for row in output_rows) == [1, 2, 3]
