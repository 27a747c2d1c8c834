"""Test the queries on the sample tables against reference SQL, tokenizers and held-out labels."""

import hashlib
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from citygauge.llm import queries, statements
from tests.compare import assert_same_rows
from tests.llm.test_mixture import get_token_sources_by_sequence
from tests.llm.test_secret_scan import find_base_spans


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def database(folder):
    connection = duckdb.connect()
    for name in "documents", "labels", "embeddings":
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


@pytest.fixture(scope="module")
def texts(database):
    return dict(
        database.execute("SELECT doc_id, text FROM documents ORDER BY 1").fetchall()
    )


@pytest.fixture(scope="module")
def results(spark, folder, run_ahead):
    return run_ahead(lambda job: getattr(queries, job)(spark, str(folder)).toArrow())


@pytest.fixture
def result(results, job):
    return results[job].result()


def run_sql(database, statement):
    cursor = database.execute(statement)
    column_names = [column[0] for column in cursor.description]
    return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def assign_fold(row, n_folds):
    return zlib.crc32(str(row["doc_id"]).encode()) % n_folds


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize(
    "job", ["nearest_vectors", "near_duplicate_documents", "source_divergences"]
)
def test_matches_reference_sql(database, result, job):
    assert_same_rows(result, run_sql(database, getattr(statements, job.upper())))


@pytest.mark.parametrize("job", ["best_segmentations"])
def test_every_segmentation_decodes_to_original_text(texts, result):
    actual = {(row["doc_id"], row["decoded_crc32"]) for row in result.to_pylist()}
    assert actual == {
        (doc_id, zlib.crc32(text.encode())) for doc_id, text in texts.items()
    }


@pytest.mark.parametrize("job", ["toxicity_scores"])
def test_held_out_toxicity_accuracy(database, texts, result):
    labels = dict(database.execute("SELECT doc_id, toxic FROM labels").fetchall())
    rows = result.to_pylist()
    predictions_by_label = defaultdict(list)
    assert sorted(row["doc_id"] for row in rows) == list(texts)
    for row in rows:
        assert (row["held_out"], row["predicted"]) == (
            assign_fold(row, 3) == 1,
            row["score"] >= 0.7,
        )
        if row["held_out"]:
            predictions_by_label[labels.get(row["doc_id"])].append(row["predicted"])
    assert (
        np.mean(predictions_by_label[1]) > 0.7
        and np.mean(predictions_by_label[0]) < 0.05
    )


@pytest.mark.parametrize("job", ["stored_tokens"])
def test_stored_tokens_match_reference_tokenizer(texts, plain_ids, result):
    expected, start = [], 0
    for doc_id, text in texts.items():
        ids = [*plain_ids(text), 2]
        expected.append(
            {
                "doc_id": doc_id,
                "start": start,
                "n_tokens": len(ids),
                "ids_crc32": checksum(ids),
            }
        )
        start += len(ids)
    assert_same_rows(result, expected)


@pytest.mark.parametrize("job", ["secret_spans"])
def test_secret_digests(texts, result):
    assert len(result) == len(texts)
    for row in result.to_pylist():
        matches = find_base_spans(texts[row["doc_id"]], whole_matches=True)
        spans = [":".join(map(str, span)) for span in matches]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(spans)
        assert set(spans) <= set(row["spans"].split(","))


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # These credentials are fake test data.
    expected_spans = {
        "🙂 Token = 'abcdef'": "assign:2:17",
        f"secret:{'0a' * 12}": "assign:0:31,hex:7:31",
        f"AKIA{'Z' * 16}TOKEN=abcdef": "access:0:25,assign:20:32",
        "token=short": "",
        None: "",
    }
    rows = [(doc_id, text, "web") for doc_id, text in enumerate(expected_spans)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    actual = sorted(queries.secret_spans(spark, str(tmp_path)).collect())
    assert [row.spans for row in actual] == list(expected_spans.values())
    digests = [
        hashlib.sha256(spans.encode()).hexdigest() for spans in expected_spans.values()
    ]
    assert [row.base_sha256 for row in actual] == digests


@pytest.mark.parametrize("job", ["packed_pieces"])
def test_packing_is_lossless_and_near_optimal(texts, plain_ids, result):
    ids = {i: [*plain_ids(text), 0] for i, text in texts.items()}
    rows = result.to_pylist()
    for row in rows:
        assert row["ids_crc32"] == checksum(
            ids[row["doc_id"]][row["start"] :][: row["length"]]
        )
        assert row["offset"] + row["length"] <= 2048
    n_tokens = sum(row["length"] for row in rows)
    assert n_tokens == sum(map(len, ids.values()))
    assert len({row["sequence_id"] for row in rows}) <= 1.005 * n_tokens / 2048 + 1


def test_short_documents_are_packed_densely(spark, tmp_path):
    docs_df = spark.range(6000).selectExpr("id AS doc_id", "'word' AS text")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        queries.packed_pieces(spark, str(tmp_path))
        .select("sequence_id")
        .distinct()
        .count()
        == 6
    )


@pytest.mark.parametrize("job", ["mixed_pieces"])
def test_mixed_sequences_are_lossless_unpadded_and_proportional(
    texts, word_ids, result
):
    ids = {doc_id: word_ids(text) for doc_id, text in texts.items()}
    rows = result.to_pylist()
    next_offsets = dict.fromkeys(ids, 0)
    for row in sorted(rows, key=lambda row: row["start"]):
        token_ids = ids[row["doc_id"]]
        assert (row["start"], row["doc_tokens"]) == (
            next_offsets[row["doc_id"]],
            len(token_ids),
        )
        assert row["ids_crc32"] == checksum(token_ids[row["start"] :][: row["length"]])
        next_offsets[row["doc_id"]] += row["length"]
    assert next_offsets == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}

    sequences = [Counter(sources) for sources in get_token_sources_by_sequence(rows)]
    assert all(
        sequence.total() in {1 << bit for bit in range(13)} for sequence in sequences
    )
    source_counts = sum(sequences, Counter())
    for sequence in sequences[1 : source_counts.total() // 4096 - 1]:
        assert all(
            abs(sequence[s] / 4096 - n / source_counts.total()) < 0.02
            for s, n in source_counts.items()
        )


@pytest.mark.parametrize("job", ["near_duplicate_vectors"])
def test_vector_link_counts_match_reference_sql(database, result):
    statement = """
        SELECT a.vec_id, count(b.vec_id) AS n_links FROM embeddings a LEFT JOIN embeddings b
        ON a.vec_id != b.vec_id AND list_cosine_similarity(a.embedding, b.embedding) >= 0.95
        GROUP BY ALL"""
    assert_same_rows(result.select(["vec_id", "n_links"]), run_sql(database, statement))


def test_injected_near_duplicate_vectors_are_grouped(spark, folder, tmp_path):
    vectors_df = spark.read.parquet(f"{folder}/embeddings.parquet").select(
        "vec_id", "embedding"
    )
    perturb_expr = "transform(embedding, (x, i) -> float(x * (1 + 0.1 * (i % 2))))"
    duplicates_df = vectors_df.where("vec_id % 10 = 3").selectExpr(
        "vec_id + 1000000", perturb_expr
    )
    vectors_df.union(duplicates_df).write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = queries.near_duplicate_vectors(spark, str(tmp_path)).collect()
    assert len(rows) == vectors_df.count() + duplicates_df.count()
    for vec_id, *actual in rows:
        assert actual == [vec_id % 10 == 3, vec_id % 1_000_000, vec_id < 1_000_000]


@pytest.mark.parametrize("job", ["document_likelihoods"])
def test_likelihoods(database, result):
    rows = result.to_pylist()
    training_ids = [row["doc_id"] for row in rows if assign_fold(row, 5) != 1]
    database.execute(f"CREATE VIEW training AS SELECT unnest({training_ids}) AS doc_id")
    unigram_result = result.drop_columns(["held_out", "score"])
    assert_same_rows(unigram_result, run_sql(database, statements.UNIGRAM_LIKELIHOODS))
    assert (
        np.mean([row["score"] > row["base_score"] for row in rows if row["held_out"]])
        > 0.9
    )


@pytest.mark.parametrize("job", ["document_languages"])
def test_held_out_language_accuracy(database, result):
    languages = dict(database.execute("SELECT doc_id, lang FROM documents").fetchall())
    rows = [row for row in result.to_pylist() if row["held_out"]]
    assert {assign_fold(row, 5) for row in rows} == {0}
    assert (
        np.mean([row["lang_pred"] == languages[row["doc_id"]] for row in rows]) > 0.97
    )
