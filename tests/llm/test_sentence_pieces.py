"""N-best segmentation matches exhaustive search, and every segmentation decodes to its input."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from citygauge.llm.piece_lattice import SCORE_UNIT, PieceVocabulary
from citygauge.llm.queries import SENTENCE_PIECES
from citygauge.llm.sentence_pieces import Segmenter, SentencePieceCodec
from citygauge.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    collect_rows,
    strings,
    unpack_token_ids,
)

SHORT_TEXTS = st.text("the inqu\né梦🜁<s>", max_size=50)


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(SENTENCE_PIECES))
    )


@pytest.fixture(scope="module")
def scores(model):
    return PieceVocabulary(model).scores.tolist()


@pytest.fixture(scope="module")
def segmenter():
    return Segmenter(resolve_tokenizer_path(SENTENCE_PIECES).read_bytes())


@pytest.fixture(scope="module")
def codec(spark):
    return SentencePieceCodec(spark, resolve_tokenizer_path(SENTENCE_PIECES))


def compute_best_scores(model, scores, text, n):
    """Return the top `n` segmentation scores, using dynamic programming over text prefixes."""
    text, best = model.normalize(text), [[0]]
    for stop in range(1, len(text) + 1):
        candidates = []
        for start in range(max(stop - 16, 0), stop):
            piece = model.piece_to_id(text[start:stop])
            if not (model.is_unknown(piece) or model.is_control(piece)):
                candidates += [score + scores[piece] for score in best[start]]
            elif start == stop - 1:
                fallback = scores[model.piece_to_id("<0x00>")] * len(
                    text[start].encode()
                )
                candidates += [score + fallback for score in best[start]]
        best.append(sorted(candidates, reverse=True)[:n])
    return best[-1]


@settings(deadline=None, max_examples=60)
@given(st.lists(SHORT_TEXTS, min_size=1, max_size=3), st.integers(1, 9))
def test_n_best_matches_exhaustive_search(model, scores, segmenter, texts, n):
    n_best = list(segmenter.segment(strings(texts), n))
    one_best = list(segmenter.segment(strings(texts), 1))
    assert [result for result in n_best if result[1] == 1] == one_best
    for row, text in enumerate(texts):
        actual = [
            (round(score / SCORE_UNIT), unpack_token_ids(ids))
            for idx, _, score, ids in n_best
            if idx == row
        ]
        assert [score for score, _ in actual] == compute_best_scores(
            model, scores, text, n
        )
        assert len({tuple(ids) for _, ids in actual}) == len(actual)
        for score, ids in actual:
            assert (sum(scores[piece] for piece in ids), model.decode(ids)) == (
                score,
                text,
            )


@pytest.mark.parametrize("letters", ["theinqu", "z", "é梦🜁ab"])
def test_long_texts_without_spaces_are_segmented_exactly(
    model, scores, segmenter, letters
):
    text = "".join(random.Random(8).choices(letters, k=1500))
    n_best = segmenter.segment(strings([text]), 5)
    actual = [
        (round(score / SCORE_UNIT), unpack_token_ids(ids)) for *_, score, ids in n_best
    ]
    assert [score for score, _ in actual] == compute_best_scores(model, scores, text, 5)
    assert len({tuple(ids) for _, ids in actual}) == 5
    for score, ids in actual:
        assert (sum(scores[piece] for piece in ids), model.decode(ids)) == (score, text)


def test_round_trip_of_million_character_text_without_spaces(model, segmenter):
    text = generate_text(random.Random(9), 200_000).replace(" ", "").replace(".", "")
    decoded = [
        model.decode(unpack_token_ids(ids))
        for *_, ids in segmenter.segment(strings([text]), 4)
    ]
    assert len(text) > 990_000 and decoded == [text] * 4


def test_round_trip_of_edge_case_and_long_texts(spark, codec):
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, generate_text(random.Random(3), 250_000, "cc")])
    )
    docs_df = create_df(spark, [*texts.items(), (4, texts[4]), (None, "no id")])
    encoded_df = codec.encode(docs_df, 3, with_decoded=True)
    rows = collect_rows(encoded_df.withColumn("text", codec.decode("ids")))

    texts[None] = "no id"
    assert all(
        row["text"] == row["decoded"] == (texts[row["doc_id"]] or "") for row in rows
    )
    ranks = {
        i: sorted(row["rank"] for row in rows if row["doc_id"] == i) for i in texts
    }
    assert (ranks[0], ranks[1], ranks[4]) == ([1], [1], [1, 1, 2, 2, 3, 3])
    assert ranks[None] == ranks[len(EDGE_CASE_TEXTS)] == [1, 2, 3]
    assert codec.encode(docs_df.limit(0)).count() == 0


def test_decode_handles_null_empty_and_malformed_ids(spark, model, codec):
    def pack_ids(*ids):
        return b"".join(piece.to_bytes(4, "little") for piece in ids)

    word_ids = model.encode("word")
    lead_byte_id = model.piece_to_id("<0xE4>")
    values = [
        None,
        b"",
        pack_ids(1, *word_ids, 2, 10**6),
        pack_ids(*word_ids) + b"\x01",
        pack_ids(lead_byte_id),
    ]
    df = spark.createDataFrame([(value,) for value in values], "ids binary").coalesce(1)
    decoded = [row[0] for row in df.select(codec.decode("ids")).collect()]
    assert decoded == [None, "", "word", "word", "�"]
