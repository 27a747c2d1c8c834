"""Turn raw documents into packed training sequences: ``python corpus_pipeline.py INPUT OUTPUT``.

Each stage consumes the full output of the previous one. Results are written to Parquet and read
back, so losing an executor only requires recomputing part of the current stage.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygauge.llm.batches import limit_arrow_batch_size, small_batches
from citygauge.llm.jaccard import JaccardJoin
from citygauge.llm.language_id import LanguageProfiles
from citygauge.llm.packing import split_into_pieces, pack_pieces
from citygauge.llm.queries import BYTE_BPE, FEWEST_SEQUENCES, TOXIC_FROM, read_table
from citygauge.llm.secret_scan import SecretScan, redact
from citygauge.llm.skew import quoted_col, lookup, unique_column_name
from citygauge.llm.tokens import TextEncoder, resolve_tokenizer_path
from citygauge.llm.toxicity import ToxicityModel, sample_labelled_texts
from citygauge.session import build_session, spread, new_work_dir

logger = logging.getLogger(__name__)

# Below this score, a text shares almost no n-grams with any language in the corpus.
MIN_LANGUAGE_SCORE = 0.1


def keep_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, languages: Sequence[str] = ()
) -> DataFrame:
    """Keep documents whose predicted language is in `languages` (default: any known language).

    Language profiles are fitted on the nullable ``lang`` column, which is left unchanged.
    Requesting a language with no labelled documents raises `ValueError`. Null, empty and letterless
    texts are dropped. If no language is labelled or requested, all other rows are kept and a
    warning is logged. Each row, including duplicates, is classified independently on its full text,
    and ties go to the language that sorts first. Other columns pass through regardless of name.
    Empty input gives empty output.
    """
    docs, pred_col = _configure_python_stage(docs), unique_column_name("found", docs)
    profiles = LanguageProfiles.fit(docs)
    if (unknown := set(languages) - set(profiles.languages)) and not docs.isEmpty():
        raise ValueError(
            f"no document is labelled {' or '.join(sorted(unknown))} to learn from"
        )
    if not profiles.languages:
        logger.warning(
            "no document has a language label, so none is judged by its language"
        )
        return docs.where(F.col("text").rlike(r"\p{L}"))
    prediction = F.col(pred_col)
    allowed = list(languages or profiles.languages)
    is_allowed = prediction.language.isin(allowed) & (
        prediction.score >= MIN_LANGUAGE_SCORE
    )
    return (
        docs.withColumn(pred_col, profiles.identify("text"))
        .where(is_allowed)
        .drop(pred_col)
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table in `sf_dir`.

    Each row, including duplicates, is scored independently on its full text, and a score equal to
    the threshold counts as toxic. Null and empty texts are kept, as are all rows if the labels
    provide no training signal. Other columns pass through regardless of name. Empty input gives
    empty output.
    """
    model = ToxicityModel.fit(
        sample_labelled_texts(docs, read_table(spark, sf_dir, "labels"))
    )
    return _configure_python_stage(docs).where(model.score("text") < TOXIC_FROM)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact or near duplicates.

    Texts without words are not duplicates of each other. Rows with a null id are dropped. Among
    rows with the same id, the one whose text sorts first is kept. Texts are compared in full,
    without truncation. Other columns pass through regardless of name. Empty input gives empty
    output.
    """
    docs = docs.where("doc_id IS NOT NULL")
    if not docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        deduped = docs.groupBy("doc_id").agg(
            F.min_by(F.struct("*"), F.struct("text")).alias("row")
        )
        docs = deduped.select("row.*")
    flag_col = unique_column_name("is_copy", docs)
    duplicates = JaccardJoin(docs).components().where("doc_id != component_id")
    flagged = lookup(
        docs,
        duplicates.select("doc_id", F.lit(True).alias(flag_col)),
        ["doc_id"],
        "left",
    )
    return flagged.where(F.isnull(flag_col)).select(
        [quoted_col(name) for name in docs.columns]
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all detected secrets and update ``n_chars`` on the affected rows.

    Rows without secrets, including null and empty texts, are unchanged. Texts are scanned in full,
    overlapping secrets share one mask, and duplicate rows are kept. Other columns pass through
    regardless of name. Empty input gives empty output.
    """
    spans_col = unique_column_name("spans", docs)
    scan = SecretScan(
        _configure_python_stage(docs), repository_col="doc_id", owner_col="source"
    )
    masked = scan.with_spans(spans_col).withColumn("text", redact("text", spans_col))
    n_chars = F.when(F.size(spans_col) > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return masked.withColumn("n_chars", n_chars).drop(spans_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document pieces with their token ids and positions in 2,048-token sequences.

    Use `citygauge.llm.packing.assemble_sequences` to concatenate the pieces into sequences. A null
    or empty text encodes to just the end token, and long texts are split into pieces. Every row is
    packed, including duplicates, and ties in length are broken by id. Other columns are dropped.
    Empty input gives no pieces.
    """
    strategy = FEWEST_SEQUENCES
    encoder = TextEncoder(spark, resolve_tokenizer_path(BYTE_BPE), end_id=0)
    pieces = split_into_pieces(
        _configure_python_stage(docs), encoder, strategy.longest_piece
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")), docs.count(), strategy
    )


def _configure_python_stage(docs: DataFrame) -> DataFrame:
    """Limit the Arrow batch size and repartition `docs` across all cores.

    Stages are evaluated lazily on write, so the limit stays in effect until `run` resets it.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return spread(docs)


STAGES = [
    ("language_id", keep_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    languages: Sequence[str] = (),
) -> DataFrame:
    """Run all stages on the ``documents`` table in `sf_dir` and return the final stage's output.

    Stage outputs are written to a new `output_dir`, by default under the shared work directory. If
    `languages` is given, only documents in those languages are kept.
    """
    base_dir = output_dir or new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    options = {keep_languages: {"languages": languages}}
    with small_batches(spark):
        for name, stage in STAGES:
            stage(spark, docs, sf_dir, **options.get(stage, {})).write.parquet(
                f"{base_dir}/{name}"
            )
            docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "input", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    parser.add_argument(
        "--languages", nargs="+", default=(), help="keep only these languages"
    )
    arguments = parser.parse_args()
    run(
        build_session("corpus_pipeline"),
        arguments.input,
        arguments.output,
        arguments.languages,
    )
