"""Queries that run each operator with production settings on the full tables in a data directory.

The directory contains ``documents``, ``labels`` and ``embeddings`` as ``<table>.parquet``. Most
queries summarise large outputs, such as token ids, with counts and checksums.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citygauge.llm.divergence import DivergenceConfig, compute_source_divergence
from citygauge.llm.embedding_dedup import near_duplicates
from citygauge.llm.jaccard import JaccardJoin
from citygauge.llm.language_id import LanguageProfiles
from citygauge.llm.language_model import LanguageModel
from citygauge.llm.maxscore import quantize_vectors, top_k
from citygauge.llm.mixture import MixtureConfig, pack_mixture
from citygauge.llm.packing import PackingConfig, split_into_pieces, pack_pieces
from citygauge.llm.secret_scan import BASE_PATTERNS, SECRET_PATTERNS, SecretScan
from citygauge.llm.sentence_pieces import SentencePieceCodec
from citygauge.llm.token_files import read_token_files, write_token_files
from citygauge.llm.tokens import TOKEN_ID_DTYPE, TextEncoder, resolve_tokenizer_path
from citygauge.llm.toxicity import ToxicityModel, sample_labelled_texts
from citygauge.session import spread, new_work_dir

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
SENTENCE_PIECES = "piece_bpe_32k.model"
TOXIC_FROM = 0.7

# Every document has at least one token, so this document limit never forces an extra sequence.
FEWEST_SEQUENCES = PackingConfig(max_tokens=2048, max_documents=2048)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding by quantised inner product."""
    vectors = quantize_vectors(read_table(spark, data_dir, "embeddings"), scale=64)
    neighbors = top_k(vectors.where("id % 20 = 0"), vectors, k=20, skip_own_id=True)
    return neighbors.withColumnRenamed("id", "vec_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).components()


def best_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 4-best SentencePiece segmentations, with decoded-text checksums."""
    codec = SentencePieceCodec(spark, resolve_tokenizer_path(SENTENCE_PIECES))
    docs = spread(read_table(spark, data_dir, "documents"))
    return codec.encode(docs, n_best=4, with_decoded=True).select(
        "doc_id",
        "rank",
        "score",
        _count_ids("ids").alias("n_pieces"),
        "ids",
        F.crc32(F.col("decoded").cast("binary")).alias("decoded_crc32"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(3) == 1
    train_labels = read_table(spark, data_dir, "labels").where(~is_held_out)
    model = ToxicityModel.fit(sample_labelled_texts(docs, train_labels))
    scored = spread(docs).select(
        "doc_id", is_held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def stored_tokens(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all documents to token files, read them back and summarise each document."""
    folder = folder or new_work_dir(spark, "tokens")
    encoder = TextEncoder(spark, resolve_tokenizer_path(BYTE_BPE), end_id=2)
    write_token_files(read_table(spark, data_dir, "documents"), folder, encoder)
    return read_token_files(spark, folder).select(
        "doc_id",
        "start",
        _count_ids("ids").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for secrets, treating each document as a repository and its source as the owner.

    Base pattern spans cover the full match, so an assignment's span starts at the variable name.
    """
    docs = spread(read_table(spark, data_dir, "documents"))
    scanned = SecretScan(docs, repository_col="doc_id", owner_col="source").with_spans()
    base_kinds = [spec.name for spec in BASE_PATTERNS]

    def filter_spans(field: str, *values: str) -> Column:
        return F.filter("spans", lambda span: span[field].isin(*values))

    def to_sortable_span(span: Column) -> Column:
        start = F.when(span.kind.isin(base_kinds), span.match_start).otherwise(
            span.start
        )
        kind_position = F.array_position(
            F.lit([spec.name for spec in SECRET_PATTERNS]), span.kind
        )
        text = F.concat_ws(":", span.kind, start, span.end)
        return F.struct(
            start.alias("start"), kind_position.alias("kind_no"), text.alias("text")
        )

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_span))["text"], ","
        )

    return scanned.select(
        "doc_id",
        *[
            F.size(filter_spans("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
        F.size(filter_spans("verdict", "live")).cast("long").alias("n_live"),
        F.size(filter_spans("verdict", "example")).cast("long").alias("n_example"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position."""
    docs = read_table(spark, data_dir, "documents")
    config = FEWEST_SEQUENCES
    encoder = TextEncoder(spark, resolve_tokenizer_path(BYTE_BPE), end_id=0)
    pieces = split_into_pieces(spread(docs), encoder, config.longest_piece)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), docs.count(), config
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edge count, cluster and keep flag at a cosine threshold of 0.95."""
    clusters = near_duplicates(read_table(spark, data_dir, "embeddings"), cosine=0.95)
    return clusters.selectExpr(
        "id AS vec_id", "n_links", "component_id", "id = component_id AS kept"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out a fifth of them from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(5) == 1
    model = LanguageModel.fit(docs.where(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of them when fitting the profiles."""
    docs = spread(read_table(spark, data_dir, "documents"))
    is_held_out = _assign_fold(5) == 0
    prediction = LanguageProfiles.fit(docs.where(~is_held_out)).identify("text")
    return docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("found")
    ).selectExpr("doc_id", "held_out", "found.language AS lang_pred", "found.score")


def mixed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack pieces into 4,096-token sequences that each match the corpus's source distribution."""
    docs = spread(read_table(spark, data_dir, "documents"))
    encoder = TextEncoder(spark, resolve_tokenizer_path(WORD_BPE), end_id=2)
    return pack_mixture(docs, encoder, MixtureConfig(sequence_length=4096)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from same-language sources and top ten distinctive terms."""
    docs = spread(read_table(spark, data_dir, "documents"))
    return compute_source_divergence(
        docs, DivergenceConfig(min_documents=10, top_terms=10)
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def _count_ids(ids: str) -> Column:
    return (F.octet_length(ids) / TOKEN_ID_DTYPE.itemsize).cast("long")
