"""Corpus jobs. Each applies one operator, with its production settings, to a full table in the ``source`` folder.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``embeddings``
(vec_id, embedding) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenura.llm import (
    mixing,
    near_duplicates,
    packing,
    quality,
    sharding,
    toxicity,
    warc,
)
from tenura.llm.lm_scoring import CorpusModel
from tenura.llm.projected_search import nearest_neighbours
from tenura.llm.threshold_search import top_inner_products
from tenura.llm.training import assign_fold
from tenura.sources.scratch import create_scratch_folder

# Downweight large sources and topics, and fix English at 50% of tokens.
MIXTURE = {
    "source": mixing.Target(exponent=0.5),
    "lang": mixing.Target({"en": 0.5}, exponent=0.7),
    "topic": mixing.Target(exponent=0.95),
}
MIXTURE_BUDGET = 0.5
# Pages have no capture timestamp, and a fixed placeholder keeps the output deterministic.
UNKNOWN_CAPTURE_TIME = "1970-01-01T00:00:00Z"


def read_corpus_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read ``<source>/<table_name>.parquet``, which may be a file or a folder."""
    return spark.read.parquet(f"{source}/{table_name}.parquet")


def packed_pieces(
    spark: SparkSession,
    source: str,
    *,
    capacity: int = packing.CAPACITY,
    vocabulary: str | None = None,
) -> DataFrame:
    """Pack all documents into training sequences, and return each piece's position and a CRC32 of its token ids."""
    packed = packing.pack_documents(
        read_corpus_table(spark, source, "documents"), capacity, vocabulary=vocabulary
    )
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def near_duplicate_classes(
    spark: SparkSession, source: str, *, similarity: float = near_duplicates.SIMILARITY
) -> DataFrame:
    """Assign each document a near-duplicate cluster id, and flag one document per cluster to keep."""
    return near_duplicates.near_duplicate_classes(
        read_corpus_table(spark, source, "documents"), similarity
    )


def quality_scores(
    spark: SparkSession, source: str, *, threshold: float = quality.THRESHOLD
) -> DataFrame:
    """Fit quality rules on the labels, holding out one of five folds, and score every document."""
    documents = read_corpus_table(spark, source, "documents")
    held_out = _in_fold(0, 5)
    rules = quality.fit_quality_rules(
        documents, read_corpus_table(spark, source, "labels").where(~held_out)
    )
    return rules.score(documents, threshold).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def cosine_neighbours(
    spark: SparkSession, source: str, *, k: int = 5, query_spacing: int = 50
) -> DataFrame:
    """Find the top-k neighbours by cosine similarity for each embedding whose id is a multiple of ``query_spacing``."""
    embeddings = read_corpus_table(spark, source, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.where(F.col("vec_id") % query_spacing == 0), k
    )


def highest_inner_products(
    spark: SparkSession, source: str, *, k: int = 10, query_spacing: int = 100
) -> DataFrame:
    """Find the exact top-k inner products for each quantised embedding whose id is a multiple of ``query_spacing``."""
    embeddings = read_corpus_table(spark, source, "embeddings")
    return top_inner_products(
        embeddings, embeddings.where(F.col("vec_id") % query_spacing == 0), k
    )


def mixed_documents(
    spark: SparkSession, source: str, *, budget: float = MIXTURE_BUDGET
) -> DataFrame:
    """Sample documents to the default source, language and topic mixture, adding topic and sampling probability."""
    return apply_default_mixture(read_corpus_table(spark, source, "documents"), budget)


def apply_default_mixture(
    documents: DataFrame, budget: float = MIXTURE_BUDGET
) -> DataFrame:
    """Apply ``MIXTURE``, using word counts as token counts. A missing ``topic`` column is derived from text phrases."""
    if "topic" not in documents.columns:
        documents = documents.withColumn("topic", mixing.phrase_topic("text"))
    return mixing.mix_to_targets(documents, MIXTURE, mixing.word_count("text"), budget)


def toxicity_scores(
    spark: SparkSession, source: str, *, threshold: float = toxicity.THRESHOLD
) -> DataFrame:
    """Fit toxicity language models on the labels, holding out one of three folds, and score every document."""
    documents = read_corpus_table(spark, source, "documents")
    held_out = _in_fold(1, 3)
    model = toxicity.fit_toxicity_model(
        documents, read_corpus_table(spark, source, "labels").where(~held_out)
    )
    return model.score(documents, threshold).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def language_model_scores(
    spark: SparkSession, source: str, *, vocabulary: str | None = None
) -> DataFrame:
    """Train a transformer on the corpus, holding out one of five folds, and compute each document's log probability."""
    documents = read_corpus_table(spark, source, "documents")
    held_out = _in_fold(1, 5)
    scores = CorpusModel.fit(documents.where(~held_out), vocabulary=vocabulary).score(
        documents
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def document_shards(spark: SparkSession, source: str, *, shards: int = 40) -> DataFrame:
    """Return each document's shard, slot, size and checksum, and its shard after resharding to ``shards + 1``."""
    documents = read_corpus_table(spark, source, "documents").select("doc_id", "text")
    manifest = sharding.assign_shards(documents, "doc_id", shards).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 16L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'key' AS law",
        "shard",
        "slot",
    )
    return manifest.withColumn(
        "grown_shard", sharding.rendezvous_shard("doc_id", shards + 1)
    )


def archived_pages(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    captured_at: str = UNKNOWN_CAPTURE_TIME,
) -> DataFrame:
    """Write all pages as WARC files to the new folder ``target``, then read them back and list their records."""
    chunks = warc.pages_to_chunks(
        read_corpus_table(spark, source, "pages"), captured_at
    )
    archives = warc.write_archives(
        chunks, target or f"{create_scratch_folder(spark)}/archives", in_order=True
    )
    return warc.archived_pages(warc.read_archives(archives)).drop("url", "chunks")


def _in_fold(fold: int, num_folds: int) -> Column:
    return assign_fold("doc_id", num_folds).eqNullSafe(fold)


JOBS = {
    job.__name__: job
    for job in (
        packed_pieces,
        near_duplicate_classes,
        quality_scores,
        cosine_neighbours,
        highest_inner_products,
        mixed_documents,
        toxicity_scores,
        language_model_scores,
        document_shards,
        archived_pages,
    )
}
