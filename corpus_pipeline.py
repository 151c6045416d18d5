"""Turn raw documents into packed training sequences: quality and toxicity filtering, deduplication, mixing and packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``documents`` and ``labels``.
Stages are fitted on their input documents, and all but the last return the retained documents unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenura.llm.jobs import read_corpus_table, apply_default_mixture
from tenura.llm.near_duplicates import drop_near_duplicates
from tenura.llm.packing import pack_documents
from tenura.llm.quality import RuleEnsemble, fit_quality_rules
from tenura.llm.toxicity import ToxicityModel, fit_toxicity_model
from tenura.sources.scratch import scratch_scope
from tenura.sources.warehouse import Warehouse


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules. All documents are kept if there are no labels."""
    return _filter_by_prediction(
        1, fit_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels")), docs
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. All documents are kept if there are no labels."""
    return _filter_by_prediction(
        0, fit_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels")), docs
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest id in each cluster. Documents with no words are always kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the default source, language and topic mixture. Null is treated as a regular value."""
    mixed = apply_default_mixture(
        _wrap_documents(
            docs,
            *{"doc_id", "text", "lang", "source", "topic"}.intersection(docs.columns)
        )
    )
    return mixed.select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents, returning each chunk's token ids, sequence and offset. Null text counts as empty."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to Parquet and reading it back for the next stage.

    Results are written to the ``target`` directory, or to scratch space by default. Stages that already have output
    in ``target`` are skipped, so a run can be resumed.
    """
    warehouse = Warehouse(spark, target)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            docs = (
                warehouse.read(name)
                if warehouse.has(name)
                else warehouse.replace(name, stage(spark, docs, sf_dir))
            )
    return docs


def _filter_by_prediction(
    label: int, model: RuleEnsemble | ToxicityModel, docs: DataFrame
) -> DataFrame:
    return (
        model.score(_wrap_documents(docs, "text"))
        .where(F.col("predicted") == label)
        .select("document.*")
    )


def _wrap_documents(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select the required columns plus the full row as a struct, so an operator's columns can't overwrite the input."""
    return docs.select(*sorted(required_cols), F.struct("*").alias("document"))
