"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last preserve the input schema, including any extra columns. Every stage treats null text as empty,
accepts null and duplicate ids, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from aeromart.llm.dedup import drop_exact_duplicates
from aeromart.llm.jaccard import JaccardJoinConfig, drop_near_duplicates
from aeromart.llm.mixing import mix_documents
from aeromart.llm.quality import drop_low_quality
from aeromart.llm.queries import TRAINING_MIX, packing_manifest, read_table
from aeromart.sources.scratch import scratch_path, scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, including fully duplicated rows, keeping one row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (5-word shingles, Jaccard 0.8) and all texts with no words."""
    return drop_near_duplicates(docs, JaccardJoinConfig(width=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share. Upsampled rows keep their id; texts with no words are dropped."""
    return mix_documents(docs, TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2048-token sequences and return one row per document chunk."""
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result to scratch space as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
