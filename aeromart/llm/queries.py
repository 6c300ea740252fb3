"""Named queries: each applies one operator, with production settings, to full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.llm.dedup import mark_duplicates
from aeromart.llm.frames import text_or_empty
from aeromart.llm.jaccard import JaccardJoinConfig, find_near_duplicate_groups
from aeromart.llm.language import identify_languages, train_language_model
from aeromart.llm.mixing import MixConfig, plan_mix
from aeromart.llm.packing import split_into_pieces, pack_pieces
from aeromart.llm.quality import assess_quality
from aeromart.llm.surrogates import replace_personal_data
from aeromart.llm.tokens import TextEncoder
from aeromart.llm.toxicity import score_toxicity, train_toxicity
from aeromart.sources.files import existing_input

TRAINING_MIX = MixConfig(weights=(5, 2, 1), total_share=1.5, max_copies=2)
TOXICITY_THRESHOLD = 0.3

SURROGATE_KEY_SETTING = "spark.aeromart.surrogates.secret"
# This key is public, so anyone can re-identify its surrogates. Set your own key for real data.
DEMONSTRATION_KEY = "demonstration"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    path = f"{data_dir}/{name}.parquet"
    with existing_input(path):
        return spark.read.parquet(path)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A quarter are ``held_out``, with both labels and texts excluded from training.

    Toxic rows in the remaining ``labels`` are the positive examples, and their proportion is the class prior.
    """
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents")
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    prior = train_labels.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0] or 0.0
    model = train_toxicity(
        docs.filter(~is_held_out), train_labels.filter(F.col("toxic") == 1), prior
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.eqNullSafe(True).alias("held_out"), "score", predicted
    )


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those whose three-word shingles have Jaccard similarity of at least 0.9."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        JaccardJoinConfig(width=3, threshold=0.9),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts and quality result. ``base_failed`` flags texts that are too short or repetitive."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["n_words", "repeat_word_share"])
    )
    return assess_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates, using the secret key configured in ``SURROGATE_KEY_SETTING``."""
    secret_key = spark.conf.get(SURROGATE_KEY_SETTING, DEMONSTRATION_KEY)
    return replace_personal_data(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), secret_key
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the :func:`packing_manifest` for all documents."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in 2048-token sequences, with a checksum in place of its token ids."""
    pieces = split_into_pieces(docs, TextEncoder(docs.sparkSession))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each web page's language using a text model trained on the documents table."""
    model = train_language_model(read_table(spark, data_dir, "documents"))
    return identify_languages(read_table(spark, data_dir, "pages"), model)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether it is retained, with a SHA-256 digest for auditing."""
    digest = F.sha2(text_or_empty(), 256).alias("text_sha256")
    return mark_duplicates(read_table(spark, data_dir, "documents"), carry=[digest])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under ``TRAINING_MIX``."""
    return plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIX)
