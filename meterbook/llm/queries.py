"""Queries that run each operator with its production settings on a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.llm.decontamination import find_benchmark_items
from meterbook.llm.language_model import score_texts, train_language_model
from meterbook.llm.line_dedup import deduplicate_lines
from meterbook.llm.main_text import extract_main_text
from meterbook.llm.mixing import MixtureLevel, mix_sources
from meterbook.llm.near_dedup import CirculantMinHash, near_duplicate_groups
from meterbook.llm.quality import clean_documents
from meterbook.llm.substring_dedup import remove_repeated_passages
from meterbook.llm.toxicity import fit_toxicity, score_toxicity
from meterbook.operators.joins import attach

# The target mixture. Sources not listed under a domain are treated as crawled web text.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "science": ("src8", "src9"),
}
DOMAIN_WEIGHTS = {"web": 0.5, "books": 0.2, "news": 0.15, "science": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.15, "es": 0.15, "fr": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.05


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def target_mixture() -> list[MixtureLevel]:
    """Build the domain, language and source levels. Sources within a language have equal weight."""
    domain = F.lit("web")
    for name, sources in DOMAIN_SOURCES.items():
        domain = F.when(F.col("source").isin(*sources), name).otherwise(domain)
    return [
        MixtureLevel(domain, DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    ]


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether `doc_id` hashes to `fold` out of `n_folds`. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return deduplicate_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum similarity."""
    documents = read_table(spark, folder, "documents")
    matches = find_benchmark_items(documents, read_table(spark, folder, "benchmark"))
    matches = matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("item_id")).alias("item_ids"),
        F.max("similarity").alias("similarity"),
    )
    return attach(documents.select("doc_id"), matches, ["doc_id"]).select(
        "doc_id",
        F.isnotnull("similarity").alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a corpus-sized mixture at the target weights, with one row per document and epoch."""
    return mix_sources(read_table(spark, folder, "documents"), target_mixture())


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and an 85% Jaccard threshold."""
    minhash = CirculantMinHash(shingle_words=3, min_jaccard_percent=85)
    return near_duplicate_groups(read_table(spark, folder, "documents"), minhash)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, cleaned text and `kept` flag."""
    return clean_documents(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability as `score`, training on 6/7 of the corpus."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(7, 2)
    model = train_language_model(documents.filter(~held_out))
    return score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_log10_probability").alias("base_score"),
        F.col("log10_probability").alias("score"),
        "perplexity",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spans each document repeats from earlier ones and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, folder, "documents"), window=50
    )
    digest = F.sha2("text", 256).alias("kept_sha256")
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest, "removed_spans"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, training on 4/5 of the labels."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(5, 0)
    model = fit_toxicity(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    scored = score_toxicity(documents, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "passages"
    )
