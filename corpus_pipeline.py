"""A five-stage pipeline that turns a raw corpus into a training mixture.

Each stage takes a session, the documents from the previous stage, and the directory containing the
`labels` and `benchmark` tables. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.llm.decontamination import find_benchmark_items
from meterbook.llm.line_dedup import deduplicate_lines
from meterbook.llm.mixing import mix_sources
from meterbook.llm.near_dedup import near_duplicate_groups
from meterbook.llm.queries import read_table, target_mixture
from meterbook.llm.steps import final_step, save
from meterbook.llm.text import has_word
from meterbook.llm.toxicity import fit_toxicity, score_toxicity
from meterbook.operators.joins import attach


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the labelled documents and drop all documents predicted to be toxic."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return _filter_by_doc_id(
        docs, score_toxicity(docs, model).filter("predicted = 1"), "left_anti"
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left empty as a result.

    `n_chars` is recomputed for modified texts. Null and blank texts pass through unchanged.
    """
    packed_df = docs.select(
        F.struct("*").dropFields("text").alias("rest"), "doc_id", "text"
    )
    is_modified = F.size("removed_lines") > 0
    text = F.col("text")
    columns = {name: F.col("rest")[name] for name in docs.columns} | {"text": text}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_modified, F.length(text)).otherwise(
            columns["n_chars"]
        )
    deduplicated_df = deduplicate_lines(packed_df).filter(~is_modified | has_word(text))
    return deduplicated_df.select(
        *(value.alias(name) for name, value in columns.items())
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, plus all blank texts."""
    return _filter_by_doc_id(
        docs, near_duplicate_groups(docs).filter("kept"), "left_semi"
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    contaminated_df = find_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"))
    return _filter_by_doc_id(docs, contaminated_df, "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the target mixture, adding `epoch` and `n_tokens`. Blank texts are never sampled."""
    return mix_sources(docs, target_mixture())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing to Parquet in shared scratch space.

    Extra columns pass through regardless of their names. An empty input gives an empty mixture.
    """
    return _run_stages(len(STAGES), spark, sf_dir).rows


@final_step
def _run_stages(count: int, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the first `count` stages. Each output is freed once the next one is materialized."""
    _, stage = STAGES[count - 1]
    if count == 1:
        return stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
    return stage(spark, _run_stages(count - 1, spark, sf_dir).rows, sf_dir)


def _filter_by_doc_id(docs: DataFrame, filter_df: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join `docs` to `filter_df` on `doc_id`, treating null ids as equal."""
    doc_ids = save(filter_df.select("doc_id")).lookup
    packed_df = docs.select("doc_id", F.struct("*").alias("row"))
    return attach(packed_df, doc_ids, ["doc_id"], how).select("row.*")
