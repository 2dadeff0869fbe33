"""End-to-end pipeline tests on a synthetic corpus with a case for each stage."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from meterbook.llm.queries import read_table
from meterbook.llm.steps import write
from tests.llm.corpora import documents, generate_words


def write_tables(
    spark, data_dir, texts: dict, toxicity_labels: dict, items: list[str]
) -> str:
    metadata_columns = {
        "lang": F.lit("en"),
        "source": F.expr("string(NULL)"),
        "n_chars": F.length("text"),
    }
    tables = {
        "documents": documents(spark, texts.items()).withColumns(metadata_columns),
        "labels": spark.createDataFrame(
            toxicity_labels.items(), "doc_id bigint, toxic int"
        ),
        "benchmark": spark.createDataFrame(
            enumerate(items), "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_the_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    item = " ".join(generate_words(rng, 30))
    shared_words = generate_words(rng, 200)
    texts = {n: " ".join(generate_words(rng, 80)) for n in range(100)} | {
        100: None,
        101: "",
        None: "no id",
    }
    texts |= {n: " snarf ".join(generate_words(rng, 4)) for n in range(200, 220)}
    texts |= {
        300: texts[1],
        301: f"{texts[2]}\nits own line",
        500: f"{texts[3][:99]} {item}",
    }
    texts |= {
        400: " ".join(shared_words),
        401: f"{' '.join(shared_words[:100])}\n{' '.join(shared_words[100:])}",
    }
    toxicity_labels = dict.fromkeys(range(50), 0) | dict.fromkeys(range(200, 215), 1)
    data_dir = write_tables(spark, tmp_path, texts, toxicity_labels, [item])

    docs_df = input_df = read_table(spark, data_dir, "documents")
    remaining_ids = set(texts)
    removed_ids_by_stage = [set(range(200, 220)), {300}, {401}, {500}, {100, 101}]
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, removed_ids_by_stage, strict=True
    ):
        assert docs_df.dtypes == input_df.dtypes
        docs_df = write(stage(spark, docs_df, data_dir))
        remaining_ids = remaining_ids - removed_ids
        rows = docs_df.collect()
        assert (
            len(rows) == len(remaining_ids)
            and {row.doc_id for row in rows} == remaining_ids
        )
    assert {row.doc_id: row.text for row in rows if row.text != texts[row.doc_id]} == {
        301: "its own line"
    }
    assert all(
        row.n_chars == len(row.text) and row.removed_lines == "extra" for row in rows
    )


def test_empty_input_returns_empty_mixture(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, {}, {}, [])
    ).isEmpty()
