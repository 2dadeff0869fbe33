"""Tests for task retries. Each task fails once partway through to simulate executor loss."""

import random

from pyspark import TaskContext

from meterbook.llm.hash_arrays import ShardedCountTable
from meterbook.llm.language_model import score_texts, train_language_model
from meterbook.llm.substring_dedup import remove_repeated_passages
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import documents, generate_words
from tests.test_lost_tasks import inject_task_failure

TEXT = " ".join(generate_words(random.Random(1), 80))


def test_model_shard_counts_and_writes_are_idempotent_on_retry(spark, monkeypatch):
    input_df = documents(spark, [(1, TEXT), (2, TEXT[:99])])
    original_write = ShardedCountTable.write
    expected = collect_sorted_rows(
        score_texts(input_df, train_language_model(input_df))
    )

    def write_then_fail_once(*args) -> None:
        original_write(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this task's executor is gone")

    monkeypatch.setattr(ShardedCountTable, "write", write_then_fail_once)
    assert (
        collect_sorted_rows(
            score_texts(input_df, train_language_model(inject_task_failure(input_df)))
        )
        == expected
    )


def test_substring_dedup_loses_no_passages_on_retry(spark):
    result = remove_repeated_passages(
        inject_task_failure(documents(spark, [(1, TEXT), (2, f"{TEXT} end")]))
    )
    assert collect_sorted_rows(result.select("doc_id", "text")) == [
        (1, TEXT),
        (2, "end"),
    ]
