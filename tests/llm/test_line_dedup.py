"""Tests for line deduplication against a brute-force pairwise comparison."""

import random

from meterbook.llm import steps
from meterbook.llm.line_dedup import deduplicate_lines
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import find_jaccard_components, documents, edited, generate_words


def remove_duplicate_lines(texts: dict[int, str]) -> dict[int, str]:
    shingle_sets = {
        (doc_id, line_index): {
            normalized[i : i + 8] for i in range(max(len(normalized) - 7, 1))
        }
        for doc_id, text in texts.items()
        for line_index, line in enumerate(text.split("\n"))
        if (normalized := line.strip().lower())
    }
    duplicates = {
        line
        for line, root in find_jaccard_components(shingle_sets, 80).items()
        if line != root
    }
    return {
        doc: "\n".join(
            line
            for n, line in enumerate(text.split("\n"))
            if (doc, n) not in duplicates
        )
        for doc, text in texts.items()
    }


def test_keeps_first_line_of_each_near_duplicate_group(spark, native):
    rng = random.Random(1)
    lines = [generate_words(rng, rng.choice([1, 3, 8, 20, 60])) for _ in range(120)] + [
        generate_words(rng, 50)
    ]
    lines += [edited(rng, lines[120], rng.randint(1, 5)) for _ in range(60)]
    for _ in range(250):
        line = rng.choice([words for words in lines if words])
        lines.append(rng.choice([line, edited(rng, line, 1), [*line, "x"], []]))
    lines += [
        [f"{n * 7919**3:012x}"[-12:][:length]]
        for n in range(1, 40)
        for length in (11, 12)
    ]
    lines = [
        rng.choice([str, str.upper, " {}\r".format])(" ".join(line)) for line in lines
    ]
    rng.shuffle(lines)
    texts = {n: "\n".join(lines[n::80]) for n in range(80)}
    result = deduplicate_lines(documents(spark, texts.items()))
    assert dict(result.select("doc_id", "text").collect()) == remove_duplicate_lines(
        texts
    )
    assert "Python" not in get_physical_plan(result)


def test_ignores_shingle_frequency_within_a_line(spark):
    rng = random.Random(3)
    phrases = [
        " ".join(generate_words(rng, count)) + " "
        for count in (1, 2, 3, 5, 8, 20, 60) * 3
    ]
    texts = dict(
        enumerate(
            phrase * repeats for phrase in ["-", *phrases] for repeats in (2, 3, 9, 200)
        )
    )
    result = deduplicate_lines(documents(spark, texts.items()))
    assert dict(result.select("doc_id", "text").collect()) == remove_duplicate_lines(
        texts
    )


def test_handles_nulls_blanks_duplicates_long_lines_and_clashing_columns(spark):
    long_line = " ".join(generate_words(random.Random(2), 30_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "\n \n"),
        (4, "a\nb\na"),
        (4, "a\nb\na"),
        (None, "😀"),
        (5, "😀"),
    ]
    input_df = documents(
        spark, [*rows, (6, long_line), (7, f"own\n{long_line} more\n")]
    )
    result = deduplicate_lines(input_df)
    assert sorted(result.columns) == sorted(input_df.columns)
    assert collect_sorted_rows(
        result.select("doc_id", "text", "removed_lines", "node")
    ) == [
        (1, None, [], "extra"),
        (2, "", [], "extra"),
        (3, "\n \n", [], "extra"),
        (4, "a\nb", [2], "extra"),
        (4, "a\nb", [2], "extra"),
        (5, "", [0], "extra"),
        (6, long_line, [], "extra"),
        (7, "own\n", [1], "extra"),
        (None, "😀", [], "extra"),
    ]


def test_materialized_row_counts_do_not_exceed_line_count(spark, monkeypatch):
    row_counts, materialize = [], steps.materialize

    def materialize_and_count(df, **options):
        materialized_df = materialize(df, **options)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(steps, "materialize", materialize_and_count)
    rng = random.Random(4)
    lines = [" ".join(generate_words(rng, 30)) for _ in range(99)]
    lines.append(f"{lines[0]} x")
    texts = {n: "\n".join(lines[n::10]) for n in range(10)}
    result = deduplicate_lines(documents(spark, texts.items()))
    assert (
        dict(result.select("doc_id", "text").collect())
        == remove_duplicate_lines(texts)
        != texts
    )
    assert max(row_counts) == len(lines)


def test_finds_near_duplicates_with_duplicate_or_null_doc_ids(spark):
    rng = random.Random(5)
    line_a, line_b, line_c = (" ".join(generate_words(rng, 40)) for _ in range(3))
    originals = [
        (None, f"\n {line_a.upper()}\r"),
        (1, f"a\n\n{line_b}"),
        (1, f"{line_c}\nb\nc"),
    ] * 2
    result = deduplicate_lines(
        documents(spark, [*originals, (2, f"{line_a} x\n{line_b} x\nd\n{line_c} x")])
    )
    assert result.count() == 7
    changed_df = result.filter("size(removed_lines) > 0").select(
        "doc_id", "text", "removed_lines"
    )
    assert collect_sorted_rows(changed_df) == [(2, "d", [0, 1, 3])]


def test_ignores_leading_and_trailing_ascii_whitespace(spark):
    padded = [
        line for space in " \t\x0b\x0c\r" for line in (f"{space}a", f"a{space}", space)
    ]
    result = deduplicate_lines(
        documents(spark, [(1, "\n".join(["a", *padded, "a\xa0"]))])
    )
    assert result.first()["text"] == "a\n \n\t\n\x0b\n\x0c\n\r\na\xa0"


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(documents(spark, [])).isEmpty()
