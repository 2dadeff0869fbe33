"""Line- and document-level quality filters, using only DataFrame functions and no shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.functions.binding import let
from meterbook.llm.text import has_word, lines, empty_if_null, positions, total, words

SYMBOLS = "#*$%&|<>"

# Lowercase phrases found in legal notices, consent banners and other site boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "skip to content",
    "spdx-license-identifier",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use of cookies",
    "uses cookies",
)

RULES = ("navigation", "boilerplate", "punctuation")

_SENTENCE_END = r"""[.!?…]["'”’»)\]]{0,3}(?:\s|$)|[。！？।؟]"""
_MENU_SEPARATOR = r"[|•·›]|\s[>»]\s"
_NOISE = r"[#*$%&<>]|[!?]{2}"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for removing lines and rejecting documents."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.4
    # A line with two or more separators is a menu if its average entry length is at most this.
    max_menu_entry_chars: int = 25
    # Symbols and doubled exclamation or question marks, per character of a line.
    max_noise_share: float = 0.08
    # Longer lines are treated as prose even if they contain a boilerplate phrase.
    max_boilerplate_chars: int = 200
    boilerplate_phrases: Sequence[str] = BOILERPLATE_PHRASES


def clean_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove lines that violate a rule, then flag documents that lost too much text.

    `documents` has `doc_id` and `text`. Rows are evaluated independently, so duplicate rows and
    null ids are preserved, and empty input yields empty output. The result has:

    - metrics for the full input text: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`
      (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words in a trigram
      that occurs more than once);
    - `base_failed`, true if the text is too short or too repetitive;
    - `kept`, true unless `base_failed` or the `lost_share` of characters exceeds the threshold;
    - the cleaned `text`, and the number of lines each rule removed, e.g. `n_navigation_lines`.

    Null text is treated as empty and therefore fails. Blank lines never violate a rule. Texts of
    any length are measured in full, in O(n log n) time for n words.
    """
    text = F.col("text")
    labeled_lines = F.transform(
        "lines",
        lambda line: F.struct(
            line.alias("line"), _first_violated_rule(line, rules).alias("rule")
        ),
    )
    tokenized = (
        documents.select("doc_id", empty_if_null("text").alias("text"))
        .withColumns({"words": words(text), "lines": lines(text)})
        .withColumns({"judged": labeled_lines, "worded": F.filter("lines", has_word)})
    )
    removed_lines = F.filter("judged", lambda x: x["rule"].isNotNull())["line"]
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
        "n_dup_lines": F.size("worded") - F.size(F.array_distinct("worded")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
    }
    rule_counts = {
        f"n_{rule}_lines": _count_occurrences(F.col("judged.rule"), rule)
        for rule in RULES
    }
    valid_lines = F.filter("judged", lambda x: x["rule"].isNull())["line"]
    lost_share = F.coalesce(
        F.try_divide(_count_chars(removed_lines), _count_chars(F.col("worded"))),
        F.lit(0.0),
    )
    metrics = tokenized.select(
        "doc_id",
        *(
            count.cast("bigint").alias(name)
            for name, count in (counts | rule_counts).items()
        ),
        lost_share.alias("lost_share"),
        F.concat_ws("\n", valid_lines).alias("text"),
    )
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    is_valid = ~base_failed & (F.col("lost_share") <= rules.max_lost_share)
    flag_cols = [base_failed.alias("base_failed"), is_valid.alias("kept")]
    return metrics.select(
        "doc_id", *counts, *flag_cols, "lost_share", *rule_counts, "text"
    )


def _first_violated_rule(line: Column, rules: QualityRules) -> Column:
    """Return the first rule in `RULES` that the line violates, or null if it passes them all."""
    n_chars = F.length(line)
    is_menu = let(
        F.regexp_count(line, F.lit(_MENU_SEPARATOR)).cast("bigint"),
        lambda count: (count >= 2)
        & (n_chars <= (count + 1) * rules.max_menu_entry_chars),
    )
    has_phrase = let(
        F.lower(line),
        lambda lower: reduce(
            or_, map(lower.contains, rules.boilerplate_phrases), F.lit(False)
        ),
    )
    is_noisy = F.regexp_count(line, F.lit(_NOISE)) > rules.max_noise_share * n_chars
    return (
        F.when(~has_word(line), F.lit(None))
        .when(is_menu, "navigation")
        .when((n_chars <= rules.max_boilerplate_chars) & has_phrase, "boilerplate")
        .when(~line.rlike(_SENTENCE_END) | is_noisy, "punctuation")
    )


def _count_repeated_words(text_words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Trigrams are sorted so that duplicates are adjacent.
    """
    count = F.size(text_words) - 2
    shifted = [
        F.slice(text_words, shift + 1, count).alias(f"word{shift}")
        for shift in range(3)
    ]
    sorted_trigrams = F.sort_array(
        F.arrays_zip(*shifted, F.sequence(F.lit(1), count).alias("start"))
    )

    def count_covered_words(trigrams: Column) -> Column:
        def equals_next(i: Column) -> Column:
            matches = [
                trigrams[i][f"word{n}"] == trigrams[i + 1][f"word{n}"] for n in range(3)
            ]
            return matches[2] & matches[1] & matches[0]

        def get_word_positions(i: Column) -> Column:
            starts = trigrams[i]["start"], trigrams[i + 1]["start"]
            return F.array(*(start + shift for start in starts for shift in range(3)))

        dup_indices = F.filter(positions(F.size(trigrams) - 1), equals_next)
        return F.size(
            F.array_distinct(F.flatten(F.transform(dup_indices, get_word_positions)))
        )

    return F.when(count >= 2, let(sorted_trigrams, count_covered_words)).otherwise(0)


def _count_chars(texts: Column) -> Column:
    return total(F.transform(texts, lambda text: F.length(text)))


def _count_occurrences(values: Column, target: str) -> Column:
    return F.size(F.filter(values, lambda value: value == target))
