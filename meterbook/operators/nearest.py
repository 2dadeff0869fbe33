"""Fuzzy string matching by Levenshtein distance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.operators.joins import attach_salted

# Maximum length difference in the first pass. Affects performance only, never the result.
_INITIAL_DISTANCE_THRESHOLD = 2


def add_nearest_match(df: DataFrame, column: str, reference_df: DataFrame) -> DataFrame:
    """Add the `nearest` match for `column` from `reference_df`, and its edit `distance`.

    `df` must have one row per string, and `reference_df` a single column. Ties go to the string
    that sorts first. Both new columns are null if there are no candidates.

    The length difference is a lower bound on edit distance. The first pass compares strings of
    similar length, and its best distance bounds the lengths searched in the second pass. The
    result is exact at any distance. Length is a low-cardinality join key, so the join is salted
    by the input string.
    """
    candidates = reference_df.toDF("_candidate").withColumn(
        "_length", F.length("_candidate")
    )
    max_length = candidates.agg(F.max("_length")).first()[0] or 0
    length = F.length(column)

    def find_best_matches(
        query_df: DataFrame, max_length_diff: Column, threshold: Column
    ) -> DataFrame:
        candidate_lengths = F.sequence(
            F.least(F.greatest(length - max_length_diff, F.lit(0)), F.lit(max_length)),
            F.least(length + max_length_diff, F.lit(max_length)),
        )
        exploded_df = query_df.withColumn("_length", F.explode(candidate_lengths))
        pairs = attach_salted(exploded_df, candidates, ["_length"])
        # levenshtein exits early and returns -1 once the distance exceeds the threshold.
        distance = F.call_function(
            "levenshtein", F.col(column), F.col("_candidate"), threshold
        )
        match = F.struct("distance", F.col("_candidate").alias("nearest"))
        best_match = F.min(F.when(F.col("distance") >= 0, match)).alias("_best")
        matches = (
            pairs.withColumn("distance", distance).groupBy(*df.columns).agg(best_match)
        )
        return matches.select(*df.columns, "_best.nearest", "_best.distance")

    max_distance = F.greatest(length, F.lit(max_length))
    initial_matches = find_best_matches(
        df, F.lit(_INITIAL_DISTANCE_THRESHOLD), max_distance
    )
    upper_bound = F.coalesce("distance", max_distance)
    return find_best_matches(initial_matches, upper_bound, upper_bound)
