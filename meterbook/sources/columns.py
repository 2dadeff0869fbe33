"""Normalize source column names that are not known in advance."""

import re
from collections.abc import Iterable
from itertools import chain, count


def normalize_column_names(
    source_names: Iterable[str], taken: Iterable[str]
) -> dict[str, str]:
    """Map each source name to a unique snake_case name that is not in `taken`.

    Column names are case-insensitive in Spark but not in the sources, so two source names may
    normalize to the same name. The later one then gets a numeric suffix.
    """
    used_names = set(taken)
    name_mapping = {}
    for source_name in source_names:
        words = re.findall(r"[A-Z]+(?![a-z])[0-9]*|[A-Z]?[a-z0-9]+", source_name)
        base_name = "_".join(words).lower() or "unnamed"
        candidates = chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
        )
        name_mapping[source_name] = next(
            name for name in candidates if name not in used_names
        )
        used_names.add(name_mapping[source_name])
    return name_mapping
