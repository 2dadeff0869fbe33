"""Minimal HTML parsing for table extraction.

The patterns use possessive quantifiers to avoid backtracking, so a long or truncated page neither
overflows the stack nor takes quadratic time.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches the rest of a tag after its name. Quoted attribute values may contain angle brackets.
_TAG_SUFFIX_PATTERN = r"""(?=[\s/>])(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^<>])*+>"""
_TAG_PATTERN = rf"</?[a-zA-Z][^\s/<>]*+{_TAG_SUFFIX_PATTERN}"
_COMMENT_OR_SCRIPT_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<script(?=[\s/>]).*?(?:</script\s*+>|\z)"
)

# Decode the ampersand last to avoid double-decoding "&amp;lt;".
_ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&amp;": "&",
}


def strip_comments_and_scripts(html: Column | str) -> Column:
    """Remove comments and scripts from an HTML page."""
    return F.regexp_replace(html, _COMMENT_OR_SCRIPT_PATTERN, "")


def elements(markup: Column | str, tag: str) -> Column:
    """Extract the inner HTML of closed elements matching the regex `tag`, in document order."""
    content_pattern = rf"(?:[^<]++|<(?!/?{tag}[\s/>]))*+"
    pattern = rf"(?i)<{tag}{_TAG_SUFFIX_PATTERN}({content_pattern})</{tag}\s*+>"
    return F.regexp_extract_all(markup, F.lit(pattern), 1)


def plain_text(markup: Column) -> Column:
    """Convert HTML to text: replace tags with spaces, decode entities and collapse whitespace."""
    text = F.regexp_replace(markup, _TAG_PATTERN, " ")
    for entity, character in _ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    # Most cells are already plain text, and one regex check is much cheaper than the replacements.
    needs_cleaning = markup.rlike(r"[<&\t-\r]|  ")
    return F.trim(
        F.when(needs_cleaning, F.regexp_replace(text, r"\s+", " ")).otherwise(markup)
    )
