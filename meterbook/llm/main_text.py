"""Main text extraction from web pages by scoring their element trees."""

import re
from collections import Counter
from collections.abc import Set
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm.batches import Columns, map_text_batches

# HTML tags grouped by their role in extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "address caption dd dt figcaption li p pre summary".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | set(
    "article aside blockquote body center details dialog div dl fieldset figure footer form header"
    " hgroup hr main menu nav ol section table tbody td tfoot th thead tr ul".split()
)
_NON_CONTENT_TAGS = set(
    "aside audio button canvas dialog footer header iframe menu nav noscript object script"
    " select style svg template textarea title video".split()
)
# Open elements that each start tag implicitly closes, where HTML makes the end tag optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role that indicate boilerplate or article content.
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav"
    " navbar navigation newsletter notice pagination popup promo related replies share sidebar"
    " social sponsor sponsored subscribe widget".split()
)
_CONTENT_WORDS = set("article content entry main post story".split())
_STATE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_WHITE_SPACE = re.compile(r"\s{2,}|[^\S ]")

# Fraction of a paragraph's points added to its container and each successive ancestor.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9)
_CONTENT_BONUS = 25
_SIBLING_SCORE_RATIO = 0.2
_MAX_LINK_DENSITY = 0.5


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract each page's article, dropping menus, ads, notices, comments, scripts and markup.

    `pages` has an integer `page_id`, `url` and `html`. The result has `page_id`, `url`, `text` and
    `n_chars`. Character references are decoded, and all whitespace and block boundaries are
    normalized to single spaces.

    Each row is parsed independently and in full, regardless of length or nesting, with no shuffle.
    Duplicate rows and null ids or URLs are preserved, and empty input yields empty output. Null or
    empty pages, and pages without an article, yield empty text. Ties go to the first container.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        texts = [extract_article_text(html or "") for html in batch["html"].to_pylist()]
        return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

    inputs = pages.select(F.col("page_id").cast("bigint"), "url", "html")
    extracted = map_text_batches(
        inputs, extract_batch, "page_id bigint, url string, text string", "html"
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def extract_article_text(html: str) -> str:
    """Return the text of the top-scoring container and its qualifying siblings, in page order."""
    page = _Page(html)
    if page.frames:
        page = _Page(html, page.frames)
    best = _find_best_container(page)
    if best.score <= 0:
        return ""
    for element in page.elements:
        in_article = (
            element.parent is not None
            and element.parent.kept
            and not element.is_link_list
        )
        element.kept = (
            in_article or element is best or _should_include_sibling(element, best)
        )
    return " ".join(text for owner, text in page.blocks if owner.kept)


@dataclass(slots=True, eq=False, repr=False)
class _Element:
    """A block-level element, with totals aggregated over its subtree."""

    tag: str
    parent: "_Element | None"
    named_content: bool = False
    chars: int = 0
    link_chars: int = 0
    points: float = 0
    kept: bool = False

    @property
    def link_density(self) -> float:
        return min(self.link_chars / max(self.chars, 1), 1)

    @property
    def is_link_list(self) -> bool:
        return self.tag not in _PARAGRAPH_TAGS and self.link_density > _MAX_LINK_DENSITY

    @property
    def score(self) -> float:
        bonus = _CONTENT_BONUS if self.named_content and self.points else 0
        return (self.points + bonus) * (1 - self.link_density)


class _Page(HTMLParser):
    """Parses a page into block-level `elements` (parents first) and (owner, text) `blocks`.

    Boilerplate subtrees are skipped. However, a form or an element named like `sidebar-left` may
    turn out to wrap the main content. `frames` records the start positions of these wrappers, to
    be passed as `known_frames` in a second pass.
    """

    def __init__(
        self, html: str, known_frames: Set[tuple[int, int]] = frozenset()
    ) -> None:
        super().__init__()
        self.frames = set()
        self._known_frames = known_frames
        # Start positions of open elements that may wrap the main content, keyed by depth.
        self._forms, self._named = {}, {}
        self.elements = [_Element("", None)]
        self.blocks = []
        # Stack of open tags, each with the element that owns its text (None inside boilerplate).
        self._open: list[tuple[str, _Element | None]] = [("", self.elements[0])]
        self._open_count, self._run = Counter(), []
        self.feed(
            html.replace("<![", "<!-[")
        )  # The parser raises on unknown marked sections.
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            self.handle_endtag("p")
            while self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(self._open[-1][0])
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return
        owner = self._open[-1][1]
        names = _names(tag, attrs)
        if owner is None:
            self._note_frames(tag, attrs)
        if (
            tag in _NON_CONTENT_TAGS
            or _is_hidden(attrs)
            or self._opens_furniture(tag, names)
        ):
            owner = None
        elif owner and tag in _BLOCK_TAGS:
            owner = _Element(tag, owner, bool((names | {tag}) & _CONTENT_WORDS))
            self.elements.append(owner)
        self._open.append((tag, owner))
        self._open_count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._open_count[tag]:
            closed_tag = self._open[-1][0]
            if closed_tag in _BLOCK_TAGS:
                self._end_block()
            self._open.pop()
            self._open_count[closed_tag] -= 1
            self._forms.pop(len(self._open), None)
            self._named.pop(len(self._open), None)

    def handle_data(self, data: str) -> None:
        if owner := self._open[-1][1]:
            self._run.append(data)
            if self._open_count["a"]:
                owner.link_chars += len(data.strip())

    def _opens_furniture(self, tag: str, names: set[str]) -> bool:
        has_boilerplate_name = bool(names & _BOILERPLATE_WORDS)
        if (
            not (has_boilerplate_name or tag == "form")
            or self.getpos() in self._known_frames
        ):
            return False
        (self._named if has_boilerplate_name else self._forms)[
            len(self._open)
        ] = self.getpos()
        return True

    def _note_frames(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """Record content wrappers. `<article>` only marks plain forms, as comments use it too."""
        is_main = tag == "main" or ("role", "main") in attrs
        for starts, is_wrapper in (
            (self._named, is_main),
            (self._forms, is_main or tag == "article"),
        ):
            if is_wrapper:
                self.frames.update(starts.values())
                starts.clear()

    def _end_block(self) -> None:
        if self._run and (text := _WHITE_SPACE.sub(" ", "".join(self._run)).strip()):
            owner = next(owner for _, owner in reversed(self._open) if owner)
            owner.chars += len(text)
            self.blocks.append((owner, text))
        self._run.clear()


def _names(tag: str, attrs: list[tuple[str, str | None]]) -> set[str]:
    """Tokenize the class, id and role. Skip page-level tags, where these only describe layout."""
    if not attrs or tag in ("html", "body", "main"):
        return set()
    names = " ".join(
        value for key, value in attrs if value and key in ("class", "id", "role")
    )
    semantic_names = (
        name for name in names.split() if not name.startswith(_STATE_PREFIXES)
    )
    return {
        word.lower() for name in semantic_names for word in _NAME_WORD.findall(name)
    }


def _is_hidden(attrs: list[tuple[str, str | None]]) -> bool:
    return any(
        key == "hidden"
        or key == "style"
        and "display:none" in (value or "").replace(" ", "")
        for key, value in attrs
    )


def _find_best_container(page: _Page) -> _Element:
    """Find the article by scoring paragraphs on length and commas and propagating to ancestors."""
    for owner, text in page.blocks:
        points = (
            min(len(text) / 25, 1)
            + min(len(text) // 100, 3)
            + sum(map(text.count, ",，、"))
        )
        container = owner.parent if owner.tag in _PARAGRAPH_TAGS else owner
        for weight in _ANCESTOR_WEIGHTS:
            if container:
                container.points += points * weight
                container = container.parent
    for element in reversed(page.elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars

    best = ancestor = max(page.elements, key=lambda element: element.score)
    # A long section, list or quotation can outscore its enclosing article.
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    best = ancestor or best
    while best.tag != "article" and best.parent and best.parent.chars == best.chars:
        best.parent.points, best = max(best.parent.points, best.points), best.parent
    return best


def _should_include_sibling(element: _Element, best: _Element) -> bool:
    """Return whether a sibling of the best container qualifies, by score or as plain prose."""
    if (
        element.parent is not best.parent
        or element.link_density > _MAX_LINK_DENSITY / 2
    ):
        return False
    if best.tag == "article" and element.tag != "article":
        return False
    return (
        element.tag in _PARAGRAPH_TAGS | {"section"}
        or element.score >= _SIBLING_SCORE_RATIO * best.score
    )
