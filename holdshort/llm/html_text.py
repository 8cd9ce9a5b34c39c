"""Extract the main text of web pages by scoring their element tree.

Each text block is scored by its length and comma count, and the score propagates to its ancestors with a weight that
decays at each level. A container's score is discounted by its link density. The article consists of the top-scoring
container and any siblings that score nearly as well or look like prose. Boilerplate is detected by tag, role and
class, and is excluded from both scoring and the output.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from holdshort.llm.slabs import decode_strings, map_slabs, encode_utf8

# Elements that structure prose, and so are never candidates for the article container.
PROSE_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre summary "
    "table tbody tfoot th thead tr ul".split()
)
CONTAINER_TAGS = frozenset(
    "article center details div fieldset form main section td".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS | {"br", "hr"}
LINK_CONTAINER_TAGS = CONTAINER_TAGS | {"ol", "ul"}
# Elements whose content is not readable text, and void elements, which have no content.
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template title video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in a tag, class, id or role that indicate boilerplate or article content.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog foot footer form header masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply share side sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())

CHARACTERS_PER_POINT = 100
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 4, 1 / 8, 1 / 16)
ARTICLE_FACTOR = 1.5
ARTICLE_BONUS = 10
SIBLING_SCORE_RATIO = 0.2
MIN_SIBLING_SCORE = 5
MAX_LINK_DENSITY = 0.5

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|textarea)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^=>]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile("&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: "_Element | None"
    words: frozenset[str] = frozenset()
    is_furniture: bool = False
    is_hidden: bool = False
    holds_title: bool = False
    characters: int = 0
    link_characters: int = 0
    points: float = 0.0

    @property
    def link_density(self) -> float:
        return self.link_characters / max(self.characters, 1)

    @property
    def score(self) -> float:
        is_article = self.points and self.words & ARTICLE_KEYWORDS
        return (
            self.points * ARTICLE_FACTOR + ARTICLE_BONUS if is_article else self.points
        ) * (1 - self.link_density)


class _Block(NamedTuple):
    owner: _Element
    text: str
    link_characters: int


class _Page:
    """A parsed page: its ``elements``, parents first, and its ``blocks`` of visible text in document order."""

    def __init__(self, html: str):
        self.elements = [_Element("body", None)]
        self.blocks = []
        self._open = [self.elements[0]]
        self._open_tags = Counter()
        self._owner = self.elements[0]
        self._text = []
        self._link_text = []
        self._in_link = False
        position = 0
        for markup in _MARKUP.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            if markup["closing"]:
                self._end(markup["tag"].lower())
            elif markup["tag"]:
                self._start(markup["tag"].lower(), markup["attributes"])
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].is_hidden:
            self._owner = self._open[-1]
            self._text.append(
                unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
            )
            if self._in_link:
                self._link_text.append(self._text[-1])

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self.blocks.append(
                _Block(
                    self._owner, text, len(" ".join("".join(self._link_text).split()))
                )
            )
        self._text, self._link_text = [], []

    def _start(self, tag: str, raw_attrs: str) -> None:
        attrs = {name.lower(): value for name, value in _ATTRIBUTE.findall(raw_attrs)}
        if tag == "a":
            self._in_link = "href" in attrs
        if tag in BLOCK_TAGS:
            self._end_block()
            while tag != "br" and self._open[-1].tag in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close_innermost()

        is_hidden = (
            tag in NON_CONTENT_TAGS
            or "hidden" in attrs
            or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
        )
        has_content = tag not in VOID_TAGS and (
            tag in BLOCK_TAGS or not raw_attrs.endswith("/")
        )
        if has_content and (
            tag in BLOCK_TAGS or is_hidden and tag not in ("html", "body")
        ):
            names = " ".join(
                [tag, *(attrs.get(name, "") for name in ("class", "id", "role"))]
            )
            keywords = frozenset(map(str.lower, _NAME_PART.findall(names)))
            parent = self._open[-1]
            element = _Element(
                tag,
                parent,
                keywords,
                tag in BOILERPLATE_TAGS,
                is_hidden or parent.is_hidden,
                tag in ("h1", "main"),
            )
            self.elements.append(element)
            self._open.append(element)
            self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if tag in ("a", "li") or tag in BOILERPLATE_TAGS:
            self._in_link = False
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass

    def _close_innermost(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        return tag


def _accumulate_text_lengths(elements: list[_Element], blocks: list[_Block]) -> None:
    """Sum the text and link lengths of ``blocks`` over each element's subtree."""
    for element in elements:
        element.characters = element.link_characters = 0
    for block in blocks:
        block.owner.characters += len(block.text)
        block.owner.link_characters += block.link_characters
    for element in reversed(elements[1:]):
        element.parent.characters += element.characters
        element.parent.link_characters += element.link_characters
        element.parent.holds_title |= element.holds_title


def _remove_boilerplate(elements: list[_Element], blocks: list[_Block]) -> list[_Block]:
    """Drop the blocks inside boilerplate elements.

    An element containing the title and most of the page's text is a layout wrapper, so its keywords are ignored.
    """
    _accumulate_text_lengths(elements, blocks)
    for element in elements[1:]:
        is_wrapper = (
            element.holds_title and 2 * element.characters > elements[0].characters
        )
        element.is_furniture |= (
            element.parent.is_furniture
            or bool(element.words & BOILERPLATE_KEYWORDS)
            and not is_wrapper
        )
    return [block for block in blocks if not block.owner.is_furniture]


def _score_containers(elements: list[_Element], blocks: list[_Block]) -> None:
    """Add each block's points to its nearest container in full, and to higher containers with decaying weights."""
    containers = {None: None}
    for element in elements:
        containers[element] = (
            containers[element.parent] if element.tag in PROSE_TAGS else element
        )
    for block in blocks:
        points = 1 + block.text.count(",") + len(block.text) / CHARACTERS_PER_POINT
        ancestor = containers[block.owner]
        for weight in ANCESTOR_WEIGHTS:
            if ancestor is None:
                break
            ancestor.points += weight * points
            ancestor = containers[ancestor.parent]


def _find_best_container(elements: list[_Element]) -> _Element:
    """Return the top-scoring element, expanded to its enclosing ``<article>`` or to wrappers that add no text."""
    best = ancestor = max(elements, key=lambda element: element.score)
    while best.tag != "article" and (ancestor := ancestor.parent):
        if ancestor.tag == "article" or ancestor.characters == best.characters:
            best = ancestor
    return best


def _select_article_elements(elements: list[_Element]) -> set[_Element]:
    """Select the best container, its qualifying siblings and their descendants, except link-heavy containers."""
    best = _find_best_container(elements)
    score_threshold = max(
        MIN_SIBLING_SCORE,
        SIBLING_SCORE_RATIO * max(element.score for element in elements),
    )

    def is_article_sibling(sibling: _Element) -> bool:
        if (
            sibling.link_density > MAX_LINK_DENSITY
            or best.tag == "article" != sibling.tag
        ):
            return False
        has_same_class = len(best.words) > 1 and sibling.words == best.words
        return (
            sibling.score >= score_threshold
            or has_same_class
            or sibling.tag in PROSE_TAGS
        )

    selected = {best}
    for element in elements:
        is_link_heavy = (
            element.tag in LINK_CONTAINER_TAGS
            and element.link_density > MAX_LINK_DENSITY
        )
        if (
            element.parent in selected
            and not is_link_heavy
            or element.parent is best.parent
            and is_article_sibling(element)
        ):
            selected.add(element)
    return selected


def extract_article_text(html: str) -> str:
    """Extract the main text of a single HTML page."""
    page = _Page(html)
    blocks = _remove_boilerplate(page.elements, page.blocks)
    _accumulate_text_lengths(page.elements, blocks)
    _score_containers(page.elements, blocks)
    article_elements = _select_article_elements(page.elements)
    return "\n".join(block.text for block in blocks if block.owner in article_elements)


def extract_main_text(html: Column | str) -> Column:
    """Extract each page's article text: one block per line in document order, with whitespace normalised.

    Character references are decoded and ``<br>`` ends a block. Null, empty or boilerplate-only markup returns an
    empty string. Missing and unmatched end tags are tolerated, and ties between containers go to the first one.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(page) for page in decode_strings(pages)], pa.string()
        )

    return map_slabs(encode_utf8(html), lambda: extract_batch, "string")
