"""Split an HTML page into text blocks in one linear pass that tolerates malformed markup, and select the main content."""

import re
import zlib
from collections import Counter, defaultdict
from html import unescape
from itertools import zip_longest
from typing import NamedTuple

# Zones inferred from the markup, ordered from least to most likely to be main content. ``FURNITURE`` is boilerplate.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)

# HTML element categories: never rendered as text, void (no content), and block-level.
_NON_RENDERED_TAGS = "script style title textarea noscript iframe noframes".split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
# Open elements that a start tag implicitly closes, innermost first. Any block-level tag closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ["li"],
    "dd": ["dd", "dt"],
    "dt": ["dd", "dt"],
    "td": ["td", "th"],
    "th": ["td", "th"],
    "tr": ["td", "th", "tr"],
    "body": ["head"],
}
# Tags, and words in a class, ID or role, that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo related replies share sidebar social sponsor sponsored subscribe""".split()
)
# Words that only describe an element's position or layout, as in ``share-buttons`` or ``sidebar-left``.
_LAYOUT_WORDS = set(
    """area articles bar block body bottom box buttons container desktop form icons inline inner item left links list
    main mobile outer page panel post posts primary reader right secondary section signup site slot sticky stories
    thread top unit user widget wrap wrapper""".split()
)
# Classes such as ``has-sidebar`` or ``tag-social`` describe the page, not their element.
_DESCRIPTIVE_CLASS_RE = re.compile(
    r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*", re.IGNORECASE
)
_NAME_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_STRIP_DIGITS_TABLE = str.maketrans("", "", "0123456789")
# A container overrides a marked zone if it has more than this multiple of the zone's characters, plus a short sentence.
_OUTWEIGHED, _SENTENCE_CHARS = 2, 25

_REGEX_FLAGS = re.IGNORECASE | re.DOTALL | re.ASCII
_ATTRIBUTES_PATTERN = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?)?[^>=]*+)*+"""
_NON_RENDERED_ELEMENT_PATTERN = "|".join(
    rf"{name}(?=[\s/>]).*?(?:</{name}(?=[\s/>])[^>]*+>?|\Z)"
    for name in _NON_RENDERED_TAGS
)
_TAG_RE = re.compile(
    rf"<(?:{_NON_RENDERED_ELEMENT_PATTERN}|(/?[a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?|!(?=--).*?(?:--!?>|\Z)|[!?/][^>]*+>?)",
    _REGEX_FLAGS,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?"""
)
_INVISIBLE_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Decimal character references with eight or more digits are out of range, and ``unescape`` raises on thousands of digits.
_LONG_CHAR_REF_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A block of text. ``style`` is a hash of the tags and classes on the path to the block.

    ``parent``, ``article`` and ``suspect`` are IDs of enclosing elements (0 if none): its container, the innermost
    article, and the innermost element suspected of being boilerplate. ``suspect_parent`` is that element's container.
    """

    text: str
    zone: int
    style: int
    parent: int
    article: int
    suspect: int
    suspect_parent: int
    is_headline: bool
    is_mostly_links: bool

    @property
    def is_open(self) -> bool:
        """Whether the markup is inconclusive, so the block must be classified by repetition across pages."""
        return self.zone == UNMARKED or self.suspect > 0


class _Element(NamedTuple):
    """An open element. ``block`` is the innermost open block's depth; ``number`` and ``parent`` refer to that block."""

    name: str
    zone: int = UNMARKED
    in_form: bool = False
    style: int = 0
    block: int = 0
    number: int = 0
    parent: int = 0
    article: int = 0
    suspicion: tuple[int, int] = (0, 0)


def extract_text_blocks(html: str) -> tuple[list[Block], int]:
    """Return the non-boilerplate blocks, with entities decoded and whitespace collapsed, and the highest zone found."""
    parser = _PageParser()
    tokens = iter(_TAG_RE.split(html))
    for text, tag, attributes in zip_longest(tokens, tokens, tokens):
        if text:
            parser.add_text(
                unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", text)) if "&" in text else text
            )
        if tag and tag[0] == "/":
            parser.end(tag[1:].lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.end_block()
    return parser.blocks, parser.best_zone


def select_main_blocks(
    blocks: list[Block], best_zone: int, repeated: list[bool], template: list[bool]
) -> list[str]:
    """Return a page's main-content texts, given which blocks repeat on its host and which are in the host's template."""
    zone = _select_main_zone(blocks, best_zone, repeated)
    eligible = [
        index
        for index, block in enumerate(blocks)
        if block.zone == zone and not (block.is_open and block.is_mostly_links)
    ]
    candidates = [index for index in eligible if not template[index]]
    if zone != UNMARKED:
        # An article flagged mostly as template is more likely a near-duplicate of most other pages on its host.
        candidate_chars, eligible_chars = (
            sum(len(blocks[index].text) for index in indices)
            for indices in (candidates, eligible)
        )
        candidates = (
            eligible
            if 2 * len(candidates) < len(eligible)
            and 2 * candidate_chars < eligible_chars
            else candidates
        )
    # The body is the container with the most unique text. Repeated quotations among its paragraphs are kept.
    scores = _score_containers(
        [
            blocks[index]
            for index in [index for index in candidates if not repeated[index]]
            or candidates
        ]
    )
    body = max(scores, key=scores.get, default=None)
    article_lengths = Counter()
    for index in candidates:
        article_lengths[blocks[index].article] += len(blocks[index].text)
    max_article_length = max(article_lengths.values(), default=0)

    def should_keep(block: Block, is_repeated: bool) -> bool:
        is_near_body = (
            zone != UNMARKED
            or block.suspect in (0, body.suspect)
            or block.suspect_parent == body.parent
        )
        is_teaser = _OUTWEIGHED * article_lengths[block.article] < max_article_length
        return not is_teaser and (
            _container_key(block) == body
            or is_near_body
            and not (block.is_open and is_repeated)
        )

    return [
        blocks[index].text
        for index in candidates
        if should_keep(blocks[index], repeated[index])
    ]


def _select_main_zone(blocks: list[Block], zone: int, repeated: list[bool]) -> int:
    """Return the highest marked zone, or a lower one with so much more unique text that it looks like a teaser or comment.

    The highest zone is always chosen, regardless of length, if it contains the page's only headline.
    """
    if all(block.zone == zone for block in blocks) or [
        block.zone for block in blocks if block.is_headline
    ] == [zone]:
        return zone
    prose = [
        (block, is_repeated)
        for block, is_repeated in zip(blocks, repeated, strict=True)
        if not block.is_mostly_links
    ]
    scores = _score_containers(
        [block for block, is_repeated in prose if not is_repeated and not block.suspect]
    )
    for lower_zone in range(zone - 1, FURNITURE, -1):
        threshold = (
            _OUTWEIGHED
            * sum(len(block.text) for block, _ in prose if block.zone == zone)
            + _SENTENCE_CHARS
        )
        if any(
            container.zone == lower_zone and score > threshold
            for container, score in scores.items()
        ):
            zone = lower_zone
    return zone


def _container_key(block: Block) -> Block:
    """Return a grouping key shared by sibling blocks with the same style."""
    return Block("", *block[1:-1], False)


def _score_containers(blocks: list[Block]) -> Counter:
    """Score each container by character count, in page order. Suspected boilerplate is down-weighted."""
    scores = Counter()
    for block in blocks:
        scores[_container_key(block)] += len(block.text) / (
            _OUTWEIGHED if block.suspect else 1
        )
    return scores


class _PageParser:
    def __init__(self):
        self.blocks, self.best_zone = [], UNMARKED
        self._open = [_Element("")]
        self._depths = defaultdict(list)
        self._texts = []
        self._link_chars = 0
        self._n_blocks = 0

    def add_text(self, text: str) -> None:
        current = self._open[-1]
        if current.zone != FURNITURE or self._open[current.block].zone == FURNITURE:
            self._texts.append(text)
            self._link_chars += len(text) if self._depths["a"] else 0

    def start(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self.end_block()
            for implied_tag in ("p", *_IMPLIED_END_TAGS.get(name, ())):
                if self._open[self._open[-1].block].name == implied_tag:
                    self.end(implied_tag)
        elif name == "br":
            self.add_text(" ")
        if name not in _VOID_TAGS and not (name == "svg" and attributes.endswith("/")):
            self._push(name, attributes)

    def end(self, name: str) -> None:
        """Handle an end tag. It only closes an element that is open, and ordinary inline tags never close a block."""
        depths = self._depths[name]
        if name in _BLOCK_TAGS and (depths or name == "p"):
            self.end_block()
        if depths and (
            name in _BLOCK_TAGS
            or name in _BOILERPLATE_TAGS
            or name == "a"
            or depths[-1] > self._open[-1].block
        ):
            for _ in range(len(self._open) - depths[-1]):
                self._depths[self._open.pop().name].pop()

    def end_block(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            block = self._open[self._open[-1].block]
            if block.zone != FURNITURE and not block.in_form:
                context = (
                    block.zone,
                    block.style,
                    block.parent,
                    block.article,
                    *block.suspicion,
                )
                self.blocks.append(
                    Block(
                        text,
                        *context,
                        block.name == "h1",
                        2 * self._link_chars > len(text),
                    )
                )
        self._texts, self._link_chars = [], 0

    def _push(self, name: str, raw_attributes: str) -> None:
        (
            _,
            parent_zone,
            in_form,
            style,
            block_depth,
            block_id,
            parent_id,
            article_id,
            suspect_ids,
        ) = self._open[-1]
        attributes = (
            {
                key.lower(): "".join(value)
                for key, *value in _ATTRIBUTE_RE.findall(raw_attributes)
            }
            if raw_attributes
            else {}
        )
        zone, is_suspect = _classify_zone(name, attributes, parent_zone)
        # Some sites wrap the whole page in a form, so content marked as main or article is not treated as part of one.
        in_form = name == "form" or in_form and zone <= parent_zone
        self.best_zone = max(self.best_zone, zone)
        if name in _BLOCK_TAGS:
            # Boilerplate is not counted, so pages that differ only in boilerplate get the same block IDs.
            self._n_blocks += zone != FURNITURE
            style = zlib.crc32(
                f"{name}.{attributes.get('class', '').translate(_STRIP_DIGITS_TABLE)}".encode(),
                style,
            )
            block_depth, block_id, parent_id = len(self._open), self._n_blocks, block_id
            article_id = block_id if name == "article" else article_id
            suspect_ids = (
                (0, 0)
                if zone > parent_zone
                else (block_id, parent_id) if is_suspect else suspect_ids
            )
        self._depths[name].append(len(self._open))
        self._open.append(
            _Element(
                name,
                zone,
                in_form,
                style,
                block_depth,
                block_id,
                parent_id,
                article_id,
                suspect_ids,
            )
        )


def _classify_zone(
    name: str, attributes: dict[str, str], parent_zone: int
) -> tuple[int, bool]:
    """Return the element's zone and whether its class, ID or role suggests boilerplate, as ``related-work`` does.

    A match is conclusive only if all remaining words are layout words, as in ``related-posts``.
    """
    if name in _BOILERPLATE_TAGS or name == "header" and parent_zone < ARTICLE:
        return FURNITURE, False
    is_suspect = False
    if attributes and name not in ("html", "body"):
        if "hidden" in attributes or _INVISIBLE_STYLE_RE.search(
            attributes.get("style", "").lower()
        ):
            return FURNITURE, False
        if name == "main" or attributes.get("role", "").lower() == "main":
            return max(parent_zone, MAIN), False
        boilerplate_words = (
            _BOILERPLATE_WORDS | {"header"}
            if parent_zone < MAIN
            else _BOILERPLATE_WORDS
        )
        # Ignore heading IDs, which are usually generated from the heading text.
        keys = ("class", "role") if name in _HEADING_TAGS else ("class", "id", "role")
        for token in _DESCRIPTIVE_CLASS_RE.sub(
            "", " ".join(attributes.get(key, "") for key in keys)
        ).split():
            words = {
                word.lower() for word in _NAME_WORD_RE.findall(token)
            } - _LAYOUT_WORDS
            if words and words <= boilerplate_words:
                return FURNITURE, False
            is_suspect |= not words.isdisjoint(boilerplate_words)
    if name == "main":
        return max(parent_zone, MAIN), False
    return (
        ARTICLE if name == "article" and parent_zone != FURNITURE else parent_zone
    ), is_suspect
