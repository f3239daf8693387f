"""Parse an HTML page into a flat list of text blocks annotated with markup features."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import takewhile
from typing import NamedTuple

# HTML elements grouped by role.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAG_PATTERN = "iframe|noscript|script|style|textarea|title"
_IGNORED_TAGS = set("audio button canvas object select svg template video".split())
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_WRAPPER_TAGS = set(
    "blockquote dl figure li ol p table tbody tfoot thead tr ul".split()
)
_LANDMARK_TAGS = set("aside dialog footer header menu nav".split())
_BLOCK_TAGS = (HEADING_TAGS | _WRAPPER_TAGS | _LANDMARK_TAGS) | set(
    "address article body caption center dd details div dt fieldset figcaption form hgroup hr html "
    "legend main pre section summary td th".split()
)

# The open elements that a start tag implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"th": {"td", "th"}, "tr": {"td", "th", "tr"}}

# Keywords in a class, id or role attribute that suggest boilerplate or main content.
_BOILERPLATE_HINTS = set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline "
    "comment comments complementary consent contentinfo cookie cookies copyright disclaimer "
    "discussion foot footer gdpr header legal login masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo recommended related replies reply responses search "
    "share sharing side sidebar signup social sponsor sponsored subscribe tags toolbar topbar "
    "widget".split()
)
_ARTICLE_HINTS = {"article", "entry", "post", "story"}
_CONTENT_HINTS = {"content", "main"}
_STATE_PREFIXES = ("has-", "no-", "with-", "category-", "tag-")

# Match a comment, raw text element, tag or declaration. End of input terminates any of them.
_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*"[^"]*+"|=\s*'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW_TEXT_TAG_PATTERN})(?=[\s>]){_ATTRIBUTE_LIST_PATTERN}(?<!/)>.*?(?:</\1\b[^>]*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTE_LIST_PATTERN})>?|<[!?/][^>]*>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{1000,};?")
_HINT_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Scope(NamedTuple):
    """An open element and the state its text inherits.

    ``mark`` ranks how strongly the markup indicates main content. ``marked_at`` and
    ``furniture_at`` are the indices of the innermost content and boilerplate elements, respectively.
    """

    tag: str = ""
    block_tag: str = ""
    first_block: int = 0
    unread: bool = False
    link: bool = False
    mark: int = 0
    marked_at: int = 0
    furniture_at: int = 0


@dataclass
class Block:
    """A text block. ``container`` is the block range of its nearest multi-block ancestor."""

    text: str
    words: int
    link_density: float
    scope: Scope
    container: range = range(0)


class Page:
    """A parsed page: non-empty ``blocks`` in order and multi-block ``containers``, innermost first.

    A block ends at a block-level element or two consecutive line breaks. Character references are
    decoded and whitespace is collapsed. Scripts, styles, controls and hidden elements are skipped.
    Unclosed and unmatched tags are tolerated.
    """

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.containers: list[range] = []
        self._frames = {0}
        self._scopes = [Scope()]
        self._open_tags: Counter[str] = Counter()
        self._uncontained: list[int] = []
        self._parts: list[tuple[str, Scope]] = []
        self._after_break = False

        position = 0
        for element_index, markup in enumerate(_MARKUP_PATTERN.finditer(html), 1):
            self._text(html[position : markup.start()])
            position = markup.end()
            if markup["end"]:
                self._end_tag(markup["tag"].lower())
            elif markup["tag"]:
                self._start_tag(
                    markup["tag"].lower(), markup["attributes"], element_index
                )
        self._text(html[position:])
        while self._scopes:
            self._close_innermost()

    def is_furniture(self, block: Block) -> bool:
        """Return whether the markup identifies the block as boilerplate, such as a menu or ad."""
        return block.scope.furniture_at not in self._frames

    def _text(self, text: str) -> None:
        if text and not self._scopes[-1].unread:
            decoded = (
                unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text))
                if "&" in text
                else text
            )
            self._parts.append((decoded, self._scopes[-1]))
            self._after_break &= text.isspace()

    def _start_tag(self, tag: str, attributes: str, element_index: int) -> None:
        if tag == "br":
            if self._after_break:
                self._end_block()
            self._text(" ")
            self._after_break = True
        elif tag == "a":
            self._end_tag("a")
        elif tag in _BLOCK_TAGS:
            while self._scopes[-1].block_tag in {"p", *_IMPLIED_END_TAGS.get(tag, ())}:
                self._close_innermost()
            self._end_block()
        if tag in _VOID_TAGS or attributes[-2:] in ("/", " /", '"/', "'/"):
            return
        scope = self._scope_of(tag, attributes, element_index)
        if tag == "main" or (tag == "h1" and scope.marked_at > scope.furniture_at):
            self._note_frames(scope)
        self._scopes.append(scope)
        self._open_tags[tag] += 1

    def _note_frames(self, content_scope: Scope) -> None:
        """Ignore boilerplate class names and forms that wrap the content; still trust landmarks."""
        if content_scope.furniture_at not in self._frames:
            ancestors = takewhile(
                lambda scope: scope.tag not in _LANDMARK_TAGS, self._scopes
            )
            self._frames |= {scope.furniture_at for scope in ancestors}

    def _end_tag(self, tag: str) -> None:
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(target_depth, 0):
            self._close_innermost()

    def _scope_of(self, tag: str, attributes: str, element_index: int) -> Scope:
        parent = self._scopes[-1]
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        hints = (
            _extract_hints(attrs)
            if attrs and tag not in ("html", "body", "main")
            else set()
        )
        boilerplate_hints = (hints & _BOILERPLATE_HINTS) | (
            {tag} & {"form", *_LANDMARK_TAGS}
        )
        if parent.mark > 1 or hints & _ARTICLE_HINTS:
            boilerplate_hints.discard("header")
        content_rank = (
            0
            if boilerplate_hints or tag not in _BLOCK_TAGS
            else _rank_content_markup(tag, hints)
        )
        hidden = "hidden" in attrs or bool(
            _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
        )
        return Scope(
            tag=tag,
            block_tag=(
                tag if tag in _BLOCK_TAGS or tag in _IGNORED_TAGS else parent.block_tag
            ),
            first_block=len(self.blocks),
            unread=parent.unread or tag in _IGNORED_TAGS or hidden,
            link=parent.link or (tag == "a" and "href" in attrs),
            mark=max(parent.mark, content_rank),
            marked_at=element_index if content_rank else parent.marked_at,
            furniture_at=element_index if boilerplate_hints else parent.furniture_at,
        )

    def _close_innermost(self) -> None:
        scope = self._scopes[-1]
        is_block = scope.tag in _BLOCK_TAGS or len(self._scopes) == 1
        if is_block:
            self._end_block()
        self._open_tags[self._scopes.pop().tag] -= 1
        block_range = range(scope.first_block, len(self.blocks))
        if not self._scopes or (
            is_block and scope.tag not in _WRAPPER_TAGS and len(block_range) > 1
        ):
            self.containers.append(block_range)
            while self._uncontained and self._uncontained[-1] in block_range:
                self.blocks[self._uncontained.pop()].container = block_range

    def _end_block(self) -> None:
        if not self._parts or self._scopes[-1].unread:
            return
        parts, self._parts = self._parts, []
        if words := "".join(text for text, _ in parts).split():
            part_lengths = [(len(text.strip()), scope) for text, scope in parts]
            link_length = sum(length for length, scope in part_lengths if scope.link)
            link_density = link_length / sum(length for length, _ in part_lengths)
            _, scope = max(part_lengths, key=lambda part: part[0])
            self._uncontained.append(len(self.blocks))
            self.blocks.append(Block(" ".join(words), len(words), link_density, scope))


def _extract_hints(attrs: dict[str, str]) -> set[str]:
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    hint_text = " ".join(name for name in names if not name.startswith(_STATE_PREFIXES))
    return {word.lower() for word in _HINT_WORD_PATTERN.findall(hint_text)}


def _rank_content_markup(tag: str, hints: set[str]) -> int:
    if tag == "article":
        return 3
    return (
        2
        if hints & _ARTICLE_HINTS
        else int(tag == "main" or bool(hints & _CONTENT_HINTS))
    )
