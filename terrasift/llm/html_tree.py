"""Parse HTML pages into trees of block elements with text runs as leaves, and extract per-node features."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import lru_cache
from html import unescape
from itertools import compress
from typing import NamedTuple

import numpy as np

from terrasift.llm.tree_crf import Forest

# Block-level tags grouped by semantic role. All other elements are treated as inline.
TAG_KINDS = {
    "paragraph": "p pre blockquote",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup",
    "list": "ul ol dl table thead tbody tfoot tr figure details",
    "item": "li dt dd td th caption figcaption summary",
    "box": "div section center",
    "article": "article",
    "main": "main",
    "menu": "nav menu",
    "header": "header",
    "footer": "footer address",
    "sidebar": "aside",
    "notice": "dialog",
    "form": "form fieldset",
    "control": "button select option label legend",
}
# Keywords in a class, id or role attribute that hint at an element's semantic role.
HINT_KINDS = {
    "content": "article content main post entry story text body prose blog",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar skip links toc",
    "header": "header masthead topbar logo brand hd hdr",
    "footer": "footer foot ft ftr contentinfo copyright colophon legal",
    "sidebar": "sidebar side aside rail widget widgets complementary",
    "notice": "cookie cookies consent gdpr notice alert modal popup overlay dialog alertdialog disclaimer paywall",
    "form": "form search login signup subscribe newsletter",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle banner promo sponsor sponsored",
    "extra": "related recommended popular trending teaser share sharing social tags byline meta",
    "comments": "comment comments reply replies respond responses discussion feedback disqus",
}
KINDS = ("text", "hidden", *(TAG_KINDS | HINT_KINDS))
FLOW_KINDS = ("text", "paragraph", "title", "heading", "list", "item")
BOILERPLATE_KINDS = (
    "menu",
    "header",
    "footer",
    "sidebar",
    "notice",
    "form",
    "control",
    "advert",
    "extra",
    "comments",
)

_KIND_BITS = {kind: 1 << index for index, kind in enumerate(KINDS)}
_TAG_BITS, _HINT_BITS = (
    {word: _KIND_BITS[kind] for kind, words in kinds.items() for word in words.split()}
    for kinds in (TAG_KINDS, HINT_KINDS)
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}
# Elements whose content is excluded from the page text.
_EMBED_TAGS = frozenset(
    "noscript template iframe svg video audio canvas object".split()
)
# Inline elements with these hints are split out of their block. Other hints, such as "brand", often mark article text.
_INTERRUPTING_KINDS_MASK = _KIND_BITS["advert"] | _KIND_BITS["comments"]
# Matches comment section headings in several common languages.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(\d+ (replies|responses)( to .*)?|\d+ (comments|thoughts) on .*|(leave|add|post) a (reply|comment)"
    r"|(\d+ |readers?'? )?(comments|kommentare?|commentaires?|coment[aá]rios?|commenti|reacties|комментарии))[\W\d]*",
    re.IGNORECASE,
)
# Matches an HTML comment, declaration or raw text element (each skipped entirely), or else a single tag.
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?"""
    r"""|(script|style|title|textarea)(?=[\s/>])(?:[^<>]*/>|.*?(?:</\1\s*>|\Z))"""
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?)""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_ATTRIBUTE_PATTERN = re.compile(
    r"hidden=|aria-hidden=.?true|style=.*(display:\s*none|visibility:\s*hidden)",
    re.IGNORECASE,
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class ParsedPages:
    """A batch of parsed pages, with nodes stored in document order.

    ``forest`` is the tree structure, ``texts`` each node's text (empty except for leaves) and ``page`` its page index.
    """

    def __init__(self, html_pages: Iterable[str | None]):
        nodes: list[tuple] = []
        for html in html_pages:
            _TreeBuilder(nodes).read(html or "")
        parents, depths, kinds, self.texts, link_lengths = zip(*nodes)
        self.forest = Forest(np.array(parents), np.array(depths))
        self.page = np.cumsum(np.array(depths) == 0) - 1
        self._kinds = np.array(kinds)
        # A table or list that wraps a title or several paragraphs is only there for layout, so treat it as a container.
        is_layout = (
            self.forest.sum_up(3 * self.is_kind("title") + self.is_kind("paragraph"))
            >= 3
        )
        is_layout &= self.is_kind("list", "item")
        self._kinds[is_layout] = (
            self._kinds[is_layout] & ~(_KIND_BITS["list"] | _KIND_BITS["item"])
            | _KIND_BITS["box"]
        )
        self._kinds[self._under_comments_heading()] |= _KIND_BITS["comments"]
        self._lengths = np.fromiter(map(len, self.texts), np.int64)
        self.plain_lengths = np.maximum(self._lengths - np.array(link_lengths), 0)

    def is_kind(self, *kinds: str) -> np.ndarray:
        return self._kinds & sum(_KIND_BITS[kind] for kind in kinds) != 0

    def page_totals(self, values: np.ndarray) -> np.ndarray:
        """Return, for each node, the sum of ``values`` over its page."""
        return np.bincount(self.page, values)[self.page]

    def joined(self, is_selected: np.ndarray) -> list[str]:
        """Return one string per page, joining the selected text leaves with blank lines."""
        blocks_by_page: list[list[str]] = [[] for _ in self.forest.roots]
        for node in np.flatnonzero(is_selected & self.is_kind("text")).tolist():
            blocks_by_page[self.page[node]].append(self.texts[node])
        return ["\n\n".join(blocks) for blocks in blocks_by_page]

    def features(self) -> np.ndarray:
        """Build the feature matrix, with one row per node.

        Features cover node kinds, text length, link density, and position relative to the title and the densest prose.
        """
        forest = self.forest
        text_length = forest.sum_up(self._lengths)
        plain_length = forest.sum_up(self.plain_lengths)
        link_density = (text_length - plain_length) / np.maximum(text_length, 1)
        contains_title = forest.sum_up(self.is_kind("title") & (link_density < 1)) > 0
        is_flow = self.is_kind(*FLOW_KINDS)
        boilerplate_depth = forest.sum_down(
            self.is_kind(*BOILERPLATE_KINDS) & ~contains_title
        )

        n_paragraphs = forest.sum_up(
            self.is_kind("paragraph") & (boilerplate_depth == 0)
        )
        is_titled_article = (
            self.is_kind("article") & contains_title & (n_paragraphs > 0)
        )
        overlaps_article = (
            forest.sum_up(is_titled_article) + forest.sum_down(is_titled_article) > 0
        )
        is_outside_article = (
            self.page_totals(is_titled_article) > 0
        ) & ~overlaps_article
        is_titled_content = (
            contains_title & ~is_flow & ~self.is_kind("header") & (n_paragraphs > 0)
        )
        follows_content = forest.sum_down(forest.sum_left(is_titled_content)) > 0
        in_thread = follows_content & (
            forest.sum_down(self._is_thread(text_length)) > 0
        )

        is_candidate = (
            ~is_flow & (boilerplate_depth == 0) & ~is_outside_article & ~in_thread
        )
        prose_score = (
            forest.sum_up(self.plain_lengths * (boilerplate_depth == 0), is_flow)
            * (1 + 3 * contains_title)
            * is_candidate
        )
        is_densest = (prose_score > 0) & (
            prose_score == np.maximum.reduceat(prose_score, forest.roots)[self.page]
        )
        contains_densest = forest.sum_up(is_densest) > 0
        is_main_article = self.is_kind("article") & contains_densest
        return np.column_stack(
            [
                np.ones(len(text_length)),
                *map(self.is_kind, KINDS),
                *(text_length > threshold for threshold in (0, 30, 120, 500)),
                link_density,
                link_density > 0.7,
                plain_length
                / np.maximum(self.page_totals(self.plain_lengths), 1)
                * ~is_flow,
                self.is_kind(*BOILERPLATE_KINDS) & ~contains_title,
                contains_title,
                is_densest,
                is_densest & contains_title,
                contains_densest,
                (forest.sum_up(is_main_article) > 0) & ~is_main_article,
                (forest.sum_down(is_main_article) > 0) & contains_title,
                is_outside_article,
                follows_content,
                in_thread,
            ]
        )

    def _under_comments_heading(self) -> np.ndarray:
        """Flag each comment section heading and its following siblings, unless one of those is another heading."""
        forest = self.forest
        is_heading = self.is_kind("heading")
        is_comments_heading = np.zeros(len(self.texts), bool)
        for leaf in np.flatnonzero(is_heading[forest.parents]).tolist():
            is_comments_heading[forest.parents[leaf]] |= bool(
                _COMMENTS_HEADING_PATTERN.fullmatch(self.texts[leaf])
            )
        is_comments_heading &= (
            forest.sum_left(is_heading) + 1
            == forest.sum_children(is_heading)[forest.parents]
        )
        return is_comments_heading | (forest.sum_left(is_comments_heading) > 0)

    def _is_thread(self, text_length: np.ndarray) -> np.ndarray:
        """Flag nodes whose text is mostly in repeated posts: containers starting with a short line, such as a name."""
        forest = self.forest
        is_short_line = (
            self.is_kind("text", "box", "header")
            & (text_length > 0)
            & (text_length <= 40)
        )
        has_byline = (
            forest.sum_children(is_short_line & (forest.sum_left(text_length) == 0)) > 0
        )
        is_post = (
            has_byline
            & (forest.sum_children(text_length > 0) > 1)
            & self.is_kind("box", "article", "item")
        )
        return (forest.sum_children(is_post) > 1) & (
            2 * forest.sum_children(text_length * is_post) > text_length
        )


class _OpenElement(NamedTuple):
    """An entry on the open element stack, with the node that receives its text and any text run it interrupted."""

    tag: str
    node: int
    is_hidden: bool
    interrupted: tuple[list[str], int] | None = None


class _TreeBuilder:
    """Parses one page, appending (parent, depth, kinds, text, link length) per node. Even malformed HTML yields a tree."""

    def __init__(self, nodes: list[tuple]):
        self.nodes = nodes
        self.open = [_OpenElement("", len(nodes), False)]
        self.n_open: dict[str, int] = defaultdict(int)
        self.run: list[str] = []
        self.link_length = 0
        self.in_link = False
        nodes.append((len(nodes), 0, 0, "", 0))

    def read(self, html: str) -> None:
        parts = [*_MARKUP_PATTERN.split(html), None, None, None, None]
        slashes = parts[2::5]
        tags = [tag and tag.lower() for tag in parts[3::5]]
        remaining_end_tags = Counter(compress(tags, slashes))
        for text, slash, tag, attributes in zip(
            parts[0::5], slashes, tags, parts[4::5]
        ):
            if text and not self.open[-1].is_hidden:
                self.run.append(unescape(text))
                if self.in_link:
                    self.link_length += len(self.run[-1].strip()) + 1
            if slash:
                remaining_end_tags[tag] -= 1
                self.end(tag)
            # Skip self-closing and unclosed embeds, which have no content to hide.
            elif tag and not (
                tag in _EMBED_TAGS
                and (attributes.endswith("/") or not remaining_end_tags[tag])
            ):
                self.start(tag, attributes)
        while len(self.open) > 1:
            self.close()
        self.end_run()

    def start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in ("html", "body"):
            if tag == "hr":
                self.end_run()
            elif tag == "br":
                self.run.append(" ")
            return
        kinds = _TAG_BITS.get(tag, 0)
        hints = _get_hint_kinds(tag, attributes)
        interrupted_run = None
        is_hidden = self.open[-1].is_hidden
        if (
            not kinds
            and "-" in tag
            and hints & ~_KIND_BITS["content"]
            and not hints & _KIND_BITS["hidden"]
        ):
            kinds = _KIND_BITS["box"]
        if kinds:
            while (open_tag := self.open[-1].tag) in _IMPLIED_END_TAGS.get(tag, ()) or (
                open_tag == "p" and kinds != _KIND_BITS["control"]
            ):
                self.end(open_tag)
            if not (is_hidden := self.open[-1].is_hidden):
                self.end_run()
        elif hints & _INTERRUPTING_KINDS_MASK and not (
            is_hidden or self.n_open["pre"] or self.n_open["code"]
        ):
            kinds, interrupted_run, self.run, self.link_length = (
                _KIND_BITS["box"],
                (self.run, self.link_length),
                [],
                0,
            )
        self.in_link |= tag == "a"
        node = self.open[-1].node
        if kinds and not is_hidden:
            self.nodes.append((node, self.nodes[node][1] + 1, kinds | hints, "", 0))
            node = len(self.nodes) - 1
        if kinds or hints & _KIND_BITS["hidden"] or self.n_open[tag] or tag == "code":
            self.open.append(
                _OpenElement(
                    tag,
                    node,
                    is_hidden or bool(hints & _KIND_BITS["hidden"]),
                    interrupted_run,
                )
            )
            self.n_open[tag] += 1

    def end(self, tag: str) -> None:
        self.in_link &= tag not in ("a", "li", "td", "nav")
        while self.n_open[tag] and self.close() != tag:
            pass

    def close(self) -> str:
        """Close the innermost open element and return its tag."""
        if self.open[-1].node != self.open[-2].node:
            self.end_run()
        element = self.open.pop()
        self.n_open[element.tag] -= 1
        if element.interrupted:
            self.run, self.link_length = element.interrupted
        return element.tag

    def end_run(self) -> None:
        if self.run:
            parent = self.open[-1].node
            if text := " ".join("".join(self.run).split()):
                self.nodes.append(
                    (
                        parent,
                        self.nodes[parent][1] + 1,
                        _KIND_BITS["text"],
                        text,
                        self.link_length,
                    )
                )
            self.run, self.link_length = [], 0


@lru_cache(maxsize=1024)
def _get_hint_kinds(tag: str, attributes: str) -> int:
    """Return the bitmask of kinds hinted at by a tag and its attributes. Custom element names are treated as classes."""
    kinds = _KIND_BITS["hidden"] if tag in _EMBED_TAGS else 0
    for name, value in [
        ("class", tag if "-" in tag else ""),
        *_ATTRIBUTE_PATTERN.findall(attributes),
    ]:
        if name.lower() in ("class", "id", "role", "itemprop"):
            for word in _NAME_WORD_PATTERN.findall(value):
                kinds |= _HINT_BITS.get(word.lower(), 0)
        elif _HIDDEN_ATTRIBUTE_PATTERN.match(f"{name}={value}"):
            kinds |= _KIND_BITS["hidden"]
    return kinds
