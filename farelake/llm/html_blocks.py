"""Parse HTML into text blocks with features for their content, neighbours and page position."""

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass

FEATURES = {
    "words": "words in the block",
    "link_density": "share of them inside links",
    "previous_words": "words in the block before",
    "previous_link_density": "link density of the block before",
    "next_words": "words in the block after",
    "next_link_density": "link density of the block after",
    "is_heading": "it is h1 to h6",
    "is_prose": "it is a paragraph, quotation, list item or the like",
    "in_furniture": "the markup calls its surroundings a menu, advert, comment or the like",
    "mark": "the markup calls its surroundings an article (2) or content (1)",
    "mark_deficit": "how far its mark is below that of the page's densest part",
    "in_core": "it lies inside (1) or outside (-1) that part; 0 if no part stands out",
    "next_in_core": "the same for the block after",
    "company": "unlinked words of it and its siblings, as a share of the most on the page",
    "kin": "the same for only those siblings that have its tag",
    "from_headline": "blocks since the last h1 that is no furniture; negative before it",
    "page_link_blocks": "blocks of the page that are mostly links",
}

# HTML tags, grouped by how they affect the visible text.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = frozenset("blockquote caption dd dt figcaption li p pre".split())
_BLOCK_TAGS = (
    _HEADING_TAGS
    | _PROSE_TAGS
    | frozenset(
        """address article aside body center details dialog div dl fieldset figure footer form header
    hgroup hr html legend main menu nav ol section summary table tbody td tfoot th thead tr
    ul""".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Maps a start tag to the open elements it closes when their end tags are omitted.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords commonly found in an element's class, id or role attribute.
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert alertdialog aside banner
    breadcrumb breadcrumbs byline comment comments complementary consent contentinfo cookie cookies
    copyright dialog disclaimer discussion disqus foot footer gdpr header legal login masthead menu
    modal nav navbar navigation newsletter notice overlay pager pagination paywall popup promo
    promotion recommended related replies reply respond search share sharing side sidebar signup
    social sponsor sponsored subscribe toolbar topbar trending widget""".split()
)
# Boilerplate keywords that templates also use for the wrapper around the article.
_WRAPPER_NAMES = frozenset("form side sidebar widget".split())
_CONTENT_NAMES = frozenset("article content entry main post prose story".split())
# Names containing one of these (e.g. has-sidebar, tag-social) do not describe the element itself.
_QUALIFIERS = frozenset("and category has no tag with without".split())

_ARTICLE, _CONTENT = 2, 1

# The distance from the headline is clipped to this many blocks.
_FAR = 3

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <[!?][^>]*>?
    | <(/?)([A-Za-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_NUMBER = re.compile("(?<=&#)0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class _Element:
    """An HTML element with markup-derived flags and statistics about the text it contains."""

    tag: str
    parent: "_Element | None" = None
    box: "_Element | None" = None
    is_hidden: bool = False
    is_link: bool = False
    is_furniture: bool = False
    is_header: bool = False
    may_be_frame: bool = False
    mark: int = 0
    blocks: int = 0
    words: int = 0
    has_headline: bool = False
    own_words: float = 0
    weight: float = 0
    in_core: bool = False


@dataclass
class _Block:
    text: str
    words: int
    linked_words: int
    element: _Element


def _create_element(tag: str, attributes: str, parent: _Element) -> _Element:
    is_hidden = parent.is_hidden or tag in _INVISIBLE_TAGS
    element = _Element(tag, parent, parent.box, is_hidden, parent.is_link)
    if tag in _BLOCK_TAGS:
        element.box = element
    keywords = set()
    if attributes:
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        element.is_link |= tag == "a" and "href" in attrs
        if tag not in ("html", "body"):
            if "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", "")):
                element.is_hidden = True
            for name in " ".join(
                attrs.get(key, "") for key in ("class", "id", "role")
            ).split():
                words = set(map(str.lower, _NAME_WORD.findall(name)))
                keywords |= set() if words & _QUALIFIERS else words
    boilerplate_hints = keywords & _BOILERPLATE_NAMES | {tag} & (
        _BOILERPLATE_TAGS | {"form"}
    )
    element.is_header = boilerplate_hints == {"header"}
    element.may_be_frame = boilerplate_hints <= _WRAPPER_NAMES
    element.is_furniture = (
        bool(boilerplate_hints) and not element.is_header and tag != "main"
    )
    element.mark = (
        _ARTICLE
        if tag == "article"
        else _CONTENT * bool({tag, *keywords} & _CONTENT_NAMES)
    )
    return element


class _Page:
    """Single-pass HTML parser that collects a page's elements and visible text blocks."""

    def __init__(self, source: str):
        self._current = _Element("html")
        self._current.box = self._current
        self.elements, self.blocks = [self._current], []
        self._open_by_tag = defaultdict(list)
        self._runs = []
        self._after_break = False
        position = 0
        while markup := _MARKUP.search(source, position):
            self._text(source[position : markup.start()])
            position = markup.end()
            tag = (markup[2] or "").lower()
            if markup[1]:
                self._end(tag)
            elif tag in _RAW_TEXT_END:
                if not markup[3].endswith("/"):
                    position = _RAW_TEXT_END[tag].search(source, position).end()
            elif tag:
                self._start(tag, markup[3])
        self._text(source[position:])
        self._finish_block()

    def _text(self, text: str) -> None:
        if text and not self._current.is_hidden:
            if "&" in text:
                text = html.unescape(
                    _LONG_NUMBER.sub(r"\1", text) if "&#" in text else text
                )
            self._runs.append((text, self._current))
            self._after_break &= text.isspace()

    def _finish_block(self) -> None:
        runs, self._runs, self._after_break = self._runs, [], False
        if runs and (words := "".join([text for text, _ in runs]).split()):
            linked_words = sum(
                len(text.split()) for text, element in runs if element.is_link
            )
            first, *others = (element for text, element in runs if text.strip())
            element = first if all(other is first for other in others) else first.box
            block = _Block(
                " ".join(words), len(words), min(linked_words, len(words)), element
            )
            self.blocks.append(block)

    def _close(self, element: _Element) -> None:
        while self._current is not element.parent:
            self._open_by_tag[self._current.tag].pop()
            self._current = self._current.parent

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br" and not self._after_break:
            self._text(" ")
            self._after_break = True
        elif tag == "br" or tag in _BLOCK_TAGS:
            self._finish_block()
        if tag in _BLOCK_TAGS:
            while (
                box := self._current.box
            ).tag == "p" or box.tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self._close(box)
        if tag not in _VOID_TAGS and not (
            tag in _INVISIBLE_TAGS and attributes.endswith("/")
        ):
            self._current = _create_element(tag, attributes, self._current)
            self.elements.append(self._current)
            self._open_by_tag[tag].append(self._current)

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._finish_block()
        for element in self._open_by_tag[tag][-1:]:
            # A misnested formatting end tag, such as </b>, must not close blocks opened inside it.
            is_formatting = tag not in _BLOCK_TAGS and not (
                element.is_link or element.is_hidden
            )
            if not is_formatting or element.box is self._current.box:
                self._close(element)


def _find_wrapped_content(page: _Page) -> _Element | None:
    """Find content nested in a form, sidebar or widget, if the page has no other content."""
    excluded, wrapped, candidates = set(), set(), []
    for element in page.elements[1:]:
        if element.parent in excluded or not element.may_be_frame:
            excluded.add(element)
        elif element.parent in wrapped or element.is_furniture:
            wrapped.add(element)
            is_prominent = (
                element.has_headline or 2 * element.words > page.elements[0].words
            )
            if element.mark and is_prominent and not element.is_furniture:
                candidates.append(element)
        elif element.words and (element.mark or element.tag == "h1"):
            return None
    return max(candidates, key=lambda element: element.words, default=None)


def _propagate_annotations(page: _Page) -> None:
    """Aggregate text statistics up the element tree and propagate markup flags down it."""
    for block in page.blocks:
        block.element.blocks += 1
        block.element.words += block.words - block.linked_words
        block.element.has_headline |= block.element.box.tag == "h1"
    for element in reversed(page.elements[1:]):
        element.parent.blocks += element.blocks
        element.parent.words += element.words
        element.parent.has_headline |= element.has_headline or element.tag == "main"
    wrapper = _find_wrapped_content(page)
    while wrapper:
        wrapper.is_furniture, wrapper = False, wrapper.parent
    for element in page.elements[1:]:
        parent = element.parent
        wraps_page = element.has_headline and 2 * element.words > page.elements[0].words
        if wraps_page and element.tag not in _BOILERPLATE_TAGS:
            element.is_furniture = False
        element.mark = max(element.mark, parent.mark)
        element.is_furniture |= parent.is_furniture or (
            element.is_header and not element.mark
        )
        element.is_header |= parent.is_header


def _is_boilerplate(block: _Block) -> bool:
    """Return whether a block is boilerplate. In an article header, only headings are content."""
    element = block.element
    return element.is_furniture or (
        element.is_header and element.box.tag not in _HEADING_TAGS
    )


def _find_container(block: _Block) -> _Element:
    """Return the nearest enclosing element with other blocks or its own content marker."""
    element = block.element.box
    while (
        element.blocks == 1 and element.parent and element.mark == element.parent.mark
    ):
        element = element.parent
    return element


def _find_main_content(page: _Page, containers: list[_Element]) -> _Element:
    """Find the element with the most body text, boosting those with a headline or content marker."""
    for block, container in zip(page.blocks, containers):
        if not _is_boilerplate(block):
            unlinked_words = block.words - block.linked_words
            container.own_words += unlinked_words
            container.weight += unlinked_words
            if container.parent:
                container.parent.weight += unlinked_words / 2

    def score_element(element: _Element) -> float:
        is_whole_page = element.blocks == len(page.blocks) and not element.mark
        boost = (
            0.5
            if is_whole_page
            else (1 + element.mark) * (1 + 3 * element.has_headline)
        )
        return element.weight * boost

    main_content = max(page.elements, key=score_element)
    while main_content.parent and main_content.parent.mark == _ARTICLE:
        main_content = main_content.parent
    main_content.in_core = main_content.blocks < len(page.blocks) or bool(
        main_content.mark
    )
    for element in page.elements[1:]:
        element.in_core |= element.parent.in_core
    return main_content


def describe(source: str) -> list[tuple[str, list[float]]]:
    """Return the text and `FEATURES` vector of each visible block, in document order.

    A block ends at a block-level tag or a double line break. Character references are decoded and
    whitespace is collapsed. Malformed HTML is tolerated, and runtime is linear in the page size.
    """
    page = _Page(source)
    _propagate_annotations(page)
    containers = list(map(_find_container, page.blocks))
    main_content = _find_main_content(page, containers)
    max_words = max(element.own_words for element in page.elements) or 1
    block_stats = (
        (block.words, block.linked_words / block.words) for block in page.blocks
    )
    padded_stats = [(0, 0), *block_stats, (0, 0)]
    link_block_count = sum(density > 0.5 for _, density in padded_stats)
    outside_value = -1 if main_content.in_core else 0
    in_main_content = [
        *(block.element.in_core or outside_value for block in page.blocks),
        outside_value,
    ]
    words_by_tag, headline_index = Counter(), -_FAR
    for index, block in enumerate(page.blocks):
        if not _is_boilerplate(block):
            words_by_tag[containers[index], block.element.box.tag] += (
                block.words - block.linked_words
            )
            headline_index = index if block.element.box.tag == "h1" else headline_index

    def build_context_features(index: int, block: _Block) -> tuple[float, ...]:
        """Return page context features. Boilerplate gets no credit for being in or near the article."""
        if _is_boilerplate(block):
            return 1, 0, main_content.mark, -1, -1, 0, 0, -_FAR
        mark = block.element.mark
        sibling_ratio = containers[index].own_words / max_words
        same_tag_ratio = (
            words_by_tag[containers[index], block.element.box.tag] / max_words
        )
        mark_features = mark, max(main_content.mark - mark, 0)
        distance = min(max(index - headline_index, -_FAR), _FAR)
        return (
            0,
            *mark_features,
            *in_main_content[index : index + 2],
            sibling_ratio,
            same_tag_ratio,
            distance,
        )

    def build_features(index: int, block: _Block) -> list[float]:
        previous, current, following = padded_stats[index : index + 3]
        tag_flags = (
            block.element.box.tag in _HEADING_TAGS,
            block.element.box.tag in _PROSE_TAGS,
        )
        return [
            *current,
            *previous,
            *following,
            *tag_flags,
            *build_context_features(index, block),
            link_block_count,
        ]

    return [
        (block.text, build_features(index, block))
        for index, block in enumerate(page.blocks)
    ]
