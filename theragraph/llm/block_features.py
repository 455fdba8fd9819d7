"""Block-level features for content extraction, derived from each block's ancestors, text and layout position."""

import bisect
import itertools
import re
from collections import Counter
from typing import NamedTuple

from theragraph.llm.dom import Block, Element, Page

# Tags and class, id or role tokens that usually indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_NAMES = frozenset(
    """ad ads adsense advert advertisement adverts alert author banner breadcrumb breadcrumbs byline comment comments
    complementary consent contentinfo cookie cookies copyright discussion disclaimer disqus foot footer gdpr legal login
    masthead menu meta modal nav navbar navigation newsletter notice pager pagination popup promo rail recommended
    related replies reply respond search share sharing side sidebar signup social sponsor sponsored subscribe tags
    teaser toolbar topbar widget""".split()
)
# Tags and tokens that usually indicate article content.
ARTICLE_TAGS = frozenset(("article", "main"))
ARTICLE_NAMES = frozenset(("article", "content", "entry", "main", "post", "story"))

# Transition types between consecutive blocks: same container, adjacent container, or any other container.
NUM_TRANSITION_TYPES = 3

# Elements that make up body text. Other elements are containers unless they hold only one block.
_TEXT_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre ul".split()
)
_TABLE_TAGS = frozenset(("table", "tbody", "thead", "tr"))
_BOILERPLATE_PHRASE = re.compile(
    r"©|\b(?:advertisement|comments?|cookies?|copyright|log in|newsletter|privacy|read more|reply|rights reserved"
    r"|says|share|sign (?:in|up)|sponsored|subscribe)\b"
)
_SHORT_BLOCK_CHARS = 200


class _ElementContext(NamedTuple):
    """Context shared by all blocks of an element."""

    container: Element
    features: frozenset[str]
    surrounding: bool
    article: bool


def extract_block_features(page: Page) -> tuple[list[list[str]], list[int]]:
    """Return the feature names and incoming transition type of each block."""
    non_link_lengths = [
        len(block.text) * (1 - block.link_share) for block in page.blocks
    ]
    contexts = _build_contexts(page)
    container_chars = Counter()
    link_block_counts = Counter()
    style_chars = Counter()
    for block, length in zip(page.blocks, non_link_lengths):
        context = contexts[block.element]
        link_block_counts[context.container] += block.link_share > 0.5
        if not context.surrounding:
            container_chars[context.container] += length
            style_chars[block.element.tag, block.element.names] += length
    main_container, max_chars = max(
        container_chars.items(), key=lambda item: item[1], default=(page.elements[0], 0)
    )
    dominant_tag, dominant_names = max(
        style_chars, key=style_chars.get, default=("", frozenset())
    )
    headline_idx = _find_headline(page, contexts)
    article = _find_article_container(page, headline_idx, non_link_lengths)

    features = []
    transition_types = []
    prev_container = page.elements[0]
    for i, block in enumerate(page.blocks):
        element = block.element
        context = contexts[block.element]
        container = context.container
        article_pos = "no headline"
        if article is not None:
            article_pos = f"{_relative_position(i, article.start, article.end)} story, {_relative_position(i, headline_idx, headline_idx + 1)} headline"
        size_bin = f"container {min(int(4 * container_chars[container] / (max_chars or 1)), 3)}"
        main_pos = (
            f"{_relative_position(i, main_container.start, main_container.end)} richest"
        )
        tag = f"tag {element.tag}"
        style = f"usual tag {element.tag == dominant_tag}, own names {bool(element.names - dominant_names)}"
        length, ending, *other_features = _text_features(block)
        block_features = [
            tag,
            *sorted(context.features),
            size_bin,
            main_pos,
            article_pos,
            length,
            ending,
            *other_features,
        ]
        if not context.surrounding:
            # Without boilerplate markup, no single signal is enough, so add feature crosses.
            block_features += [
                f"{size_bin}, {main_pos}, {article_pos}",
                f"{tag}, {ending}",
                f"{tag}, {main_pos}",
                f"{length}, {ending}",
            ]
            block_features += [
                f"{tag}, {style}",
                f"{main_pos}, beside links {link_block_counts[container] > 0}",
            ]
        features.append(block_features)
        is_adjacent = (
            container.parent in (prev_container, prev_container.parent)
            or prev_container.parent is container
        )
        transition_types.append(
            0 if container is prev_container else 1 if is_adjacent else 2
        )
        prev_container = container
    return features, transition_types


def extract_article_by_markup(page: Page) -> list[str]:
    """Return the text of each block that the markup places inside an article and outside any boilerplate."""
    article_elements = {
        element
        for element, context in _build_contexts(page).items()
        if context.article and not context.surrounding
    }
    return [block.text for block in page.blocks if block.element in article_elements]


def _build_contexts(page: Page) -> dict[Element, _ElementContext]:
    root, *descendants = page.elements
    char_offsets = [0, *itertools.accumulate(len(block.text) for block in page.blocks)]
    h1_indices = [i for i, block in enumerate(page.blocks) if block.element.tag == "h1"]
    sibling_counts = Counter(
        (node.parent, node.tag, node.names)
        for node in descendants
        if node.end - node.start > 1
    )
    has_article = any(node.tag in ARTICLE_TAGS for node in descendants)
    contexts = {
        root: _ElementContext(
            root,
            frozenset(["outside article" if has_article else "no article"]),
            False,
            False,
        )
    }
    for element in descendants:
        parent_context = contexts[element.parent]
        num_blocks = element.end - element.start
        has_headline = bisect.bisect_left(
            h1_indices, element.start
        ) < bisect.bisect_left(h1_indices, element.end)
        # Page wrappers often have boilerplate-like names, such as "has-sidebar", so they are exempt.
        is_wrapper = (
            element.tag in ("html", "body", "main")
            or has_headline
            and (
                element.tag == "article"
                or 2 * (char_offsets[element.end] - char_offsets[element.start])
                > char_offsets[-1]
            )
        )
        has_boilerplate_markup = (
            element.tag in BOILERPLATE_TAGS
            or not element.names.isdisjoint(BOILERPLATE_NAMES)
        )
        in_boilerplate = (
            parent_context.surrounding or has_boilerplate_markup and not is_wrapper
        )
        is_container = (
            num_blocks > 1
            and element.tag not in _TEXT_TAGS
            and element.tag not in _TABLE_TAGS
        )
        is_repeated = (
            is_container
            and sibling_counts[element.parent, element.tag, element.names] > 1
            and not has_headline
        )
        flags = {
            f"in {element.tag}": element.tag in ARTICLE_TAGS or not is_wrapper,
            "surrounding": in_boilerplate,
            "named article": not element.names.isdisjoint(ARTICLE_NAMES),
            f"repeated {element.tag}": is_repeated,
        }
        features = parent_context.features.union(
            name for name, is_set in flags.items() if is_set
        )
        in_article = parent_context.article or element.tag in ARTICLE_TAGS
        if in_article:
            features -= {"outside article"}
        contexts[element] = _ElementContext(
            element if is_container else parent_context.container,
            features,
            in_boilerplate,
            in_article,
        )
    return contexts


def _find_headline(page: Page, contexts: dict[Element, _ElementContext]) -> int | None:
    """Return the block index of the likely headline, preferring in-article, non-link, higher-level, earlier headings."""
    headings = (
        (
            not contexts[block.element].article,
            block.link_share > 0.5,
            block.element.tag,
            i,
        )
        for i, block in enumerate(page.blocks)
        if block.element.tag in ("h1", "h2") and not contexts[block.element].surrounding
    )
    return min(headings, default=[None])[-1]


def _find_article_container(
    page: Page, headline_idx: int | None, non_link_lengths: list[float]
) -> Element | None:
    """Return the smallest element that contains the headline and some body text after it."""
    if headline_idx is None:
        return None
    body_indices = (
        i
        for i in range(headline_idx + 1, len(non_link_lengths))
        if non_link_lengths[i] > _SHORT_BLOCK_CHARS / 4
    )
    first_body_idx = next(body_indices, headline_idx)
    element = page.blocks[headline_idx].element
    while element.end <= first_body_idx and element.tag != "article":
        element = element.parent
    return element


def _relative_position(index: int, start: int, end: int) -> str:
    return "before" if index < start else "in" if index < end else "after"


def _text_features(block: Block) -> list[str]:
    text = block.text
    ending = (
        "sentence"
        if text.rstrip("\"'”’»)").endswith((".", "!", "?", "…", "。"))
        else "fragment"
    )
    link_density = (
        "no links"
        if not block.link_share
        else f"links {min(int(4 * block.link_share), 3)}"
    )
    features = [f"length {min(len(text).bit_length() // 2, 5)}", ending, link_density]
    if len(text) < _SHORT_BLOCK_CHARS and _BOILERPLATE_PHRASE.search(text.lower()):
        features.append("stock phrase")
    return features
