"""Augment the extractor's training data by rendering article text in synthetic page layouts.

Pages that can be labelled from their own markup are the easy cases, and a crawl sample may cover few layouts. A model
trained only on those would just learn to look for `<article>`.
"""

import html
import itertools
import random
from collections.abc import Sequence

# Maps each page section to its tags in semantic markup and its CSS classes in non-semantic markup.
_PAGE_SECTIONS = {
    "masthead": (("header",), ("header", "masthead", "site-head", "top")),
    "menu": (("nav",), ("menu", "navbar", "main-nav", "breadcrumbs", "links")),
    "notice": (("div", "dialog"), ("cookie-banner", "notice", "consent", "alert")),
    "advert": (("div", "aside"), ("ad", "ad-slot", "advert", "sponsored", "promo")),
    "sharing": (("div", "footer"), ("share", "social-links", "post-tags")),
    "sidebar": (("aside",), ("sidebar", "related-posts", "widget", "right-rail")),
    "form": (("form",), ("newsletter", "signup", "search")),
    "comments": (
        ("section", "div"),
        ("comments", "comment-list", "discussion", "replies"),
    ),
    "comment": (
        ("article", "div", "li"),
        ("comment", "reply", "item", "comment-content"),
    ),
    "footer": (("footer",), ("footer", "site-footer", "legal", "bottom")),
    "byline": (("p", "div"), ("byline", "post-meta", "author")),
    "title": (("header",), ("entry-header", "title", "heading")),
    "article": (
        ("article", "article", "main"),
        ("content", "post", "story", "main-column", "entry"),
    ),
    "body": (("div", "section"), ("entry-content", "article-body", "text")),
    "column": (("main", "div"), ("wrapper", "container", "layout has-sidebar", "row")),
}
_NOTICES = (
    "We use cookies.",
    "Subscribe to our newsletter.",
    "Sign in to continue.",
    "",
    "",
    "",
)


def generate_page(words: Sequence[str], rng: random.Random) -> tuple[str, str]:
    """Generate a page with a random layout from `words`, and return its HTML and main text."""
    generator = _PageGenerator(words, rng)
    return generator.page(), "\n\n".join(generator.article_blocks)


class _PageGenerator:
    def __init__(self, words: Sequence[str], rng: random.Random):
        self._rng = rng
        self._words = itertools.cycle(words)
        self._markup = rng.choice(
            (
                "semantic",
                "semantic",
                "classes",
                "classes",
                "mixed",
                "opaque",
                "opaque",
                "bare",
            )
        )
        self._paragraph = rng.choice(("p", "p", "p", "p", "div"))
        self._wrappers = {}
        self.article_blocks = []

    def page(self) -> str:
        header = self._some(
            self._masthead,
            self._menu,
            self._menu,
            self._notice,
            self._advert,
            self._form,
        )
        sidebar = self._some(self._sidebar, chance=0.2)
        after_article = self._some(
            self._sharing, self._comments, self._sidebar, self._advert, self._form
        )
        columns = [sidebar, self._article(), after_article]
        if self._markup == "bare" and self._chance(0.4):
            content = f"<table><tr>{''.join(f'<td>{column}</td>' for column in columns)}</tr></table>"
        else:
            content = self._maybe_part("column", "".join(columns), 0.6)
        footer = self._some(self._footer, chance=0.9) + self._some(
            self._notice, chance=0.2
        )
        return f"<html><body>{header}{content}{footer}</body></html>"

    def _article(self) -> str:
        heading_tag = self._rng.choice(("h1", "h1", "h1", "h2"))
        title = (
            self._content(heading_tag, self._phrase(2, 12)) if self._chance(0.9) else ""
        )
        title = self._maybe_part(
            "title", title + self._some(self._byline, chance=0.25), 0.25
        )
        sections = [
            self._section(first=not i) for i in range(self._rng.choice((1, 1, 1, 2, 3)))
        ]
        if len(sections) > 1 and self._chance(0.4):
            tag = "section" if self._markup == "semantic" else "div"
            sections = [f"<{tag}>{section}</{tag}>" for section in sections]
        boilerplate = self._some(
            self._sharing, self._comments, self._sidebar, self._form, chance=0.12
        )
        return self._part(
            "article",
            title + self._maybe_part("body", "".join(sections), 0.3) + boilerplate,
        )

    def _section(self, first: bool) -> str:
        parts = (
            []
            if first
            else [
                self._content(self._rng.choice(("h2", "h3", "h4")), self._phrase(1, 8))
            ]
        )
        parts.append(self._content(self._paragraph, self._prose()))
        builders = (
            self._advert,
            self._advert,
            self._sidebar,
            self._list,
            self._list,
            self._table,
            self._display,
        )
        for _ in range(self._rng.choice((0, 1, 2, 3, 5, 8))):
            parts += [
                self._some(self._rng.choice(builders), chance=0.27),
                self._content(self._paragraph, self._prose()),
            ]
        return "".join(parts) + self._some(
            self._rng.choice((self._list, self._table, self._display)), chance=0.2
        )

    def _list(self) -> str:
        tag, item_tag = self._rng.choice(
            (("ul", "li"), ("ul", "li"), ("ol", "li"), ("dl", "dd"), ("dl", "dt"))
        )
        return f"<{tag}>{''.join(self._content(item_tag, self._phrase(1, 16)) for _ in self._times(1, 4))}</{tag}>"

    def _table(self) -> str:
        rows = (
            "".join(self._content(tag, self._phrase(1, 5)) for _ in range(2))
            for tag in ("th", "td", "td")
        )
        row_group = self._rng.choice(("", "<tbody>", "<thead>"))
        return f"<table>{row_group}{''.join(f'<tr>{row}</tr>' for row in rows)}</table>"

    def _display(self) -> str:
        tag_pairs = (
            ("blockquote", "p"),
            ("", "blockquote"),
            ("", "pre"),
            ("figure", "figcaption"),
        )
        outer_tag, inner_tag = self._rng.choice(tag_pairs)
        content = self._content(inner_tag, self._phrase(3, 40))
        return f"<{outer_tag}>{content}</{outer_tag}>" if outer_tag else content

    def _masthead(self) -> str:
        tag = self._rng.choice(("div", "div", "p", "h1"))
        site_name = (
            self._link(1, 3) if tag == "h1" or self._chance(0.5) else self._filler(1, 3)
        )
        extras = self._some(self._menu, lambda: f"<p>{self._filler(3, 12)}</p>")
        return self._part("masthead", f"<{tag}>{site_name}</{tag}>{extras}")

    def _menu(self) -> str:
        links = [self._link(1, 2) for _ in self._times(2, 5)]
        return self._part(
            "menu",
            (
                f"<ul><li>{'<li>'.join(links)}</ul>"
                if self._chance(0.6)
                else " | ".join(links)
            ),
        )

    def _notice(self) -> str:
        text = f"{self._rng.choice(_NOTICES)} {self._filler(5, 40)} {self._some(lambda: self._link(1, 2))}"
        return self._part("notice", f"<p>{text}</p>" if self._chance(0.5) else text)

    def _advert(self) -> str:
        text = (
            self._link(3, 12)
            if self._markup in ("opaque", "bare") and self._chance(0.7)
            else self._filler(3, 40)
        )
        return self._part("advert", f"<p>{text}</p>" if self._chance(0.3) else text)

    def _sharing(self) -> str:
        links = " ".join(self._link(1, 1) for _ in self._times(2, 4))
        return self._part("sharing", self._rng.choice(("Share: ", "")) + links)

    def _byline(self) -> str:
        return self._part(
            "byline", f"{self._link(2, 2)} {self._rng.randint(2000, 2030)}"
        )

    def _sidebar(self) -> str:
        items = "".join(f"<li>{self._link(2, 9)}" for _ in self._times(2, 4))
        content = self._some(
            lambda: f"<p>{self._filler(10, 70)}</p>",
            lambda: f"<ul>{items}</ul>",
            chance=0.6,
        )
        return self._part(
            "sidebar",
            self._some(self._label, chance=0.7) + (content or f"<ul>{items}</ul>"),
        )

    def _form(self) -> str:
        fields = f"<p>{self._filler(3, 25)}</p><label>{self._filler(1, 2)}</label><input><button>OK</button>"
        return self._maybe_part("form", f"<form>{fields}</form>", 0.5)

    def _comments(self) -> str:
        author = self._rng.choice(
            (f"<div>{self._link(1, 2)}</div>", f"<p>{self._filler(1, 2)} says:</p>", "")
        )
        reply = self._rng.choice(("", '<a href="#">Reply</a>'))
        entries = (
            self._part("comment", f"{author}<p>{self._filler(3, 90)}</p>{reply}")
            for _ in self._times(1, 5)
        )
        return self._part(
            "comments", self._some(self._label, chance=0.7) + "".join(entries)
        )

    def _footer(self) -> str:
        text = self._rng.choice(("&copy; ", "Copyright ", "")) + self._filler(2, 35)
        menu = self._some(self._menu, chance=0.3)
        return self._part(
            "footer", menu + (f"<p>{text}</p>" if self._chance(0.5) else text)
        )

    def _label(self) -> str:
        tag = self._rng.choice(("h2", "h3", "h3", "h4"))
        return f"<{tag}>{self._filler(1, 3)}</{tag}>"

    def _part(self, section_type: str, content: str) -> str:
        """Wrap `content` in this layout's element for `section_type`, which is chosen once and then reused."""
        if section_type not in self._wrappers:
            tags, classes = _PAGE_SECTIONS[section_type]
            markup = (
                self._rng.choice(("semantic", "classes", "opaque"))
                if self._markup == "mixed"
                else self._markup
            )
            tag = self._rng.choice(tags) if markup == "semantic" else "div"
            obfuscated_class = "".join(self._rng.choices("jkqxz", k=4))
            class_name = {"opaque": obfuscated_class, "bare": ""}.get(
                markup, self._rng.choice(classes)
            )
            self._wrappers[section_type] = (
                tag,
                (
                    class_name
                    if tag in ("div", "section", "p") or self._chance(0.3)
                    else ""
                ),
            )
        tag, class_name = self._wrappers[section_type]
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _maybe_part(self, section_type: str, content: str, chance: float) -> str:
        return self._part(section_type, content) if self._chance(chance) else content

    def _content(self, tag: str, text: str) -> str:
        self.article_blocks.append(text)
        words = html.escape(text).split(" ")
        if len(words) > 2 and self._chance(0.2):
            link_end = self._rng.randint(1, min(len(words) - 2, 5))
            words[:link_end] = [f'<a href="/">{" ".join(words[:link_end])}</a>']
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _prose(self) -> str:
        return self._phrase(
            *self._rng.choice(((1, 8), (8, 40), (20, 80), (40, 150))), ended=0.9
        )

    def _phrase(self, min_words: int, max_words: int, ended: float = 0.5) -> str:
        return " ".join(
            next(self._words) for _ in self._times(min_words, max_words)
        ) + ("." if self._chance(ended) else "")

    def _filler(self, min_words: int, max_words: int) -> str:
        return html.escape(
            self._phrase(min_words, max_words, ended=0.8 if max_words > 5 else 0.1)
        )

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._filler(min_words, max_words)}</a>'

    def _some(self, *builders, chance: float = 0.5) -> str:
        return "".join(
            build()
            for build in self._rng.sample(builders, len(builders))
            if self._chance(chance)
        )

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self._rng.randint(min_count, max_count))

    def _chance(self, chance: float) -> bool:
        return self._rng.random() < chance
