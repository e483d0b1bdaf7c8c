"""Generate synthetic labelled pages in common web layouts, filled with random words.

They provide the content model with training data for layouts that cannot be labelled automatically from a crawl:
those without semantic elements or without descriptive class names.
"""

from __future__ import annotations

import random
import string
from functools import partial

from terrasift.llm.html_tree import HINT_KINDS, TAG_KINDS


def generate_labelled_pages(n_pages: int, seed: int = 0) -> list[tuple[str, str]]:
    """Return ``n_pages`` pairs of HTML and expected main text."""
    rng = random.Random(seed)
    return [_LayoutGenerator(rng).page() for _ in range(n_pages)]


class _LayoutGenerator:
    def __init__(self, rng: random.Random):
        self.chance = rng
        self.dialect = rng.choice(["semantic", "semantic", "named", "named", "bare"])
        self.main_blocks: list[str] = []

    def page(self) -> tuple[str, str]:
        top_html = self.some(self.header, self.menu, self.notice, self.advert)
        main_html = self.article() if self.maybe(0.92) else ""
        make_comments = partial(self.comments, may_be_foreign="<h1>" in main_html)
        main_html += self.some(
            make_comments, self.related, self.form, self.advert, share=0.35
        )
        if self.maybe(0.5):
            main_html = self.part("content", main_html, "main")
        main_html = "".join(self.chance.sample([main_html, self.some(self.sidebar)], 2))
        for _ in range(self.chance.randrange(3)):
            main_html = self.wrapper(main_html)
        body = top_html + main_html + self.some(self.footer, self.notice)
        return self.wrapper(body) if self.maybe(0.3) else body, "\n\n".join(
            self.main_blocks
        )

    def article(self) -> str:
        title = self.content("h1", 1, 12) if self.maybe(0.8) else ""
        if title and self.dialect != "bare" and self.maybe(0.35):
            title = self.part(
                "header",
                title + self.some(lambda: self.part("extra", self.words(2, 6))),
            )
        block_counts = (
            [2, 3, 5, 8, 14] if self.dialect == "bare" else [1, 1, 2, 3, 5, 8, 14]
        )
        blocks = [
            self.block(is_first=not i) for i in range(self.chance.choice(block_counts))
        ]
        if self.maybe(0.2):
            tag = self.chance.choice(["section", "div"])
            blocks = [
                f"<{tag}>{''.join(blocks[start : start + 3])}</{tag}>"
                for start in range(0, len(blocks), 3)
            ]
        body = (
            self.part("content", "".join(blocks), "div")
            if self.maybe(0.3)
            else "".join(blocks)
        )
        if self.dialect != "bare":
            body += self.some(self.footer, self.comments, self.related, share=0.15)
        if title and self.dialect == "semantic" and self.maybe(0.2):
            return (
                f'<article class="post tag-{self.any_hint()}">{title}{body}</article>'
            )
        return self.part(
            "content", title + body, self.chance.choice(["article", "article", "main"])
        )

    def block(self, is_first: bool) -> str:
        if is_first or self.maybe(0.5):
            return self.content(
                "p",
                30 if self.dialect == "bare" and is_first else 1,
                self.chance.choice([4, 40, 150]),
            )
        block_factories = [
            lambda: self.content(self.chance.choice(["h2", "h3"]), 1, 8),
            lambda: self.content(
                self.chance.choice(["pre", "blockquote", "div"]), 3, 40
            ),
            lambda: f"<blockquote>{self.content('p', 3, 40)}</blockquote>",
            lambda: f"<figure><img>{self.content('figcaption', 2, 15)}</figure>",
            lambda: f"<ul>{self.several(lambda: self.content('li', 1, 15))}</ul>",
            lambda: f"<table><tr>{self.several(lambda: self.content('td', 1, 4))}</tr></table>",
            self.related,
        ]
        boilerplate_factories = [
            self.advert,
            self.sidebar,
            self.form,
            self.notice,
            self.menu,
        ]
        return self.chance.choice(
            block_factories
            if self.dialect == "bare"
            else block_factories + boilerplate_factories
        )()

    def content(self, tag: str, min_words: int, max_words: int) -> str:
        text = self.words(min_words, max_words)
        link = (
            self.words(1, 3)
            if tag in ("p", "li") and len(text) > 15 and self.maybe(0.3)
            else ""
        )
        self.main_blocks.append(f"{text} {link}".strip())
        advert = (
            f'<span class="ad">{self.words(2, 12)}</span>'
            if tag == "p" and self.maybe(0.1)
            else ""
        )
        return f"<{tag}>{text} {advert}{link and f'<a>{link}</a>'}</{tag}>"

    def header(self) -> str:
        site_name_template = self.chance.choice(
            ["<a>{}</a>", "<h1><a>{}</a></h1>", "<h1>{}</h1>", "<div>{}</div>"]
        )
        return self.part(
            "header",
            site_name_template.format(self.words(1, 3))
            + self.some(self.remark, self.menu),
        )

    def menu(self) -> str:
        return self.part("menu", self.links())

    def notice(self) -> str:
        return self.part("notice", self.remark() + self.some(self.button))

    def advert(self) -> str:
        return self.part(
            "advert", self.chance.choice([self.remark, self.remark, self.links])()
        )

    def related(self) -> str:
        return self.part("extra", f"<h3>{self.words(1, 2)}</h3>{self.links(8)}")

    def sidebar(self) -> str:
        return self.part(
            "sidebar",
            self.remark(80)
            + self.some(self.related, self.remark, self.form, self.advert),
        )

    def form(self) -> str:
        return self.part(
            "form",
            f"{self.some(self.remark)}<label>{self.words(1, 4)}</label><input>{self.button()}",
        )

    def footer(self) -> str:
        return self.part("footer", self.some(self.links) + self.remark(50))

    def comments(self, may_be_foreign: bool = False) -> str:
        """Generate a comment section identifiable by its class names, its heading, or only its structure and position."""
        signal = self.chance.choice(
            ["name", "name", "heading", *["shape"] * 2 * may_be_foreign]
        )

        def wrap(inner_html: str, semantic_tag: str = "") -> str:
            return (
                self.part("comments", inner_html, semantic_tag)
                if signal == "name"
                else f"<div>{inner_html}</div>"
            )

        def make_comment() -> str:
            return wrap(
                f"<div>{self.words(1, 2)}</div>{self.remark(120)}",
                self.chance.choice(["div", "li", "article"]),
            )

        heading = f"<h3>{'Comments' if signal == 'heading' else self.words(1, 2)}</h3>"
        return wrap(
            heading
            + self.several(
                self.chance.choice([make_comment, self.remark])
                if signal == "heading"
                else make_comment
            )
        )

    def remark(self, max_words: int = 25) -> str:
        return self.chance.choice(["{}", "<p>{}</p>"]).format(
            self.words(2, 25 if self.dialect == "bare" else max_words)
        )

    def button(self) -> str:
        return f"<button>{self.words(1, 2)}</button>"

    def links(self, max_words: int = 2) -> str:
        list_template, item_template = self.chance.choice(
            [("<ul>{}</ul>", "<li><a>{}</a></li>"), ("{}", "<a>{}</a> | ")]
        )
        return list_template.format(
            self.several(lambda: item_template.format(self.words(1, max_words)))
        )

    def part(self, kind: str, inner_html: str, semantic_tag: str = "") -> str:
        tag = semantic_tag or TAG_KINDS.get(kind, "").partition(" ")[0]
        if self.dialect == "semantic" and tag and self.maybe(0.85):
            return f"<{tag}>{inner_html}</{tag}>"
        class_name = (
            ""
            if self.dialect == "bare"
            else self.chance.choice(HINT_KINDS[kind].split())
        )
        return f'<div class="{class_name}">{inner_html}</div>'

    def wrapper(self, inner_html: str) -> str:
        """Wrap the HTML in a container, occasionally a misleading one.

        Some sites put the whole page in a form, or name the container's class after a sidebar or menu inside it.
        """
        misleading_templates = (
            ["<form>{}</form>", f'<div class="has-{self.any_hint()}">{{}}</div>']
            if "<h1>" in inner_html
            else []
        )
        return self.chance.choice(["<div>{}</div>"] * 8 + misleading_templates).format(
            inner_html
        )

    def any_hint(self) -> str:
        return self.chance.choice(" ".join(HINT_KINDS.values()).split())

    def words(self, min_words: int, max_words: int) -> str:
        word_lengths = self.chance.choices(
            range(3, 9), k=self.chance.randint(min_words, max(min_words, max_words))
        )
        return " ".join(
            "".join(self.chance.choices(string.ascii_lowercase, k=length))
            for length in word_lengths
        )

    def several(self, factory) -> str:
        return "".join(factory() for _ in range(self.chance.randint(2, 4)))

    def some(self, *factories, share: float = 0.6) -> str:
        return "".join(factory() for factory in factories if self.maybe(share))

    def maybe(self, share: float) -> bool:
        return self.chance.random() < share
