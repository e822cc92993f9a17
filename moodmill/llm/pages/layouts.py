"""Synthetic training pages for the extractor, for use when no labelled real pages are available.

Each page embeds an article of random words in a random layout. Layouts identify their sections by
semantic tags, by class names or not at all, so the tree model must also learn from structure.
"""

import random
import string
from collections.abc import Callable, Iterator

from moodmill.llm.pages.dom import CUE_WORDS, Cue
from moodmill.llm.pages.forest import BOILERPLATE_PHRASES

_HtmlFactory = Callable[[], str]

_SEMANTIC_TAGS = {
    Cue.CONTENT: ["article", "article", "main"],
    Cue.HEADER: ["header"],
    Cue.FOOTER: ["footer"],
    Cue.MENU: ["nav"],
    Cue.SIDE: ["aside"],
}
_WRAPPER_CLASSES = ["", "container", "page", "content", "row sidebar-right"]
_VOCABULARY_SIZE = 10_000


def generate_pages(count: int, seed: int) -> Iterator[tuple[str, str]]:
    """Yield `count` synthetic pages as `(html, main_text)` pairs."""
    rng = random.Random(seed)
    lengths = rng.choices(range(1, 10), k=_VOCABULARY_SIZE)
    vocabulary = [
        "".join(rng.choices(string.ascii_lowercase, k=length)) for length in lengths
    ]
    for _ in range(count):
        layout = _Layout(rng, vocabulary)
        yield layout.page(), "\n\n".join(layout.main_blocks)


class _BoilerplateGenerator:
    """Generates the boilerplate HTML around an article, in a style chosen once per page."""

    def __init__(self, chance: random.Random, vocabulary: list[str]):
        self._chance = chance
        self._pick = chance.choice
        self._vocabulary = vocabulary
        self._naming = self._pick(
            ["tags", "tags", "classes", "classes", "none", "mixed"]
        )
        self._is_named = self._naming != "none"
        self._sentence_words = self._pick([3, 8, 8, 15, 1000])
        # The boilerplate phrases are English-only, so many pages contain none of them.
        self._stock_share = self._pick([0, 0, 0.6])

    def _header(self) -> str:
        site_name = self._link() if self._sometimes(0.6) else self._words(1, 3)
        title = self._pick(["<h1>{}</h1>", "<div>{}</div>", "{}"]).format(site_name)
        extras = self._some((0.4, self._line), (0.5, self._menu), (0.2, self._form))
        return self._part(Cue.HEADER, title + extras)

    def _menu(self) -> str:
        if self._sometimes(0.6):
            items = self._several(lambda: f"<li>{self._link()}</li>")
            list_html = f"<ul>{items}</ul>"
            return (
                list_html if self._sometimes(0.2) else self._part(Cue.MENU, list_html)
            )
        separator = self._pick([" ", " | "])
        return self._part(Cue.MENU, self._several(lambda: self._link() + separator))

    def _footer(self) -> str:
        extras = self._some((0.4, self._menu), (0.2, lambda: self._line(60)))
        return self._part(Cue.FOOTER, extras + self._line())

    def _notice(self) -> str:
        action = self._pick(["", self._link(), f"<button>{self._words(1, 2)}</button>"])
        return self._part(Cue.NOTICE, self._line(50) + action)

    def _advert(self) -> str:
        content = self._pick(
            [self._link(14), self._line(40), self._line() + self._link()]
        )
        return self._part(Cue.ADVERT, content)

    def _form(self) -> str:
        fields = f"<label>{self._words(1, 3)}</label><input><button>{self._words(1, 2)}</button>"
        return f"<form>{self._some((0.2, self._heading), (0.5, self._line))}{fields}</form>"

    def _marked_paragraph(self) -> str:
        cue = self._pick(
            [Cue.HIDDEN, Cue.HIDDEN, Cue.ADVERT, Cue.NOTICE, Cue.FOOTER, Cue.SIDE]
        )
        template = self._pick(
            ['<div class="{}"><p>{}</p></div>', '<p class="{}">{}</p>']
        )
        return template.format(self._pick(CUE_WORDS[cue].split()), self._words(2, 60))

    def _teasers(self) -> str:
        summary = self._pick([0, 1]), self._line
        items = self._several(lambda: f"<li>{self._link(10)}{self._some(summary)}</li>")
        return self._part(
            Cue.SIDE, f"{self._some((0.7, self._heading))}<ul>{items}</ul>"
        )

    def _sidebar(self) -> str:
        def make_paragraphs() -> str:
            return self._several(lambda: f"<p>{self._words(10, 70)}</p>")

        about = self._some(
            (0.5, self._heading), (0.6, lambda: self._line(70)), (0.25, make_paragraphs)
        )
        return self._part(
            Cue.SIDE, about + self._some((0.6, self._teasers), (0.3, self._advert))
        )

    def _comments(self) -> str:
        tag = self._pick(
            ["div", "div", "li", "article" if self._naming == "tags" else "div"]
        )
        class_attr = (
            ' class="comment"' if self._is_named and self._sometimes(0.6) else ""
        )
        author = self._pick(
            ["<b>{}</b>", '<div><a href="/">{}</a></div>', "<h4>{}</h4>", ""]
        )
        max_words = self._pick([15, 60, 150])
        reply = (self._pick([0, 1]), self._link)

        def make_comment() -> str:
            text = (
                f"{author.format(self._words(1, 3))}<p>{self._words(2, max_words)}</p>"
            )
            return f"<{tag}{class_attr}>{text}{self._some(reply)}</{tag}>"

        return self._part(
            Cue.COMMENT,
            self._some((0.7, self._heading)) + self._several(make_comment, 1),
        )

    def _part(self, cue: Cue, content: str) -> str:
        naming = self._naming
        if naming == "mixed":
            naming = self._pick(["tags", "classes", "none"])
        if naming == "none":
            return f"<div>{content}</div>"
        if naming == "tags" and cue in _SEMANTIC_TAGS:
            tag = self._pick(_SEMANTIC_TAGS[cue])
            return f"<{tag}>{content}</{tag}>"
        template = self._pick(["{}"] * 5 + ["site-{}", "post-{}", "{}-content"])
        return f'<div class="{template.format(self._pick(CUE_WORDS[cue].split()))}">{content}</div>'

    def _heading(self) -> str:
        tag = self._pick(["h1", "h2", "h3", "h3"]) if self._naming == "tags" else "h3"
        return f"<{tag}>{self._words(1, 4, self._stock_share)}</{tag}>"

    def _line(self, max_words: int = 20) -> str:
        return self._pick(["<p>{}</p>", " {} "]).format(
            self._words(3, max_words, self._stock_share)
        )

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _words(
        self, min_words: int, max_words: int, boilerplate_prob: float = 0.01
    ) -> str:
        words = self._chance.choices(
            self._vocabulary, k=self._chance.randint(min_words, max_words)
        )
        if self._sometimes(boilerplate_prob):
            words[0] = self._pick(BOILERPLATE_PHRASES)
        first_sentence_end = self._chance.randrange(self._sentence_words)
        for sentence_end in range(first_sentence_end, len(words), self._sentence_words):
            words[sentence_end] += "."
        return " ".join(words)

    def _several(self, factory: _HtmlFactory, min_count: int = 2) -> str:
        return "".join(factory() for _ in range(self._chance.randint(min_count, 6)))

    def _some(self, *options: tuple[float, _HtmlFactory]) -> str:
        """Sample each `(probability, factory)` option independently and concatenate the HTML."""
        return "".join(factory() for prob, factory in options if self._sometimes(prob))

    def _sometimes(self, prob: float) -> bool:
        return self._chance.random() < prob


class _Layout(_BoilerplateGenerator):
    """Generates a full page. `page()` records the main text in `main_blocks`, in document order."""

    def __init__(self, chance: random.Random, vocabulary: list[str]):
        super().__init__(chance, vocabulary)
        self.main_blocks: list[str] = []
        self._paragraph = self._pick(["<p>{}</p>"] * 5 + ["<div>{}</div>"])
        self._longest = self._pick([6, 25, 60, 60, 120, 400])

    def page(self) -> str:
        if self._sometimes(0.08):
            return self._main(1, 60) if self._sometimes(0.3) else self._article()
        if not self._is_named and self._sometimes(0.3):
            return self._table_page()
        before = self._some(
            (0.3, self._notice),
            (0.6, self._header),
            (0.6, self._menu),
            (0.4, self._advert),
        )
        after = self._some(
            (0.2, self._advert),
            (0.2, self._form),
            (0.85, self._footer),
            (0.15, self._notice),
        )
        if self._is_named and self._sometimes(0.06):
            return before + after
        content = self._article()
        if self._sometimes(0.8):
            content = self._part(Cue.CONTENT, content)
        elif self._sometimes(0.6):
            content = f"<div>{content}</div>"
        if self._sometimes(0.08):
            return before + content
        content = self._wrapped(
            content + self._some((0.2, self._teasers), (0.4, self._comments))
        )
        left, right = self._column(0.2), self._column(0.4)
        if self._sometimes(0.05):
            return (
                f"{before}<table><tr><td>{left}<td>{content}<td>{right}</table>{after}"
            )
        page = self._wrapped(before + self._wrapped(left + content + right) + after)
        return f"<form>{page}</form>" if self._sometimes(0.03) else page

    def _table_page(self) -> str:
        """Generate a page whose sections are delimited only by table cells."""

        def make_cell() -> str:
            links = self._several(lambda: self._link() + self._pick([" | ", "<br>"]))
            return "<td>" + self._pick([links, self._line(30), self._line() + links])

        def make_row() -> str:
            return f"<tr>{make_cell()}"

        article_row = f"<tr>{self._some((0.7, make_cell))}<td>{self._article()}{self._some((0.5, make_cell))}"
        return f"<table>{self._some((0.8, make_row))}{article_row}{self._some((0.8, make_row))}</table>"

    def _column(self, sidebar_prob: float) -> str:
        def make_plain_div() -> str:
            return f"<div>{self._wrapped(self._line(50))}</div>"

        return self._some(
            (0.15, self._menu), (sidebar_prob, self._sidebar), (0.08, make_plain_div)
        )

    def _article(self) -> str:
        tag = self._pick(["h1"] * 3 + ["h2"])
        headline = (
            f"<{tag}>{self._main(1, 14)}</{tag}>" if self._sometimes(0.85) else ""
        )
        if self._sometimes(0.1):
            headline += f'<div class="byline">{self._words(2, 6)} {self._link()}</div>'
        if self._naming == "tags" and self._sometimes(0.2):
            headline = f"<header>{headline}</header>"
        if self.main_blocks and self._sometimes(0.03):
            return headline
        body = "".join(self._section() for _ in range(self._pick([1, 1, 1, 1, 2, 3])))
        extras = (0.1, self._menu), (0.08, self._footer), (0.08, self._comments)
        return headline + body + (self._some(*extras) if self._is_named else "")

    def _section(self) -> str:
        blocks = self._some(
            (0.25, lambda: f"<h2>{self._main(1, 5, 0.2 * self._is_named)}</h2>")
        )
        blocks += "".join(
            self._blocks() for _ in range(self._pick([1, 1, 2, 3, 5, 8, 20]))
        )
        class_attr = ' class="entry-content"' if self._is_named else ""
        templates = ["{}"] * 4 + [
            "<section>{}</section>",
            f"<div{class_attr}>{{}}</div>",
        ]
        return self._pick(templates).format(blocks)

    def _blocks(self) -> str:
        """Generate a paragraph, optionally preceded by another block or followed by boilerplate."""
        blocks = self._some((0.18, self._other_block))
        blocks += self._paragraph.format(self._main(1, self._longest))
        # An advert with no class name is only distinguishable from paragraphs that use <p> tags.
        advert_prob = 0.04 if self._is_named or self._paragraph.startswith("<p>") else 0
        return blocks + self._some(
            (advert_prob, self._advert),
            (0.01, self._form),
            (0.02, self._teasers),
            (0.02, self._marked_paragraph),
        )

    def _other_block(self) -> str:
        def make_item() -> str:
            return f"<li>{self._main(1, 20)}</li>"

        def make_row() -> str:
            return f"<tr><td>{self._main(1, 4)}<td>{self._main(1, 9)}"

        factories = [
            lambda: f"<h2>{self._main(1, 8)}</h2>",
            lambda: f"<ul>{self._several(make_item)}</ul>",
            lambda: f"<blockquote><p>{self._main(4, 50)}</p></blockquote>",
            lambda: f"<pre>{self._main(2, 40)}</pre>",
            lambda: f"<figure><img><figcaption>{self._main(3, 14)}</figcaption></figure>",
            lambda: f"<table>{self._several(make_row)}</table>",
        ]
        return self._pick(factories)()

    def _main(
        self, min_words: int, max_words: int, boilerplate_prob: float = 0.01
    ) -> str:
        """Generate and record a block of main text, then return it with optional inline markup."""
        self.main_blocks.append(self._words(min_words, max_words, boilerplate_prob))
        words = self.main_blocks[-1].split()
        start = self._chance.randrange(len(words))
        if len(words) > 2 and self._sometimes(0.2):
            link_span = slice(start, start + self._pick([1, 2, 3, 8]))
            words[link_span] = [f'<a href="/">{" ".join(words[link_span])}</a>']
        elif self._sometimes(0.15):
            words[start] = self._pick(["<b>{}</b>", "{}<br>"]).format(words[start])
        elif len(words) > 9 and self._sometimes(0.03):
            words.append(
                f"<span {self._pick(['hidden', 'class=ad'])}>{self._words(1, 9)}</span>"
            )
        return " ".join(words)

    def _wrapped(self, content: str) -> str:
        if self._sometimes(0.6):
            return content
        if self._naming == "tags" and self._sometimes(0.3):
            return f"<main>{content}</main>"
        class_name = self._pick(_WRAPPER_CLASSES) if self._is_named else ""
        return f'<div class="{class_name}">{content}</div>'
