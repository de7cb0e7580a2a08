"""Synthetic labelled training pages: articles embedded in common page layouts.

The pages are generated, so their main text is known. They range from semantic markup to plain
`div` elements with descriptive, random or no class names. The model doesn't use the words of the
text as features, so the text is filler of realistic length.
"""

from collections.abc import Callable, Iterator
from random import Random

from closebook.llm.page_features import CUE_WORDS

_SEMANTIC_TAGS = {"menu": "nav", "side": "aside", "comments": "section", "form": "form"}
# Relative frequency of each block type in an article.
_BLOCK_WEIGHTS = dict(
    p=30,
    h2=3,
    h3=1,
    pre=1,
    div=1,
    blockquote=2,
    section=2,
    ul=2,
    ol=1,
    table=1,
    figure=1,
)


def generate_synthetic_pages(count: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield `count` synthetic (HTML, main text) pairs."""
    rng = Random(seed)
    for _ in range(count):
        builder = _PageBuilder(rng)
        yield builder.page(), "\n\n".join(builder.main_blocks)


def _as_table_cell(box: str) -> str:
    """Replace a container's outer tag with a table cell, as in table-based page layouts."""
    return f"<td>{box.partition('>')[2].rpartition('<')[0]}</td>"


class _PageBuilder:
    """Builder for one synthetic page. Each method returns the HTML for one component."""

    def __init__(self, rng: Random):
        self.main_blocks: list[str] = []
        self._random = rng
        self._semantic_share = rng.choice([0, 0, 0.6, 1, 1])
        self._paragraph = rng.choices(["p", "div"], [7, 1])[0]
        self._telling_share = rng.choice([0, 0.6, 1, 1])

    def page(self) -> str:
        if self._chance(0.06):
            cells = [self._menu(), self._article(), self._some(self._sidebar)]
            row = "".join(map(_as_table_cell, cells))
            return f"<table><tr>{row}<tr>{_as_table_cell(self._footer())}</table>"
        body = self._some(self._menu) + self._article()
        body += self._some(self._advert, self._sidebar, self._comments, self._form)
        if self._chance(0.6):
            body = self._box("content", body, "main")
        body = (
            self._some(self._sidebar, self._advert) + body + self._some(self._sidebar)
        )
        body = (
            self._some(self._notice)
            + self._header()
            + self._wrapped(body)
            + self._footer()
        )
        if self._chance(0.15):
            # Some sites wrap the whole page in a form, or in an element with a sidebar or menu class.
            body = self._box(
                self._random.choice(["form", "side", "menu"]), body, "form"
            )
        return (
            f"<html><body>{self._wrapped(body)}{self._some(self._notice)}</body></html>"
        )

    def _article(self) -> str:
        title = self._main("h1", 1, 12) if self._chance(0.9) else ""
        if self._chance(0.15):
            title = self._box(None, title, "header")
        max_words = self._random.choice([3, 12, 60, 60, 150, 150])
        blocks = [self._main(self._paragraph, 1, max_words)]
        for _ in range(self._random.choice([0, 1, 2, 4, 6, 12])):
            blocks.append(self._block(max_words))
            if self._chance(0.12):
                other_builders = [self._menu, self._sidebar, self._form, self._notice]
                blocks.append(
                    self._random.choice([self._advert] * 2 + other_builders)()
                )
        body = "".join(blocks)
        if self._chance(0.3):
            body = self._box("content", body)
        trailer = (
            self._some(self._menu, self._comments, self._footer)
            if self._chance(0.4)
            else ""
        )
        return self._box("content", title + body + trailer, "article")

    def _block(self, max_words: int) -> str:
        [tag] = self._random.choices(
            list(_BLOCK_WEIGHTS), list(_BLOCK_WEIGHTS.values())
        )
        item_range = range(self._random.randint(1, 3))
        match tag:
            case "blockquote" | "section":
                inner_html = "".join(self._main("p", 1, max_words) for _ in item_range)
            case "ul" | "ol":
                inner_html = "".join(self._main("li", 1, 15) for _ in item_range)
            case "table":
                inner_html = "".join(
                    f"<tr>{self._main('td', 1, 5)}{self._main('td', 1, 5)}"
                    for _ in item_range
                )
            case "figure":
                inner_html = self._main("figcaption", 3, 15)
            case "p":
                return self._main(self._paragraph, 1, max_words)
            case _:
                return self._main(tag, 1, 8 if tag.startswith("h") else max_words)
        return f"<{tag}>{inner_html}</{tag}>"

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        text = self._words(min_words, max_words)
        self.main_blocks.append(text)
        if len(text) > 40 and self._chance(0.2):
            text = "<a>{}</a> {}".format(*text.split(" ", 1))
        return f"<{tag}{self._meaningless_class() if self._chance(0.05) else ''}>{text}</{tag}>"

    def _header(self) -> str:
        template = self._random.choice(
            ["<h1><a>{}</a></h1>", "<h1>{}</h1>", "<a>{}</a>", "<p>{}</p>"]
        )
        header = self._box(
            "frame",
            template.format(self._words(1, 6)) + self._some(self._menu, self._form),
            "header",
        )
        return (header if self._chance(0.7) else "") + (
            self._menu() if self._chance(0.7) else ""
        )

    def _footer(self) -> str:
        return self._box(
            "frame",
            self._some(self._menu) + self._line(30, "© " if self._chance(0.7) else ""),
            "footer",
        )

    def _menu(self) -> str:
        return self._box("menu", self._links(2))

    def _sidebar(self) -> str:
        parts = [
            self._links(8) if self._chance(0.65) else self._line(50)
            for _ in range(self._random.randint(1, 2))
        ]
        return self._box(
            "side", "".join(self._wrapped(self._heading() + part) for part in parts)
        )

    def _advert(self) -> str:
        return self._box(
            "advert",
            self._line(20) if self._chance(0.7) else f"<a>{self._words(2, 12)}</a>",
        )

    def _notice(self) -> str:
        return self._box(
            "notice", self._line(40) + self._some(lambda: f"<a>{self._words(1, 2)}</a>")
        )

    def _form(self) -> str:
        return self._box("form", f"{self._heading()}{self._line(20)}<input>")

    def _comments(self) -> str:
        template = self._some(
            lambda: self._line(3), lambda: f"<a>{self._words(1, 2)}</a>"
        )
        template = self._box(
            self._random.choice(["comments", None]),
            template + self._wrapped("{}"),
            "article",
        )
        comments = [
            template.format(self._line(80)) for _ in range(self._random.randint(1, 5))
        ]
        thread = (
            f"<ol><li>{'<li>'.join(comments)}</ol>"
            if self._chance(0.25)
            else "".join(comments)
        )
        return self._box("comments", self._heading() + thread + self._some(self._form))

    def _links(self, max_words: int) -> str:
        links = [
            f"<a>{self._words(1, max_words)}</a>"
            for _ in range(self._random.randint(2, 4))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.6)
            else " | ".join(links)
        )

    def _heading(self) -> str:
        level = self._random.randint(2, 4)
        return f"<h{level}>{self._words(1, 4)}</h{level}>" if self._chance(0.5) else ""

    def _line(self, max_words: int, prefix: str = "") -> str:
        return self._random.choice(["{}", "<p>{}</p>"]).format(
            prefix + self._words(1, max_words)
        )

    def _box(
        self, category: str | None, inner_html: str, semantic_tag: str | None = None
    ) -> str:
        tag = semantic_tag or _SEMANTIC_TAGS.get(category, "div")
        if not self._chance(self._semantic_share):
            tag = "div"
        if category and self._chance(
            self._telling_share * (1 if tag == "div" else 0.5)
        ):
            attrs = f" class={self._random.choice(CUE_WORDS[category].split())}"
        else:
            attrs = (
                self._meaningless_class()
                if self._chance(0.7 if tag == "div" else 0.3)
                else ""
            )
        return f"<{tag}{attrs}>{inner_html}</{tag}>"

    def _wrapped(self, inner_html: str) -> str:
        category = "content" if self._chance(0.3) else None
        return self._box(category, inner_html) if self._chance(0.35) else inner_html

    def _meaningless_class(self) -> str:
        return f" class={''.join(self._random.choices('bcdfghjklmnpqrstvwxz', k=5))}"

    def _some(self, *builders: Callable[[], str]) -> str:
        return "".join(builder() for builder in builders if self._chance(0.35))

    def _words(self, min_words: int, max_words: int) -> str:
        words = [
            f"{self._random.getrandbits(20):x}"
            for _ in range(self._random.randint(min_words, max_words))
        ]
        return " ".join(words) + (
            "." if self._chance(0.8 if max_words > 12 else 0.3) else ""
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
