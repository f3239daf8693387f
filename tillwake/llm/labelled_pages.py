"""Generate a small synthetic dataset of pages and their main text, for users without labelled data.

Each page surrounds an article with typical boilerplate. Sections are identified by HTML5 elements,
by class names or not at all, so the decision tree learns to work with and without markup hints.
"""

import random
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_STYLES = ("elements", "classes", "bare")
_COMMENT_SHAPES = (
    "<div><p>{link} {name}</p><p>{text}</p></div>",
    "<div><div>{name}</div><p>{text}</p>{link}</div>",
    "<div><div>{name}</div><div>{text}</div></div>",
    "<div>{name}: {text} {link}</div>",
)


def generate_labelled_pages(
    spark: SparkSession, n_pages: int = 900, seed: int = 0
) -> DataFrame:
    """Generate ``n_pages`` rows of ``html`` and its main ``text``, with one block per line."""
    pages = [
        _PageBuilder(random.Random(f"{seed}/{n}"), _STYLES[n % len(_STYLES)])
        for n in range(n_pages)
    ]
    texts = ["\n".join(page.main_blocks) for page in pages]
    return spark.createDataFrame(
        pa.table({"html": [page.html for page in pages], "text": texts})
    )


class _PageBuilder:
    def __init__(self, rng: random.Random, style: str):
        self._draws, self._style = rng, style
        self.main_blocks: list[str] = []
        before = self._some(self._masthead, self._menu, self._notice, self._advert)
        middle = self._article() + self._some(self._comments, self._sidebar)
        if style == "elements" and rng.random() < 0.4:
            middle = f"<main>{middle}</main>"
        after = self._some(self._advert, self._form, self._footer)
        self.html = f"<html><body>{before}{middle}{after}</body></html>"
        self.main_blocks.sort(key=lambda block: self.html.index(block.split()[0]))

    def _some(self, *builders: Callable[[], str]) -> str:
        probability = self._draws.choice((0, 0.7, 0.7, 0.9))
        return "".join(
            builder() for builder in builders if self._draws.random() < probability
        )

    def _repeated(
        self, builder: Callable[[], str], min_count: int, max_count: int
    ) -> str:
        return "".join(
            builder() for _ in range(self._draws.randint(min_count, max_count))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        text_id = self._draws.getrandbits(32)
        return " ".join(
            [f"w{text_id:x}"]
            + ["word"] * (self._draws.randint(min_words, max_words) - 1)
        )

    def _aside(self) -> str:
        """Generate boilerplate text, which is usually short but occasionally long."""
        return self._words(3, self._draws.choice((10, 20, 20, 30, 40, 60, 90, 500)))

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _part(
        self, tag: str, class_name: str, inner_html: str, unnamed: float = 0.2
    ) -> str:
        """Wrap HTML in the page's markup style, or in a plain div with probability ``unnamed``."""
        if self._style == "bare" or self._draws.random() < unnamed:
            return f"<div>{inner_html}</div>"
        if self._style == "classes" or tag == "div":
            return f'<div class="{class_name}">{inner_html}</div>'
        return f"<{tag}>{inner_html}</{tag}>"

    def _main(
        self, tag: str, min_words: int, max_words: int, link_words: int = 0
    ) -> str:
        text = self._words(min_words, max_words)
        link_text = self._words(1, link_words) if link_words else ""
        self.main_blocks.append(f"{text} {link_text}".strip())
        return f'<{tag}>{text} <a href="/">{link_text}</a></{tag}>'

    def _article(self) -> str:
        """Generate an article whose title and sections may each have their own wrapper element."""
        rng = self._draws
        max_words = self._draws.choice((12, 40, 150, 400))
        title = (
            self._main(rng.choice(["h1"] * 5 + ["h2"]), 1, 14)
            if rng.random() < 0.9
            else ""
        )
        if rng.random() < 0.25:
            title = f"<div>{title}{self._main('p', 5, 30)}</div>"
        sections = [self._section(max_words) for _ in range(rng.choice((1, 1, 2, 3)))]
        if rng.random() < 0.4:
            sections = [
                self._boxed(section) + self._some(self._banner) for section in sections
            ]
        inner_html = (
            title + "".join(sections) + (self._related() if rng.random() < 0.3 else "")
        )
        if rng.random() < 0.3:
            inner_html += self._comments(unnamed=0)
        # Without a wrapper element, only the h1 marks the start of the article.
        if self._style == "bare" and "<h1>" in title and rng.random() < 0.25:
            return inner_html
        tag, class_name = rng.choice([("article", "post")] * 2 + [("main", "content")])
        return self._part(tag, class_name, inner_html, unnamed=0.1)

    def _boxed(self, section: str) -> str:
        """Wrap a section in a div, sometimes nested under a heading in an outer div."""
        if self._draws.random() < 0.6:
            return f"<div>{section}</div>"
        return f"<div>{self._main('h2', 1, 8)}<div>{section}</div></div>"

    def _section(self, max_words: int) -> str:
        tag = self._draws.choice(["p"] * 5 + ["div"])
        builder_weights = {
            lambda: self._main(tag, max_words // 8, max_words): 10,
            lambda: self._main(tag, 1, 6): 3,
            lambda: self._main(tag, 2, max_words, link_words=max_words // 4): 3,
            lambda: self._main("h2", 1, 8): 1.5,
            lambda: f"<ul>{self._repeated(lambda: self._main('li', 1, 12), 2, 4)}</ul>": 1,
            lambda: self._main("blockquote", 5, 40): 0.5,
            lambda: self._part(
                "div", "share", self._repeated(lambda: self._link(2), 1, 4)
            ): 1,
            lambda: f'<div class="ad">{self._aside()}</div>': 1,
        }
        builders = self._draws.choices(
            list(builder_weights),
            list(builder_weights.values()),
            k=self._draws.randint(0, 8),
        )
        return self._main(tag, 1, max_words) + "".join(
            builder() for builder in builders
        )

    def _masthead(self) -> str:
        tag = self._draws.choice(("h1", "h2", "div"))
        site_name = self._link(3) if self._draws.random() < 0.6 else self._words(1, 3)
        tagline = self._some(lambda: f"<p>{self._words(2, 9)}</p>")
        return self._part("header", "header", f"<{tag}>{site_name}</{tag}>{tagline}")

    def _menu(self) -> str:
        entries = self._repeated(lambda: f"<li>{self._link(2)}</li>", 1, 6)
        return self._part("nav", "menu", f"<ul>{entries}</ul>")

    def _notice(self) -> str:
        return self._part(
            "div", "cookie-notice", f"<p>{self._aside()} {self._link(2)}</p>"
        )

    def _advert(self) -> str:
        return self._part("div", "ad", self._aside())

    def _related(self) -> str:
        entries = self._repeated(lambda: f"<li>{self._link(9)}</li>", 2, 5)
        inner_html = f"<h3>{self._words(1, 3)}</h3><ul>{entries}</ul>"
        return self._part("aside", "related", inner_html, unnamed=0.5)

    def _banner(self) -> str:
        return self._part("div", "ad", self._link(9))

    def _comments(self, unnamed: float = 0.3) -> str:
        template = self._draws.choice(_COMMENT_SHAPES)

        def build_comment() -> str:
            return template.format(
                link=self._link(2), name=self._words(1, 4), text=self._aside()
            )

        heading = f"<h3>{self._words(1, 2)}</h3>"
        return self._part(
            "div", "comments", heading + self._repeated(build_comment, 1, 5), unnamed
        )

    def _sidebar(self) -> str:
        template = self._draws.choice(
            ("<p>{}</p><p>{}</p>", "<p>{0}</p>", "<p>{1}</p>")
        )
        teasers = self._repeated(
            lambda: template.format(self._link(9), self._aside()), 1, 3
        )
        return self._part("aside", "sidebar", f"<h3>{self._words(1, 3)}</h3>{teasers}")

    def _form(self) -> str:
        return f"<form><p>{self._aside()}</p><label>{self._words(1, 2)}</label><input></form>"

    def _footer(self) -> str:
        return self._part(
            "footer", "footer", f"<p>{self._aside()}</p><p>{self._link(4)}</p>"
        )
