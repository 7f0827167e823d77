"""A small dataset of synthetic pages with known main text, to train the default block classifier.

Each page surrounds an article with typical boilerplate in one of three markup styles: semantic
elements, descriptive class names, or plain `div`s. The words are placeholders, since the classifier
only uses their count.
"""

from itertools import count
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SEMANTIC, _NAMED, _BARE = _STYLES = range(3)


class _PageGenerator:
    """Generates one HTML page and records its main content blocks."""

    def __init__(self, seed: int):
        self._random = Random(seed)
        self._numbers = count()
        self._style = _STYLES[seed % len(_STYLES)]
        self.main_blocks: list[str] = []

    def _sometimes(self, probability: float) -> bool:
        return self._random.random() < probability

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"w{next(self._numbers)}" for _ in self._times(min_words, max_words)
        )

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._words(min_words, max_words)}</a>'

    def _links(self, max_words: int) -> str:
        links = [self._link(1, max_words) for _ in self._times(2, 6)]
        if self._sometimes(0.3):
            return f"<div>{self._words(0, 1)} {' '.join(links)}</div>"
        return f"<ul><li>{'<li>'.join(links)}</ul>"

    def _region(
        self, tag: str, class_name: str, inner_html: str, unmarked: float = 0.2
    ) -> str:
        if self._style == _BARE or self._sometimes(unmarked):
            return f"<div>{inner_html}</div>"
        if self._style == _SEMANTIC and tag != "div":
            return f"<{tag}>{inner_html}</{tag}>"
        return f'<div class="{class_name}">{inner_html}</div>'

    def _note(
        self, tag: str, class_name: str, max_words: int, unmarked: float = 0.2
    ) -> str:
        text = f"{self._words(3, max_words)} {self._link(1, 3) if self._sometimes(0.4) else ''}"
        return self._region(
            tag,
            class_name,
            f"<p>{text}</p>" if self._sometimes(0.4) else text,
            unmarked,
        )

    def _main(
        self, tag: str, min_words: int, max_words: int, link_density: float = 0.0
    ) -> str:
        words = self._words(min_words, max_words).split()
        self.main_blocks.append(" ".join(words))
        link_end = int(link_density * len(words))
        return f"<{tag}><a href=/>{' '.join(words[:link_end])}</a> {' '.join(words[link_end:])}</{tag}>"

    def _passage(self, tag: str) -> str:
        random_value = self._random.random()
        if random_value < 0.08:
            return f"<ul>{''.join(self._main('li', 1, 15) for _ in self._times(2, 5))}</ul>"
        if random_value < 0.11:
            cells = "".join(self._main("td", 1, 6) for _ in self._times(2, 5))
            return f"<table><tr>{cells}</table>"
        if random_value < 0.2:
            return self._main("h2", 1, 8) + self._main(tag, 5, 90)
        if random_value < 0.45:
            return self._main(tag, 1, 14)
        return self._main(tag, 10, 120, self._random.choice([0, 0, 0, 0.1, 0.3, 0.5]))

    def _section(self, tag: str) -> str:
        return f"<section>{''.join(self._passage(tag) for _ in self._times(2, 4))}</section>"

    def _article(self, is_alone: bool = False) -> str:
        tag = "div" if self._sometimes(0.2) else "p"
        headline = self._main("h1", 1, 12) if self._sometimes(0.85) else ""
        body = self._main(tag, 12, 80) if self._style == _BARE else ""
        has_sections = self._sometimes(0.25)
        for _ in self._times(2, 4) if has_sections else self._times(1, 9):
            body += self._section(tag) if has_sections else self._passage(tag)
            if self._style != _BARE and self._sometimes(0.1):
                body += self._note("aside", "ad", 60, unmarked=0)
        if self._sometimes(0.3):
            body += self._region("footer", "related", self._links(8), unmarked=0.7)
        if is_alone or (self._style == _BARE and self._sometimes(0.3)):
            return headline + body
        body = f"<div>{body}</div>" if self._sometimes(0.3) else body
        if self._sometimes(0.15):
            return headline + self._region("article", "post", body, unmarked=0)
        return self._region("article", "post", headline + body, unmarked=0)

    def _comments(self) -> str:
        entries = (
            f"<div><div>{self._link(1, 2)} {self._words(0, 4)}</div><p>{self._words(2, 50)}</div>"
            for _ in self._times(1, 5)
        )
        return self._region(
            "div", "comments", f"<h3>{self._words(1, 3)}</h3>{''.join(entries)}"
        )

    def _sidebar(self) -> str:
        about = f"<p>{self._words(8, 40)}</p>" if self._sometimes(0.5) else ""
        title = f"<h3>{self._words(1, 3)}</h3>"
        return self._region("aside", "sidebar", title + about + self._links(8))

    def _some(self, *fragments: str) -> str:
        return "".join(fragment for fragment in fragments if self._sometimes(0.6))

    def _flat_page(self) -> str:
        article = self._article(is_alone=True)
        if self._style == _BARE:
            return article
        menu = self._region("nav", "menu", self._links(2), unmarked=0)
        return f"<body>{menu}{article}{self._note('footer', 'footer', 25, unmarked=0)}</body>"

    def page(self) -> str:
        """Generate the page's HTML. Some pages have a flat layout, several articles or none."""
        if self._sometimes(0.1):
            return self._flat_page()
        top = self._some(
            self._note("div", "cookie-notice", 35), self._note("header", "header", 8)
        )
        top += self._region("nav", "menu", self._links(2)) + self._some(
            self._note("div", "ad", 20)
        )
        multi_article_weight = 0 if self._style == _BARE else 8
        article_count = self._random.choices(
            range(4), [5, 80, multi_article_weight, multi_article_weight]
        )[0]
        middle = "".join(self._article() for _ in range(article_count)) + self._some(
            self._comments()
        )
        bottom = self._some(
            self._sidebar(), self._note("form", "newsletter", 20), self._links(2)
        )
        return f"<body>{top}{middle}{bottom}{self._note('footer', 'footer', 25)}</body>"


def generate_sample_pages(spark: SparkSession, seeds: range = range(1000)) -> DataFrame:
    """Generate one deterministic page per seed, with columns `html` and `main_text`."""
    generators = list(map(_PageGenerator, seeds))
    html_pages = [generator.page() for generator in generators]
    main_texts = ["\n\n".join(generator.main_blocks) for generator in generators]
    return spark.createDataFrame(
        pa.table({"html": html_pages, "main_text": main_texts})
    )
