"""Main text of web pages, by a random field over the leaf blocks of a page.

A page's text falls into leaf blocks at the borders of block elements. Each block
is described by the tags and classes around it and by its text: length, share of
links, punctuation. The field, trained on labelled pages, tags the whole sequence
of blocks as main text or not, so a block is also judged by its neighbours.
"""

from __future__ import annotations

import html as markup
import random
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.llm.crf import Labelled, LinearChain

#: Comments, elements whose content is never text, and tags with their attributes.
TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<svg\b[^>]*/>
    |<(?P<raw>script|style|noscript|template|textarea|select|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?:(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|[^>]*>)
    |<[!?][^>]*>""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
PART = re.compile(r"[a-z]+")
#: Elements that stand within a line; all others begin and end blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag ends an open element of the same kind, up to the list or table around it.
CLOSES = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
HOLDS = frozenset("ul ol dl table body article main section div form blockquote aside nav header footer".split())

OTHER, MAIN = range(2)
#: One leaf block: its text, the names around it, and how much of it is link text.
Block = tuple[str, tuple[str, ...], float]


def blocks(page: str) -> Iterator[Block]:
    """The leaf blocks of a page in order, with white space evened out and references decoded."""
    open_tags: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked = at = 0

    def block() -> Iterator[Block]:
        text = " ".join(markup.unescape("".join(parts)).split())
        if text:
            yield text, tuple(n for _, names in open_tags for n in names), min(1.0, linked / len(text))

    for tag in TAG.finditer(page):
        piece = page[at : tag.start()]
        at = tag.end()
        if piece:
            parts.append(piece)
            if any(name == "a" for name, _ in open_tags):
                linked += len(piece)
        if tag["name"] is None:
            continue
        name = tag["name"].lower()
        if name == "br":
            parts.append(" ")
        if name not in INLINE and name != "br":
            yield from block()
            parts, linked = [], 0
        if tag["end"]:
            for i in range(len(open_tags) - 1, -1, -1):
                if open_tags[i][0] == name:
                    del open_tags[i:]
                    break
        elif name not in EMPTY:
            if name not in INLINE:
                closed = CLOSES.get(name, "p").split()
                for i in range(len(open_tags) - 1, -1, -1):
                    if open_tags[i][0] in closed:
                        del open_tags[i:]
                        break
                    if open_tags[i][0] in HOLDS:
                        break
            open_tags.append((name, _names(name, tag["attributes"] or "")))
    parts.append(page[at:])
    yield from block()


@lru_cache(maxsize=4096)
def _names(tag: str, attributes: str) -> tuple[str, ...]:
    values = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower()
    return (f"<{tag}>", *(f".{part}" for part in PART.findall(values)))


def _text_features(text: str, linked: float) -> tuple[str, ...]:
    length = f"length {min(len(text).bit_length(), 10)}"
    stops = f"stops {text[-1] in '.!?:;…»"'} {min(sum(map(text.count, '.!?,')), 4)}"
    return length, f"links {round(linked * 4)}", stops, f"rights {'©' in text or '|' in text}"


class Extractor:
    """Decodes pages with a trained field; the scores of names and text features are kept."""

    def __init__(self, chain: LinearChain):
        self._chain = chain
        self._around = lru_cache(maxsize=1 << 14)(lambda names: chain.scores([set(names)])[0])
        self._within = lru_cache(maxsize=1 << 12)(lambda features: chain.scores([features])[0])

    def main_blocks(self, page: str) -> list[str]:
        """The texts of a page's main blocks."""
        found = list(blocks(page))
        if not found:
            return []
        scores = np.array([self._around(names) + self._within(_text_features(text, linked)) for text, names, linked in found])
        return [text for (text, _, _), label in zip(found, self._chain.decode(scores), strict=True) if label == MAIN]


def training_pages(count: int = 300) -> Iterator[tuple[str, set[str]]]:
    """Made-up pages with the texts of their main blocks."""
    pick = random.Random(7)
    syllables = "an be co der en fi ga hi in ko la me no os pa que ra sti tion un ver wo".split()
    word = lambda: "".join(pick.choices(syllables, k=pick.randint(1, 3)))

    def sentence(low: int, high: int) -> str:
        words = [word() for _ in range(pick.randint(low, high))]
        return " ".join(words).capitalize() + pick.choice(["."] * 6 + ["!", "?", ""])

    def prose() -> str:
        return " ".join(sentence(1, 14) for _ in range(pick.choice([1, 1, 2, 4, 9])))

    def links(tag: str = "li") -> str:
        return "".join(f'<{tag}><a href="/{word()}">{sentence(1, 3)}</a></{tag}>' for _ in range(pick.randint(2, 8)))

    boxes = {
        "top": ['<nav{}><ul>{links}</ul></nav>', '<header{}><h2>{short}</h2><p>{prose}</p></header>', '<div class="menu"><ul>{links}</ul></div>',
                '<div class="breadcrumb">{links}</div>', '<div class="cookie notice"><p>{prose}</p><button>{short}</button></div>',
                '<div class="banner ad">{prose}</div>', '<form{}><label>{short}</label><input name="q"><button>{short}</button></form>'],
        "within": ['<div class="ad">{prose}</div>', '<aside{}><h3>{short}</h3><p>{prose}</p></aside>', '<div class="promo sponsored"><p>{prose}</p></div>',
                   '<div class="share social">{links}</div>', '<form class="newsletter signup"><p>{prose}</p><button>{short}</button></form>'],
        "bottom": ['<footer{}>&copy; {short} &middot; {prose}</footer>', '<div class="sidebar widget"><h3>{short}</h3><ul>{links}</ul></div>',
                   '<section class="comments" id="comments"><h3>{short}</h3><div class="comment"><p>{prose}</p></div><div class="comment reply"><p>{prose}</p></div></section>',
                   '<div class="related"><ul>{links}</ul></div>', '<div class="footer copyright">{prose}</div>', '<div class="advert">{prose}</div>'],
    }

    def box(place: str) -> str:
        return pick.choice(boxes[place]).replace("{}", "").format(links=links(), short=sentence(1, 4), prose=prose())

    for _ in range(count):
        texts: set[str] = set()

        def main(tag: str, text: str, texts: set[str] = texts) -> str:
            texts.add(" ".join(text.split()))
            return f"<{tag}>{text}</{tag}>" if pick.random() < 0.8 or tag != "p" else f"<p><b>{text}<br>"

        body = [main("h1", sentence(2, 12))]
        for _ in range(pick.randint(1, 12)):
            kind = pick.choice(["p"] * 8 + ["h2", "blockquote", "ul", "within"])
            if kind == "ul":
                body.append("<ul>" + "".join(main("li", sentence(2, 12)) for _ in range(3)) + "</ul>")
            else:
                body.append(box("within") if kind == "within" and pick.random() < 0.5 else main("p" if kind == "within" else kind, prose()))
        around = pick.choice(["article", "article", "main", 'div class="content"', 'div id="post" class="entry"', 'section class="story body"', "div"])
        top = "".join(box("top") for _ in range(pick.randint(1, 3)))
        bottom = "".join(box("bottom") for _ in range(pick.randint(1, 4)))
        title = f"<head><title>{sentence(2, 12)}</title></head>"
        yield f"<html>{title}<body>{top}<{around}>{''.join(body)}</{around.split()[0]}>{bottom}</body></html>", texts


@lru_cache(maxsize=1)
def page_tagger() -> LinearChain:
    """The field, trained on the labelled pages."""
    labelled: list[Labelled] = []
    for page, texts in training_pages():
        found = list(blocks(page))
        features = [[*set(names), *_text_features(text, linked)] for text, names, linked in found]
        labelled.append((features, [MAIN if text in texts else OTHER for text, _, _ in found]))
    return LinearChain.trained(labelled, 2, rounds=5)


def with_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text``, the main blocks of every page joined by line breaks.

    Null and empty pages, and pages without main text, give an empty text.
    """
    chain = page_tagger()

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        main_blocks = Extractor(chain).main_blocks
        for batch in batches:
            yield pd.Series(["\n".join(main_blocks(page or "")) for page in batch], dtype=object)

    return pages.withColumn("text", extract(F.col(html)))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every stored page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
