"""Main text of web pages, found by a recurrent labeller of text blocks.

A page becomes a sequence of text blocks. Each has hashed features for the elements around it and for
its words, and a bidirectional LSTM decides from the whole sequence whether it belongs to the article.
Training needs no labels: where a page's markup names the purpose of its parts, that is the label. The
same texts also go into made-up layouts of other kinds, so that the labeller learns to read them too.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.blocks import Block, page_blocks
from marketlake.llm.common import bounded_sample
from marketlake.llm.recurrent import Adam, Items, SequenceLabeller

PATH_BUCKETS, WORD_BUCKETS = 1 << 11, 1 << 12
# Pages are labelled together until they hold so many characters.
CHARACTERS_AT_ONCE = 4_000_000

# Elements and names around an article's text, outermost first.
ARTICLE = [
    "article", "main", "main article", "div .content", "div .main .content", "div .post .body", "div .post .content", "div .article .text",
    "div .article .body", "div .entry .content", "section .story", "div .story .text", "td .content", "section .article", "div .page .text", "div",
]
ARTICLE_TEXT = [
    "p"] * 12 + ["h2", "h3", "ul li", "ol li", "blockquote p", "blockquote", "pre", "table tr td", "figure figcaption",
    "div", "dl dd", "",
]
# The same for parts that don't belong to it.
OTHER = {
    "menu": [
        "nav ul li", "nav", "div .menu ul li", "ul .nav li", "div .navigation ul li", "div .breadcrumb",
        "div .breadcrumbs ul li", "div .pagination", "ul li", "div .navbar", "menu li",
    ],
    "header": [
        "header", "header h1", "div .header", "div .site .header h1", "div .masthead", "div .top .bar", "header p",
        "div .logo",
    ],
    "footer": [
        "footer", "footer p", "div .footer", "div .footer p", "div .copyright", "div .site .info", "div .bottom",
        "div .legal",
    ],
    "sidebar": [
        "aside", "aside p", "aside ul li", "div .sidebar", "div .sidebar p", "div .related ul li", "div .related h3",
        "div .widget", "div .recent .posts li", "div .side", "section .recommended p",
    ],
    "notice": [
        "div .notice", "div .notice p", "div .cookie", "div .cookie .banner p", "div .cookies", "div .consent",
        "div .alert", "div .popup", "div .modal p", "div .gdpr", "p .notice", "dialog", "noscript", "div .message",
        "div .paywall",
    ],
    "advert": [
        "div .ad", "div .ads", "div .advert", "div .advertisement p", "div .sponsored", "div .sponsor", "div .promo",
        "div .promotion p", "div .banner", "aside .ad", "ins", "section .ad p",
    ],
    "form": [
        "form", "form p", "form label", "form button", "form select option", "form textarea", "div .newsletter",
        "div .newsletter p", "div .subscribe", "div .login", "div .search", "div .signup form", "button", "fieldset legend",
    ],
    "share": ["div .share", "div .social", "ul .share li", "div .tags", "div .toolbar"],
    "comments": [
        "section .comments p", "section .comments h2", "div .comments", "div .comments div .comment p", "div .comment",
        "ol .comment .list li", "ul .comments li p", "div .discussion p", "div .disqus", "div .replies p", "div .reply",
        "div .responses p", "article .comment p", "div .reviews p", "section .comments article p",
    ],
}
# Names without a meaning for the purpose of a part.
DECORATION = [
    "div .container", "div .wrapper", "div .page", "div .row", "div .col", "div .site", "div .root", "div .app",
    "div .inner", "div .clearfix", "section", "div .layout", "div",
]
PHRASES = {
    "notice": [
        "We use cookies to improve your experience.", "Accept all cookies", "This site uses cookies",
        "Please enable JavaScript to continue.",
    ],
    "advert": ["Advertisement", "Sponsored", "Buy now", "Anzeige", "Publicité"],
    "form": ["Subscribe to our newsletter", "Your email address", "Search", "Log in", "Submit", "Send"],
    "comments": ["Comments", "Leave a reply", "Reply", "3 comments", "Kommentare", "Commentaires"],
    "footer": ["All rights reserved.", "© 2024", "Privacy policy", "Terms of use", "Imprint"],
    "menu": ["Home", "About", "Contact", "News", "Next page"],
    "share": ["Share this article", "Tweet", "Share on Facebook", "Tags"],
    "sidebar": ["Related articles", "Most read", "Recent posts", "You may also like"],
}


def parts_of(places: list[str]) -> set[str]:
    return {part for place in places for part in place.split()}


_COMMON = parts_of(DECORATION) | parts_of(ARTICLE_TEXT) | {"h1", "td", "p"}
IN_ARTICLE = parts_of(ARTICLE) - _COMMON
IN_OTHER = parts_of([p for places in OTHER.values() for p in places]) - _COMMON - IN_ARTICLE - {".site", ".posts", ".list", ".top", ".bar", ".info"}


def known_label(block: Block) -> int:
    """1 for article text and 0 for other text if the markup names the purpose, else -1."""
    if not IN_OTHER.isdisjoint(block.path) or "head" in block.path:
        return 0
    return -1 if IN_ARTICLE.isdisjoint(block.path) else 1


def made_up_page(texts: list[str], random: np.random.Generator) -> list[tuple[Block, int]]:
    """A page of another layout, filled with the given texts, and a label for each block."""
    short = [t for t in texts if len(t) < 40] or texts
    page: list[tuple[Block, int]] = []

    def pick(choices: list[str]) -> str:
        return choices[random.integers(len(choices))]

    def add(place: str, text: str, label: int, linked: float = 0.0) -> None:
        path = place.split()
        for _ in range(random.integers(0, 3)):  # names that say nothing
            path.insert(random.integers(1, len(path) + 1), f".{random.integers(10_000)}")
        page.append((Block(text, tuple(path), linked), label))

    def other(around: str, kind: str, most: int) -> None:
        place = f"{around} {pick(OTHER[kind])}"
        for _ in range(random.integers(1, most + 1)):
            text = pick(PHRASES[kind]) if kind in PHRASES and random.random() < 0.4 else pick(texts if kind in ("comments", "advert", "notice", "sidebar") else short)
            add(place, text, 0, float(random.random() < (0.9 if kind in ("menu", "share") else 0.2)))

    if random.random() < 0.8:
        add("html head title", pick(texts), 0)
    body = "html body " + " ".join(pick(DECORATION) for _ in range(random.integers(0, 3)))
    for kind in random.permutation(["header", "menu", "notice", "advert", "form", "sidebar"])[: random.integers(1, 6)]:
        other(body, kind, 6)
    article = f"{body} {pick(ARTICLE)}"
    add(f"{article} {pick(['h1', 'header h1', 'h1', 'h2'])}", pick(texts), 1)
    for _ in range(random.integers(1, 16)):
        add(f"{article} {pick(ARTICLE_TEXT)}", pick(texts), 1, float(random.random() < 0.05))
        if random.random() < 0.08:
            other(article, pick(["advert", "share", "form", "notice", "sidebar"]), 2)
    if random.random() < 0.3:
        other(article, pick(["comments", "share"]), 6)
    for kind in random.permutation(["comments", "sidebar", "advert", "form", "menu", "notice"])[: random.integers(0, 5)]:
        other(body, kind, 6)
    other(body, "footer", 3)
    return page


def page_items(pages: list[list[Block]]) -> Items:
    """The features of all blocks of some pages, none of which is empty."""
    path, word, path_counts, word_counts, numbers = [], [], [], [], []
    for blocks in pages:
        for i, block in enumerate(blocks):
            innermost = max((i for i, name in enumerate(block.path) if name[0] != "."), default=0)
            names = {*block.path, "", *[f"innermost {name}" for name in block.path[innermost:]]}
            path += [crc32(n.encode()) % PATH_BUCKETS for n in names]
            path_counts.append(len(names))
            words = block.text.lower().split()
            word += [crc32(w.encode("utf-8", "replace")) % WORD_BUCKETS for w in words]
            word_counts.append(len(words))
            numbers.append((np.log1p(len(words)) / 4, block.linked, block.text[-1] in ".!?", i == 0))
    features = [(np.array(path), np.array(path_counts)), (np.array(word), np.array(word_counts))]
    return Items(np.array([len(b) for b in pages]), features, np.array(numbers, dtype=np.float32))


def fit(pages: list[str], made_up: int = 1_000, rounds: int = 6, at_once: int = 32) -> SequenceLabeller:
    """Train on pages as they are, where their markup tells the labels, and on ``made_up`` pages with their texts."""
    random = np.random.default_rng(7)
    model = SequenceLabeller((PATH_BUCKETS, WORD_BUCKETS), numbers=4)
    given = [blocks for html in pages if (blocks := page_blocks(html))]
    if not given:
        return model
    examples = [[(b, known_label(b)) for b in blocks] for blocks in given]
    examples += [made_up_page([b.text for b in given[i % len(given)]], random) for i in range(made_up)]
    adam = Adam(model.weights, rate=0.01)
    for part in range(rounds):
        adam.rate = 0.01 * (1 - part / rounds)
        order = random.permutation(len(examples))
        for start in range(0, len(order), at_once):
            chosen = [examples[i] for i in order[start : start + at_once]]
            labels = np.array([label for example in chosen for _, label in example])
            adam.step(model.gradients(page_items([[b for b, _ in example] for example in chosen]), labels))
    return model


def train(pages: DataFrame, most_rows: int = 800, most_characters: int = 50_000) -> SequenceLabeller:
    """Train on about ``most_rows`` pages of at most ``most_characters`` characters."""
    rows = pages.select("page_id", "html").where(F.length("html").between(1, most_characters))
    sample = bounded_sample(rows, ["page_id", "html"], most_rows).toPandas().sort_values(["page_id", "html"], na_position="first")
    return fit(sample.html.tolist())


def main_texts(model: SequenceLabeller, pages: Iterator[str | None]) -> Iterator[str]:
    """The main text of each page, in order."""
    waiting: list[list[Block]] = []

    def label() -> Iterator[str]:
        full = [blocks for blocks in waiting if blocks]
        article = iter(model.probabilities(page_items(full)) >= 0.5 if full else ())
        for blocks in waiting:
            yield " ".join([b.text for b in blocks if next(article)])
        waiting.clear()

    held = 0
    for html in pages:
        waiting.append(page_blocks(html))
        held += len(html or "")
        if held >= CHARACTERS_AT_ONCE:
            yield from label()
            held = 0
    yield from label()


def main_text(model: SequenceLabeller, html: Column) -> Column:
    """The article in each page, without menus, headers, footers, sidebars, notices, adverts, forms and comments.

    Character references are decoded and white space inside a block becomes one blank; blocks are joined
    by one. Null and empty pages, and pages without an article, give an empty text.
    """

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series(list(main_texts(model, iter(pages))), dtype=object)

    return extract(html)


def extract_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = spark.read.parquet(f"{table_dir}/pages.parquet")
    found = pages.select("page_id", "url", main_text(train(pages), F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
