"""Main text of web pages: flat text blocks, classified by a small decision tree.

A page is cut into blocks of text.  Each is described by its word count and
link density, those of the blocks beside it, and whether it lies in an article
or in a part marked as something else.  A decision tree trained on a small
labelled table tells main text from the rest.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_TAGS = frozenset(
    "address article aside blockquote body button dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html label legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
HIDDEN_TAGS = frozenset("script style noscript template head title textarea svg iframe object".split())
HEAD_TAGS = frozenset("base basefont bgsound head html link meta noscript script style template title".split())
OTHER_TAGS = frozenset("nav aside footer form menu dialog button select".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Words in class and id values that mark advertising, navigation, notices and reader comments.
# After "with-" or "no-" they tell what lies beside or is missing, not what the element is.
_MARK = r"(?:^|\s|(?<!\bwith)(?<!\bwithout)(?<!\bhas)(?<!\bno)[_-])"
_OTHER_WORDS = re.compile(
    _MARK + r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|login|masthead|menu|modal|nav\w*|newsletter"
    r"|notice|pagination|popup|promo\w*|related|replies|reply|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])"
)
# Articles inside these are comments and teasers; inside other marked elements they are the page's own.
_OTHER_ARTICLES = re.compile(_MARK + r"(?:comments?|disqus|related|replies|reply)(?:$|[\s_-])")
_NEW_WORD = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")  # as in siteFooter
_SPACE = re.compile(r"\s+")
_CUT_TAG = re.compile(r"<[A-Za-z/!][^<>]*\Z")  # a tag that the end of the page cuts off


@dataclass
class Block:
    text: str
    words: int
    link_density: float
    in_article: bool
    marked: bool


@dataclass
class _Open:
    tag: str
    other: bool
    article: bool
    other_articles: bool = False  # whether articles inside are marked too


class BlockParser(HTMLParser):
    """Collects the text blocks of one page; unclosed and stray tags are tolerated."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.stack: list[_Open] = []
        self.open_tags: Counter[str] = Counter()
        self.parts: list[str] = []
        self.linked = self.hidden = self.links = 0

    def flush(self) -> None:
        text = _SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            top = self.stack[-1] if self.stack else _Open("", False, False)
            self.blocks.append(Block(text, text.count(" ") + 1, min(1.0, self.linked / len(text)), top.article, top.other))
        self.parts, self.linked = [], 0

    def _leave_head(self) -> None:
        """The end tag of head may be left out: whatever belongs to the body ends it."""
        if self.stack and self.stack[-1].tag == "head":
            self._pop(len(self.stack) - 1)

    def handle_starttag(self, tag, attrs):
        if tag not in HEAD_TAGS:
            self._leave_head()
        if tag in BLOCK_TAGS:
            self.flush()
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID_TAGS:
            return
        if tag == "p" and self.stack and self.stack[-1].tag == "p":
            self._pop(len(self.stack) - 1)
        if tag == "a":
            self.handle_endtag("a")  # links don't nest
        above = self.stack[-1] if self.stack else _Open("", False, False)
        names = " ".join(_NEW_WORD.sub("-", v).lower() for k, v in attrs if k in ("class", "id", "role") and v)
        if tag in ("html", "body"):
            names = ""  # theirs tell of the page, which has all parts
        article = tag in ("article", "main")
        part = tag in OTHER_TAGS or (tag == "header" and not above.article)
        other = (above.other_articles if article else above.other) or part or bool(names and _OTHER_WORDS.search(names))
        other_articles = above.other_articles or part or bool(names and _OTHER_ARTICLES.search(names))
        if tag in BLOCK_TAGS or tag in HIDDEN_TAGS or tag == "a" or other != above.other:
            self.stack.append(_Open(tag, other, above.article or article, other_articles))
            self.open_tags[tag] += 1
            self.hidden += tag in HIDDEN_TAGS
            self.links += tag == "a"

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self.flush()
        if not self.open_tags[tag]:
            return  # a stray end tag
        for at in range(len(self.stack) - 1, -1, -1):
            if self.stack[at].tag == tag:
                self._pop(at)
                return
            if tag not in BLOCK_TAGS and self.stack[at].tag in BLOCK_TAGS:
                return  # an inline tag closes nothing outside its block

    def _pop(self, at: int) -> None:
        for gone in self.stack[at:]:
            self.open_tags[gone.tag] -= 1
            self.hidden -= gone.tag in HIDDEN_TAGS
            self.links -= gone.tag == "a"
        del self.stack[at:]

    def handle_data(self, data):
        if data.strip():
            self._leave_head()
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.strip())


def text_blocks(html: str | None) -> list[Block]:
    parser = BlockParser()
    parser.feed(_CUT_TAG.sub("", html or ""))
    parser.close()
    parser.flush()
    return parser.blocks


def block_features(blocks: list[Block]) -> list[list[float]]:
    """Own, previous and next word count and link density, then place and mark.

    The place is 1 in an article, -1 outside the article of a page that has one, and 0 on other pages.
    """
    outside = -float(any(b.in_article and not b.marked for b in blocks))
    sizes = [(0.0, 0.0)] + [(float(min(b.words, 100)), b.link_density) for b in blocks] + [(0.0, 0.0)]
    return [
        [*sizes[i + 1], *sizes[i], *sizes[i + 2], 1.0 if b.in_article else outside, float(b.marked)] for i, b in enumerate(blocks)
    ]


_LONG = "Rain fell on the harbour all morning and the boats stayed in while the crews mended nets and told old stories to pass the time."
# Labelled table, made up for training: pages as (markup, blocks in it that are main text).
LABELLED_PAGES = [
    [("<nav><a>Home</a><li><a>News</a><li><a>Sport</a></nav>", 0), (f"<article><h1>Rain</h1><p>{_LONG}</p><p>It stopped.</p><p>{_LONG}</p></article>", 4), ("<footer>All rights reserved</footer>", 0)],
    [("<div class='cookie notice'>We use cookies to make this site work and to count visits. Accept or refuse them here at any time you like.</div>", 0), (f"<main><h1>Nets</h1><p>{_LONG}</p><p>Yes.</p></main>", 3), ("<aside>Read more about boats</aside>", 0)],
    [("<div><a>Start</a> <a>Shop</a> <a>Help</a></div>", 0), (f"<div><p>{_LONG}</p><p>{_LONG}</p><p>{_LONG}</p></div>", 3), ("<div><a>Imprint</a> <a>Terms</a></div>", 0)],
    [("<div><a>One</a></div><div><a>Two</a></div><div><a>Three</a></div>", 0), (f"<div>{_LONG}</div><div>Then the sun came out at last.</div><div>{_LONG}</div>", 3), ("<div>Copyright</div>", 0), ("<div><a>Top</a></div>", 0)],
    [(f"<article><p>Short one.</p><p>And <a>linked words</a></p><p><a>A source</a></p><p>{_LONG}</p></article>", 4), (f"<section class='comments'><article><p>{_LONG}</p><p>Nice!</p></article></section>", 0)],
    [("<form><label>Your name</label><p>Sign up for letters from the harbour, sent once a week to readers who like boats and rain.</p></form>", 0), (f"<article><p>{_LONG}</p></article>", 1), ("<div class='ad'>Buy two nets and pay for one, only this week and only at the harbour shop next to the old crane.</div>", 0)],
    [("<nav><li><a>A</a></nav>", 0), (f"<article><h1>Old nets, new nets and what they cost</h1><p>Old nets.</p><p>{_LONG}</p><p>No.</p><p>So they say here.</p><p>{_LONG}</p><li>one</li><li><a>two</a></li></article>", 8), ("<footer>About us and the harbour</footer>", 0)],
    [("<div class='ad'>Nets for sale.</div>", 0), (f"<article><h1>Boats</h1><p>They came in at noon with the rain behind them.</p><p>{_LONG} {_LONG} {_LONG} {_LONG}</p><p>Then.</p><p>{_LONG} {_LONG} {_LONG} {_LONG}</p></article>", 5), ("<footer>Imprint</footer>", 0)],
    [("<div class='ad'>Cheap boats, all week, at the old harbour wall.</div>", 0), ("<article><h1>Rope</h1><p>It broke.</p></article>", 2), ("<footer>Rope and boats</footer>", 0)],
    [("<body class='no-sidebar'><div class='content-sidebar-wrap'><nav><a>Home</a></nav>", 0), (f"<main><h1>Sails</h1><p>{_LONG}</p><p>Torn.</p></main>", 3), ("<div class='sidebar'>More about sails and ropes</div></div>", 0)],
    [("<html><head><title>Masts</title><body><div class='with-sidebar'><nav><a>Home</a></nav>", 0), (f"<div><p>{_LONG}</p><p>{_LONG}</p></div>", 2), ("<div class='sidebar'><a>Sails</a></div></div>", 0)],
    [(f"<article><h1>Oars</h1><p>{_LONG}</p><p>Lost.</p></article>", 3), (f"<ol><li>{_LONG}</li><li>So it was.</li><li>{_LONG} {_LONG}</li></ol>", 0)],
    [("<article><p>Gone.</p></article>", 1), ("<footer>Harbour news, printed weekly since the first boat came in, by the people of the harbour for the people of the harbour.</footer>", 0)],
]


def labelled_blocks() -> list[tuple[list[float], float]]:
    rows = []
    for page in LABELLED_PAGES:
        labels = [float(main > 0) for part, main in page for _ in text_blocks(part)]
        rows += zip(block_features(text_blocks("".join(part for part, _ in page))), labels, strict=True)
    return rows


@dataclass
class Tree:
    """A fitted decision tree in plain values, to be used inside tasks."""

    value: float
    feature: int = -1
    threshold: float = 0.0
    sides: list[Tree] = field(default_factory=list)

    def predict(self, features: list[float]) -> float:
        node = self
        while node.sides:
            node = node.sides[features[node.feature] > node.threshold]
        return node.value


def train_tree(spark: SparkSession, rows: list[tuple[list[float], float]]) -> Tree:
    table = spark.createDataFrame(rows, "features array<double>, label double").coalesce(1)
    model = DecisionTreeClassifier(maxDepth=6, seed=1).fit(table.select(array_to_vector("features").alias("features"), "label"))

    def copied(node) -> Tree:
        if node.subtreeDepth() == 0:
            return Tree(node.prediction())
        split = node.split()
        return Tree(node.prediction(), split.featureIndex(), split.threshold(), [copied(node.leftChild()), copied(node.rightChild())])

    return copied(model._call_java("rootNode"))


def main_text(html: str | None, tree: Tree) -> str:
    blocks = text_blocks(html)
    return "\n".join(b.text for b, f in zip(blocks, block_features(blocks)) if tree.predict(f) > 0.5)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the main text of ``html`` in a column ``text``.

    Blocks keep their order, one a line, with single spaces inside.  Null and
    empty pages, and pages without main text, give an empty text.  Nothing is
    cut short, however long the page.
    """
    tree = train_tree(pages.sparkSession, labelled_blocks())

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(lambda page: main_text(page, tree), na_action=None)

    return pages.withColumn("text", extract(F.coalesce("html", F.lit(""))))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
