"""Main text of web pages by a conditional random field over their blocks.

A page is a sequence of leaf blocks: texts between the tags that begin or end a
block.  Each block is main text or not; the field weighs features of its ancestors
and its text, and how labels follow each other.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.texts import read

#: Pages of the table that are taken for training besides ``LABELLED``.
SAMPLE = 200
ROUNDS, RATE, DECAY = 30, 0.2, 1e-4

#: Tags within a block; every other tag begins or ends one.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: A tag ends an open one of its row.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HIDDEN = "script|style|noscript|template|textarea|title|svg|iframe|select"

MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^<>=]++|=\s*(?:\"[^\"]*\"|'[^']*')|=)*+)>", re.S | re.I)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*[\"']?([^\"'>]*)", re.I)

#: Made-up page layouts for training.  Blocks under an element named ``keep`` are
#: main text; the name is taken away before features are read.
LABELLED = [
    "<header><a href=/>Site name</a></header><nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav><main><article class=keep><h1>A day at the coast</h1><p>The tide was low, and we walked for an hour along the sand.</p><p>Later the wind rose. Boats came in.</p></article></main><aside class=sidebar><h3>Related</h3><ul><li><a href=/c>Ten other walks</a></ul></aside><footer>Copyright 2020. All rights reserved.</footer>",
    "<div class=cookie-notice><p>We use cookies to improve this site.</p><button>Accept</button></div><div id=menu><a href=/x>Start</a> <a href=/y>Contact</a></div><div class='content keep'><h1>How bread rises</h1><p>Yeast eats sugar, and gas fills the dough.</p><ul><li>Warm water helps.</li><li>Salt slows it.</li></ul><p>Short.</p></div><div class=comments><h3>Comments</h3><div class=comment><p>I tried this and it worked very well, thank you for the recipe!</p></div><div class=comment><p>Mine stayed flat.</p></div></div><div class=footer><p>Terms and privacy</p></div>",
    "<nav><a href=/1>One</a><a href=/2>Two</a></nav><div class=ad>Buy two lamps and pay for one, this week alone.</div><article><div class=keep><h1>Old lamps</h1><p>Lamps burned oil for a very long time, and glass came late.</p><blockquote>Light is cheap today.</blockquote></div><div class=ad>Lamps at half the price!</div><div class=keep><p>Gas lamps came next.</p><table><tr><td>1812</td><td>London</td></tr></table></div><form action=/s><label>Your mail</label><input name=m><p>Subscribe to our letter.</p></form></article><footer><p>Imprint</p></footer>",
    "<div class=header><h1>The Daily Page</h1></div><div class=banner><p>Please support us with a gift.</p></div><div id=main><div class='post keep'><h2>Rain again</h2><p>It rained on all days but one. Fields are wet.</p><p>Farmers wait.</p><h3>What comes next</h3><p>Dry air moves in from the east, so the week ends with sun.</p></div><div class=share><a href=/f>Share</a><a href=/t>Post</a></div><section id=comments><p>Reader: the forecast was wrong for our village, as it was last week.</p></section></div><div class=sidebar><p>Popular now</p><p>The five best coats for rain and for long walks in the hills.</p></div>",
    "<body><header><nav><ul><li><a href=/k>Kitchen</a></li></ul></nav></header><article class=keep><header><h1>Soup</h1></header><p>Cut the leeks. Boil them for ten minutes with <a href=/p>potatoes</a> and salt.<p>Serve hot.</article><aside><p>A note from our sponsor: pans that last for life.</p></aside><footer>&copy; soup.example</footer>",
    "<div class=nav><a href=/>Up</a></div><div class=alert>This page has moved.</div><section class=keep><p>One line of text stands here without a heading.</p></section><div class=newsletter><form><p>Get news by mail every day.</p></form></div><div class=advert><p>Cheap flights to all islands, book today and save.</p></div><div class=copyright>2021</div>",
]


@dataclass
class Block:
    text: str
    features: list[str]
    kept: bool


@dataclass
class Reader:
    """Walks through a page's tags and collects its blocks."""

    blocks: list[Block] = field(default_factory=list)
    stack: list[tuple[str, list[str]]] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def read(self, page: str) -> list[Block]:
        at = 0
        for tag in MARKUP.finditer(page):
            self.add(page[at:tag.start()])
            at = tag.end()
            if tag[3]:
                self.enter(tag[3].lower(), tag[4] or "") if not tag[2] else self.leave(tag[3].lower())
        self.add(page[at:])
        self.end_block()
        return self.blocks

    def add(self, text: str) -> None:
        if text:
            self.parts.append(text)
            if any(name == "a" for name, _ in self.stack):
                self.linked += len(text.strip())

    def enter(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self.end_block()
            # Inline tags left open end with their block; a new row ends the old one.
            while self.stack and (self.stack[-1][0] in INLINE or self.stack[-1][0] in ENDS.get(tag, ())):
                self.stack.pop()
        if tag not in EMPTY:
            names = " ".join(NAMES.findall(attributes)).lower() if attributes else ""
            self.stack.append((tag, re.findall(r"[a-z]+", names)))

    def leave(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                break

    def end_block(self) -> None:
        text = " ".join(html.unescape("".join(self.parts)).split())
        if text:
            tags = {name for name, _ in self.stack if name not in INLINE}
            names = {name for _, names in self.stack for name in names}
            words = text.count(" ") + 1
            features = ["any", f"words {min(words.bit_length(), 6)}", f"links {min(4, 4 * self.linked // max(1, len(text)))}", f"stop {text[-1] in '.!?'}"]
            features += [f"in {name}" for name in sorted(tags)] + [f"named {name}" for name in sorted(names - {"keep"})]
            self.blocks.append(Block(text, features, "keep" in names))
        self.parts, self.linked = [], 0


class BlockField:
    """Linear-chain conditional random field with two labels."""

    def __init__(self):
        self.weights: dict[str, np.ndarray] = {}
        self.follow = np.zeros((2, 2))

    def scores(self, blocks: list[Block]) -> np.ndarray:
        none = np.zeros(2)
        return np.array([sum((self.weights.get(f, none) for f in block.features), none) for block in blocks])

    def learn(self, blocks: list[Block], labels: list[int], rate: float) -> None:
        """One step along the gradient of the labels' log-likelihood."""
        scores, n = self.scores(blocks), len(blocks)
        ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
        ahead[0] = scores[0]
        for i in range(1, n):
            ahead[i] = scores[i] + np.logaddexp(*(ahead[i - 1][:, None] + self.follow))
        for i in range(n - 2, -1, -1):
            behind[i] = np.logaddexp(*(self.follow + scores[i + 1] + behind[i + 1]).T)
        total = np.logaddexp(*ahead[-1])
        step = -np.exp(ahead + behind - total)
        step[np.arange(n), labels] += 1
        for i in range(1, n):
            self.follow -= rate * np.exp(ahead[i - 1][:, None] + self.follow + scores[i] + behind[i] - total)
            self.follow[labels[i - 1], labels[i]] += rate
        for block, change in zip(blocks, step):
            for name in block.features:
                self.weights[name] = self.weights.get(name, np.zeros(2)) * (1 - DECAY) + rate * change

    def decode(self, blocks: list[Block]) -> list[int]:
        """The most probable labels (Viterbi)."""
        if not blocks:
            return []
        scores, back = self.scores(blocks), []
        best = scores[0]
        for score in scores[1:]:
            paths = best[:, None] + self.follow
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + score
        labels = [int(best.argmax())]
        for step in reversed(back):
            labels.append(int(step[labels[-1]]))
        return labels[::-1]


def main_by_structure(block: Block) -> bool:
    """Label of a block in a page that marks its article by tags."""
    inside = set(block.features)
    return "in article" in inside and not inside & {"in nav", "in footer", "in aside", "in form", "named ad", "named comment", "named comments"}


def train(pages: DataFrame, sample: int = SAMPLE) -> BlockField:
    """Fit the field on ``LABELLED`` and on at most ``sample`` pages of the table that
    have an ``article`` element, chosen by a hash of their text."""
    marked = pages.where(F.col("html").contains("<article")).select("html").orderBy(F.xxhash64("html"), "html").limit(sample)
    examples = []
    for page in LABELLED:
        blocks = Reader().read(page)
        examples += [(blocks, [int(b.kept) for b in blocks])] * max(1, sample // (4 * len(LABELLED)))
    for row in marked.collect():
        blocks = Reader().read(row["html"])
        if blocks:
            examples.append((blocks, [int(main_by_structure(b)) for b in blocks]))
    model, order = BlockField(), np.random.default_rng(1)
    for turn in range(ROUNDS):
        for i in order.permutation(len(examples)):
            model.learn(*examples[i], RATE / (1 + turn))
    return model


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` with the main text of each page.

    White space within a block is one space, blocks are joined by a line feed in page
    order, and character references are decoded.  A page that is null, empty or
    without main text has an empty text.
    """
    model = train(pages)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for page in batch["html"]:
                blocks = Reader().read(page)
                found.append("\n".join(b.text for b, label in zip(blocks, model.decode(blocks)) if label))
            yield pd.DataFrame({"page_id": batch["page_id"].astype("Int64"), "url": batch["url"], "text": found, "n_chars": [len(t) for t in found]})

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    return rows.mapInPandas(extract, "page_id long, url string, text string, n_chars long")


def page_text_job(spark: SparkSession, base: str) -> DataFrame:
    return extract_text(read(spark, base, "pages"))
