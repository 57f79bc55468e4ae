"""Main text of web pages by a linear-chain conditional random field over their text blocks.

Each block of a page is main text or not. The field weighs what a block lies in (elements, words
of their class, id and role), what it looks like (length, links, punctuation) and which kind the
block before it is; Viterbi decoding gives the likeliest kinds for the whole page at once. It is
trained on labelled pages: html in which ``data-main`` marks the elements with main text.
``sample_pages`` makes such pages in the layouts that are common on the web.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from starledger.llm.html_blocks import MARK, Block, blocks

MAIN_LAYOUTS = [
    "<article>{}</article>",
    "<main><article class='post'>{}</article></main>",
    "<main>{}</main>",
    "<div class='content'>{}</div>",
    "<div id='main-content'><div class='entry-content'>{}</div></div>",
    "<div class='article-body' role='main'>{}</div>",
    "<section class='story text'>{}</section>",
    "<article><header><h1>{title}</h1></header>{}</article>",
]
# What stands around the main text, and may also stand inside its element.
OTHER_LAYOUTS = [
    "<nav><ul>{links}</ul></nav>",
    "<nav class='breadcrumb'>{links}</nav>",
    "<div class='menu'><ul>{links}</ul></div>",
    "<header class='site-header'><p>{short}</p>{links}</header>",
    "<header><a href='/'>{short}</a></header>",
    "<footer><p>&copy; {short}</p></footer>",
    "<footer>&copy; {short} &middot; {long}</footer>",
    "<aside><h3>{short}</h3><p>{long}</p></aside>",
    "<aside class='sidebar'><ul>{links}</ul><p>{long}</p></aside>",
    "<div class='sidebar widget'><p>{long}</p></div>",
    "<div class='ad'>{long}</div>",
    "<div class='ads advert advertisement sponsored'><p>{long}</p></div>",
    "<div class='promo banner'>{long}</div>",
    "<div class='cookie notice'><p>{long}</p><button>{short}</button></div>",
    "<div id='cookie-consent' role='dialog'>{long}</div>",
    "<div class='newsletter subscribe popup modal'><p>{long}</p></div>",
    "<form><label>{short}</label><select><option>{short}</option></select><button>{short}</button></form>",
    "<form class='search login'><p>{long}</p><textarea>{short}</textarea></form>",
    "<section class='comments'><h2>{short}</h2><div class='comment'><p>{long}</p></div></section>",
    "<div id='comments'><article class='comment'><p>{long}</p><p>{long}</p></article></div>",
    "<ol class='comment-list'><li class='comment reply'><p>{long}</p></li></ol>",
    "<div class='related recommended'><ul>{links}</ul></div>",
    "<div class='share social'>{links}</div>",
    "<div class='alert warning disclaimer' role='alert'>{long}</div>",
]


def sample_pages(count: int, seed: int = 1) -> list[str]:
    """Labelled pages of made-up words: each main layout amid a few of the others."""
    pick = random.Random(seed)

    def words(low: int, high: int) -> str:
        made = ["".join(pick.choices("aeioulnrst", k=pick.randint(2, 9))) for _ in range(pick.randint(low, high))]
        return " ".join(made).capitalize() + pick.choice((".", ".", "", ","))

    def other() -> str:
        links = "".join(f"<li><a href='/{i}'>{words(1, 2)}</a></li>" for i in range(pick.randint(2, 6)))
        return pick.choice(OTHER_LAYOUTS).format(links=links, short=words(1, 4), long=words(3, 40))

    def paragraph() -> str:
        frame = pick.choice(("<p>{}</p>",) * 6 + ("<h2>{}</h2>", "<li>{}</li>", "<p><b>{}<br>", "<blockquote>{}</blockquote>", "<td>{}</td>"))
        return frame.format(words(1, 60)).replace(">", " data-main=yes>", 1)

    pages = []
    for _ in range(count):
        body = [paragraph() for _ in range(pick.randint(1, 8))]
        if pick.random() < 0.4:
            body.insert(pick.randint(0, len(body)), other())
        title = f"<span data-main=yes>{words(2, 6)}</span>"
        main = pick.choice(MAIN_LAYOUTS).format(f"<h1 data-main=yes>{words(2, 8)}</h1>" + "".join(body), title=title)
        before, after = ("".join(other() for _ in range(pick.randint(0, 4))) for _ in range(2))
        pages.append(f"<html><head><title>{words(2, 8)}</title></head><body>{before}{main}{after}</body></html>")
    return pages


def features(block: Block) -> list[str]:
    """Names of what holds for a block."""
    size, text = len(block.text), block.text
    names = [f"in {name}" for name in block.around if name not in ("html", "body", MARK)]
    names += [f"near {name}" for name in block.nearest if name != MARK]
    names += ["always", f"tag {block.tag}", f"length {min(4, size.bit_length() // 2)}"]
    names.append(f"links {min(3, 4 * block.in_links // max(1, size))}")
    if text[-1] in ".!?":
        names.append("sentence")
    if "\N{COPYRIGHT SIGN}" in text:
        names.append("copyright")
    return names


@dataclass
class BlockField:
    """Weights of features for main text, and of the four changes of kind between blocks."""

    weights: dict[str, float]
    changes: np.ndarray

    def decode(self, page: list[Block]) -> list[bool]:
        """The likeliest kinds of all blocks of a page."""
        if not page:
            return []
        get = self.weights.get
        (a, b), (c, d) = self.changes.tolist()
        no, yes = 0.0, sum(get(name, 0.0) for name in features(page[0]))
        came = []
        for block in page[1:]:
            own = sum(get(name, 0.0) for name in features(block))
            came.append((no + a < yes + c, no + b < yes + d))
            no, yes = max(no + a, yes + c), max(no + b, yes + d) + own
        kinds = [yes > no]
        for steps in reversed(came):
            kinds.append(steps[kinds[-1]])
        return kinds[::-1]

    def main_text(self, page: str | None) -> str:
        """Blocks of main text, joined by one space; empty without any."""
        found = blocks(page)
        return " ".join(block.text for block, main in zip(found, self.decode(found)) if main)


def train(pages: list[str], rounds: int = 150, decay: float = 0.02) -> BlockField:
    """Fit a field to labelled pages by gradient ascent on the likelihood of their labels."""
    labelled = [found for page in pages if (found := blocks(page))]
    names = sorted({name for page in labelled for block in page for name in features(block)})
    number = {name: i for i, name in enumerate(names)}
    longest = max(map(len, labelled))
    x = np.zeros((len(labelled), longest, len(names)))
    y = np.zeros((len(labelled), longest), int)
    there = np.zeros((len(labelled), longest), bool)
    for i, page in enumerate(labelled):
        for j, block in enumerate(page):
            x[i, j, [number[name] for name in features(block)]] = 1
            # Main text says so itself; what else stands inside its element does not.
            y[i, j], there[i, j] = MARK in block.around, True
    w, changes = np.zeros(len(names)), np.zeros((2, 2))
    speed = np.full(len(names) + 4, 1e-3)
    flat = x.reshape(-1, len(names))
    pairs = there[:, 1:]
    seen = np.array([[np.sum(pairs & (y[:, :-1] == a) & (y[:, 1:] == b)) for b in (0, 1)] for a in (0, 1)])
    for _ in range(rounds):
        own = np.stack([np.zeros(there.shape), (flat @ w).reshape(there.shape)], axis=2)
        ahead, behind = np.zeros_like(own), np.zeros_like(own)
        ahead[:, 0] = own[:, 0]
        for j in range(1, longest):
            step = np.logaddexp.reduce(ahead[:, j - 1, :, None] + changes, axis=1) + own[:, j]
            ahead[:, j] = np.where(there[:, j, None], step, ahead[:, j - 1])
        for j in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce(changes + (own[:, j + 1] + behind[:, j + 1])[:, None, :], axis=2)
            behind[:, j] = np.where(there[:, j + 1, None], step, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        main = np.exp(ahead[..., 1] + behind[..., 1] - total[:, None]) * there
        both = (
            ahead[:, :-1, :, None] + changes + (own + behind)[:, 1:, None, :] - total[:, None, None, None]
        )
        expected = (np.exp(np.minimum(both, 0)) * pairs[..., None, None]).sum((0, 1))
        slope = np.concatenate([(y * there - main).ravel() @ flat, (seen - expected).ravel()])
        slope -= decay * np.concatenate([w, changes.ravel()])
        speed += slope**2
        step = 0.5 * slope / np.sqrt(speed)
        w, changes = w + step[:-4], changes + step[-4:].reshape(2, 2)
    return BlockField(dict(zip(names, w.tolist())), changes)


def main_text_column(html: Column, field: BlockField) -> Column:
    """Column of main texts for whole pages; a null or empty page has an empty one."""
    shared = SparkSession.active().sparkContext.broadcast(field)

    @F.pandas_udf("string")
    def text(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for some in pages:
            yield pd.Series([shared.value.main_text(page) for page in some], dtype=object)

    return text(html)
