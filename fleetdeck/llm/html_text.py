"""Extracting the main text of web pages.

A page is read as a sequence of text blocks.  A small recurrent network labels each
as main text or not from the tags it lies in and its words, with the rest of the
page as context.  It learns from pages of the corpus whose own markup names the
article, shown both as they are and laid out anew with other tags and class names
and with menus, notices, adverts, comments and the like put around and into them.
"""

from __future__ import annotations

from functools import lru_cache
from math import log1p, sqrt
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetdeck.llm.block_network import BlockLabeller
from fleetdeck.llm.corpus import map_texts, read_text_table, sampled
from fleetdeck.llm.html_blocks import Block, blocks

PATH_SLOTS, WORD_SLOTS, NUMBERS = 192, 32, 4
TRAINING_PAGES = 300
LAYOUTS = 5  # new layouts of each training page
TRAINING_BLOCKS = 60  # of a page, at most, while learning
EPOCHS = 6

# What pages call the places of their main text, and of everything else.
MAIN_PLACES = [
    "article", "main", "main/article", "div content/div post", "div main/div article body", "div entry content", "section story",
    "div page/div text", "div wrapper/main/div post content", "div container/div row/div article", "body/div", "td content",
    "article post/div entry body", "div id content", "section/article", "main main/section", "article article/section",
]
OTHER_PLACES = [
    "nav/ul/li", "div menu/ul/li", "header", "header site header", "footer", "div footer", "aside", "aside sidebar", "div sidebar/ul/li",
    "div cookie notice", "div cookie consent banner", "div notice", "div alert", "div ad", "div ads", "div advert", "div advertisement",
    "div banner", "div promo", "section sponsored", "form", "form/label", "div form/form", "div newsletter/form", "div subscribe",
    "div signup", "div login", "div search", "div comments", "section comments/div comment", "ol comment list/li comment", "div reply",
    "div respond/form", "div share", "div social", "ul share buttons/li", "div related", "section related posts/ul/li",
    "div recommended", "div breadcrumb", "nav breadcrumbs", "div pagination", "div widget", "div popup", "div modal", "div legal",
    "div copyright", "div tags", "div toolbar", "div navigation", "div nav", "div top bar", "div disclaimer", "div header",
]
_IN_MAIN = {"article", "main"}
_NOT_MAIN = {"nav", "aside", "footer", "form", "ad", "comments"}


def block_features(page: list[Block]) -> np.ndarray:
    """Per block the hashed words of its tag path, of its text, and its length, share
    of links, position and closing punctuation."""
    out = np.zeros((len(page), PATH_SLOTS + WORD_SLOTS + NUMBERS))
    for k, block in enumerate(page):
        out[k, [slot for level in block.path for slot in _path_slots(level)]] = 1
        words = block.text.lower().encode().split()
        slots = np.fromiter(map(crc32, words), np.int64) % WORD_SLOTS
        out[k, PATH_SLOTS:-NUMBERS] = np.bincount(slots, minlength=WORD_SLOTS) * (0.3 / sqrt(max(len(slots), 1)))
        out[k, -NUMBERS:] = (
            min(log1p(len(words)) / 4, 2), min(1, block.linked / len(block.text)), k / len(page), block.text[-1] in ".!?:\"”»"
        )
    return out


@lru_cache(maxsize=10_000)
def _path_slots(level: str) -> list[int]:
    return [crc32(word.encode()) % PATH_SLOTS for word in level.split()]


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), PATH_SLOTS + WORD_SLOTS + NUMBERS))
    mask = np.zeros(x.shape[:2])
    for k, page in enumerate(pages):
        x[: len(page), k], mask[: len(page), k] = page, 1
    return x, mask


def named_main(block: Block) -> bool:
    """Whether a page's own markup places a block in its article."""
    words = {word for level in block.path for word in level.split()}
    return bool(words & _IN_MAIN) and not words & _NOT_MAIN


def _any(values: list[str], rng: np.random.Generator) -> str:
    return values[rng.integers(len(values))]


def new_layout(main: list[Block], others: list[str], rng: np.random.Generator) -> tuple[list[Block], list[bool]]:
    """The main blocks under other tags, among blocks that are not main text."""

    def aside(inside: list[str]) -> list[tuple[Block, bool]]:
        path = [*inside, *_any(OTHER_PLACES, rng).split("/")]
        found = []
        for _ in range(rng.integers(1, 6)):
            text = _any(others, rng)
            text = text if rng.random() < 0.4 else " ".join(text.split()[: rng.integers(1, 9)])
            linked = len(text) if rng.random() < (0.8 if "li" in path[-1].split() else 0.2) else 0
            found.append((Block([*path, _any(["p", "div", "section", "h3"], rng)] if rng.random() < 0.5 else path, text, linked), False))
        return found

    outer = ["html", "body", *(["div wrapper"] if rng.random() < 0.3 else [])]
    place = [*outer, *_any(MAIN_PLACES, rng).split("/")]
    rows = [row for _ in range(rng.integers(1, 4)) for row in aside(outer)]
    for block in main:
        leaf = block.path[-1:] if block.path else ["p"]
        if leaf[0].split()[0] not in {"p", "h1", "h2", "h3", "li", "blockquote", "pre", "td"}:
            leaf = ["p"]
        rows.append((Block([*place, *leaf], block.text, block.linked), True))
        if rng.random() < 0.08:
            rows += aside(place)
    rows += [row for _ in range(rng.integers(0, 2)) for row in aside(place)]
    rows += [row for _ in range(rng.integers(1, 4)) for row in aside(outer)]
    return [block for block, _ in rows], [label for _, label in rows]


def train(pages: list[str], seed: int = 11) -> BlockLabeller:
    """A labeller learned from raw pages; those that name no article only lend text."""
    rng = np.random.default_rng(seed)
    read = []
    for found in filter(None, map(blocks, pages)):
        start = rng.integers(max(1, len(found) - TRAINING_BLOCKS + 1))  # any stretch of a long page
        read.append(found[start : start + TRAINING_BLOCKS])
    others = [block.text for page in read for block in page][:20_000] or ["text"]
    examples = []
    for page in read:
        labels = [named_main(block) for block in page]
        main = [block for block, label in zip(page, labels, strict=True) if label]
        if main:
            examples.append((page, labels))
        else:
            main = [block for block in page if len(block.text) > 80 and not block.linked] or page[:1]
        examples += [new_layout(main, others, rng) for _ in range(LAYOUTS)]
    network = BlockLabeller(PATH_SLOTS + WORD_SLOTS + NUMBERS)
    examples.sort(key=lambda example: len(example[0]))
    batches = []
    for k in range(0, len(examples), 32):
        part = examples[k : k + 32]
        x, mask = _padded([block_features(page) for page, _ in part])
        labels = np.zeros(mask.shape)
        for j, (_, known) in enumerate(part):
            labels[: len(known), j] = known
        batches.append((x, mask, labels))
    network.fit([batches[k] for k in rng.permutation(len(batches))], EPOCHS)
    return network


def main_texts(network: BlockLabeller, pages: list[str]) -> list[str]:
    """The main text of each page, its blocks joined by line feeds."""
    read = [blocks(page) for page in pages]
    out = [""] * len(pages)
    order = [k for k in sorted(range(len(read)), key=lambda k: len(read[k])) if read[k]]
    while order:
        size = max(1, min(256, 20_000 // len(read[order[-1]])))
        part, order = order[-size:], order[:-size]
        logits = network.logits(*_padded([block_features(read[k]) for k in part]))
        for j, k in enumerate(part):
            out[k] = "\n".join(block.text for block, logit in zip(read[k], logits[:, j], strict=False) if logit > 0)
    return out


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page, one row per input row; a null or
    empty page has an empty text.

    The network is trained on about ``TRAINING_PAGES`` pages, drawn by a hash over
    all; every page is then read whole.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    share = TRAINING_PAGES / max(pages.count(), 1)
    drawn = pages.where(sampled(F.col("page_id"), share) & F.col("html").isNotNull()).select("html").limit(2 * TRAINING_PAGES).collect()
    network = pages.sparkSession.sparkContext.broadcast(train([row.html for row in drawn]))

    def work(batch: pa.RecordBatch) -> dict[str, object]:
        texts: list[str] = []
        sources = batch.column(2)
        for k in range(0, len(sources), 1_000):
            texts += main_texts(network.value, [page or "" for page in sources[k : k + 1_000].to_pylist()])
        return {"page_id": batch.column(0), "url": batch.column(1), "text": texts, "n_chars": list(map(len, texts))}

    columns = [F.col("page_id"), F.col("url"), F.col("html")]
    return map_texts(pages, columns, "page_id long, url string, text string, n_chars long", work)


def page_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_text(read_text_table(spark, tables_dir, "pages"))
