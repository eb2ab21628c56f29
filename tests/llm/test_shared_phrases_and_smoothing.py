"""Benchmark passages and toxicity scores against plain versions of their methods."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from fleetdeck.llm import decontaminate, toxicity

COMMON = "which of the following is most nearly true"


def prose(rng, words):
    return " ".join("".join(rng.choice("aeioustrnl") for _ in range(rng.randint(2, 9))) for _ in range(words))


def covered(item, document, least=5):
    """Share of ``item`` under greedy tiles, by trying all places."""
    marks, total = (set(), set()), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(document)):
                n = 0
                while (i + n < len(item) and j + n < len(document) and item[i + n] == document[j + n]
                       and i + n not in marks[0] and j + n not in marks[1]):
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return total / max(1, len(item))
        marks[0].update(range(i, i + n))
        marks[1].update(range(j, j + n))
        total += n


def test_passages_equal_a_search_of_all_pairs(spark):
    rng = random.Random(31)
    items = [f"{COMMON} {prose(rng, rng.randint(4, 30))}" for _ in range(12)] + [COMMON, f"{COMMON} {COMMON} {COMMON} x", "too short", ""]
    texts = [prose(rng, 20), "", COMMON, f"{COMMON} {COMMON}"]
    for item in items[:12]:
        words = item.split()
        cut = rng.randint(5, len(words) - 4)
        texts += [f"{prose(rng, 5)} {' '.join(words[cut:])} {prose(rng, 3)} {' '.join(words[:cut])}", " ".join(words[: len(words) * 4 // 5])]
    docs = spark.createDataFrame([*enumerate(texts), (3, texts[5]), (None, texts[4])], "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items), (0, items[0]), (99, items[1])], "item_id long, text string")
    rows = [(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, bench).collect()]
    want = {
        (doc_id, item_id)
        for doc_id, text in [*enumerate(texts), (3, texts[5]), (None, texts[4])]
        for item_id, item in [*enumerate(items), (99, items[1])]
        if covered(item.split(), text.split()) >= 0.8
    }
    assert len(rows) == len(set(rows)) and set(rows) == want and len(want) > 20


def test_a_phrase_common_to_all_pairs_few_texts(spark):
    rng = random.Random(32)
    items = [f"{COMMON} {prose(rng, 32)}" for _ in range(150)]
    bench = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    docs = spark.createDataFrame([(k, f"{prose(rng, 20)} {item}") for k, item in enumerate(items)], "doc_id long, text string")
    seeds = decontaminate.benchmark_seeds(bench).cache()
    assert decontaminate.likely_pairs(decontaminate.candidates(docs, seeds), seeds, 0.8).count() == 150
    assert {(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, bench).collect()} == {(k, k) for k in range(150)}


def plain_kneser_ney(toxic, ordinary):
    """log P(toxic) - log P(ordinary) of a gram's last character, counted in dictionaries."""
    size, discount = toxicity.ORDER, toxicity.DISCOUNT
    levels = []
    for counts in (toxic, ordinary):
        own = {size: counts}
        for n in range(size - 1, 1, -1):
            own[n] = Counter(gram[1:] for gram in own[n + 1])
        levels.append(own)
    letters = Counter(gram[1:] for gram in {*levels[0][2], *levels[1][2]})

    def likelihood(own, gram):
        if len(gram) == 1:
            return letters[gram] / sum(letters.values())
        counts = own[len(gram)]
        near = [count for other, count in counts.items() if other[:-1] == gram[:-1]]
        if not near:
            return likelihood(own, gram[1:])
        return (max(counts[gram] - discount, 0) + discount * len(near) * likelihood(own, gram[1:])) / sum(near)

    return lambda gram: math.log(likelihood(levels[0], gram) / likelihood(levels[1], gram))


def test_ratios_equal_plain_kneser_ney(spark):
    rng = random.Random(33)
    texts = [(" ".join(rng.choices(["abba", "cab", "bacca", "acab"], [1, 2, 3, 1 + 4 * toxic], k=12)), toxic) for toxic in (0, 1) for _ in range(5)]
    counts = defaultdict(Counter)
    for text, toxic in texts:
        line = f" {text} "
        counts[toxic].update(line[k : k + toxicity.ORDER] for k in range(len(line) - toxicity.ORDER + 1))
    ratio = plain_kneser_ney(counts[1], counts[0])
    learned = toxicity.ratio_table(toxicity.log_ratios(toxicity.gram_counts(spark.createDataFrame(texts, "text string, toxic int"))))
    # Half of these grams are in neither class, but all of their characters are.
    probe = "".join(rng.choices("abc ", k=400)).replace("  ", " a").strip()
    line = f" {' '.join(probe.split())} "
    grams = [line[k : k + toxicity.ORDER] for k in range(len(line) - toxicity.ORDER + 1)]
    assert any(gram not in counts[0] and gram not in counts[1] for gram in grams)
    assert learned.of(toxicity.grams(probe)).tolist() == pytest.approx([ratio(gram) for gram in grams], abs=1e-5)
    assert np.std([ratio(gram) for gram in grams]) > 0.1


def test_learned_ratios_in_parts_give_the_same_evidence(spark, monkeypatch):
    rng = random.Random(34)
    texts = spark.createDataFrame([(k, prose(rng, 60), k % 2) for k in range(40)], "doc_id long, text string, toxic int")
    ratios = toxicity.log_ratios(toxicity.gram_counts(texts.where("doc_id < 20"))).cache()

    def evidence():
        return [r.evidence for r in toxicity.text_evidence(texts, ratios).orderBy("doc_id").collect()]

    whole = evidence()
    monkeypatch.setattr(toxicity, "TABLE_GRAMS", ratios.count() // 3 + 1)
    assert evidence() == pytest.approx(whole, abs=1e-6) and np.std(whole) > 0
