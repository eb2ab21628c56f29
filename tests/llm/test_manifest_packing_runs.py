"""Manifests, packing and periodic runs against plain versions, on small rows made up
here: nulls, empty and long texts, equal rows and clashing columns."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetdeck.llm import manifest, packing, periodic_runs
from fleetdeck.llm.token_files import WordEncoder, read_tokenizer

ROWS = "doc_id long, source string, text string, node string, ids string"


def table(spark, rows):
    return spark.createDataFrame([(i, source, text, "kept", "kept") for i, source, text in rows], ROWS)


# ------------------------------------------------------------------- manifests

def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(i, source, text):
    return digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in (i, source, text)))


def climb(nodes, proofs):
    """The top of a tree over (digest, leaves below) pairs; adds siblings to the leaves' proofs."""
    while len(nodes) > 1:
        runs = [nodes[k : k + 16] for k in range(0, len(nodes), 16)]
        for run in runs:
            for k, (_, below) in enumerate(run):
                for x in below:
                    proofs[x].append(([d for d, _ in run[:k]], [d for d, _ in run[k + 1 :]]))
        nodes = [(digest(*(d for d, _ in run)), [x for _, below in run for x in below]) for run in runs]
    return nodes[0]


def expected(rows, changed):
    proofs, tops = {k: [] for k in range(len(rows))}, []
    for source in sorted({s for _, s, _ in rows}, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted((k for k, row in enumerate(rows) if row[1] == source), key=lambda k: (rows[k][0] is not None, rows[k][0] or 0, leaf(*rows[k])))
        tops.append(climb([(leaf(*rows[k]), [k]) for k in own], proofs))
    subroot = {k: top for top, below in tops for k in below}
    root, _ = climb(tops, proofs)
    for k, (i, source, text) in enumerate(rows):
        folded = leaf(i, source, changed(i, text))
        for before, after in proofs[k]:
            folded = digest(*before, folded, *after)
        siblings = digest(*(d for before, after in proofs[k] for d in before + after))
        yield i, leaf(i, source, text), subroot[k], root, siblings, folded, folded == root


@pytest.mark.parametrize("rows", [
    [(k, "hot" if k % 3 else f"s{k % 40}", f"Text {k}") for k in range(700)]
    + [(900, None, None), (901, None, ""), (902, "é", "x" * 50_000), (903, "zz", "Alone"), (None, "hot", "no id"), (5, "hot", "same id")],
    [(1, "one", "Only row")],
    [(k, "one", "A") for k in range(17)],
])
def test_every_row_is_proved_or_found_changed(spark, rows):
    def found(i, text):
        return text and text.lower() if (i or 0) % 5 == 0 else text

    docs = table(spark, rows).withColumn("found_text", F.when(F.coalesce("doc_id", F.lit(0)) % 5 == 0, F.lower("text")).otherwise(F.col("text")))
    key = [F.col("doc_id"), F.col("source")]
    leaves = docs.select("*", manifest.row_hash(*key, F.col("text")).alias("leaf"), manifest.row_hash(*key, F.col("found_text")).alias("found"))
    out = manifest.verify(leaves)
    assert sorted(map(str, map(tuple, out.collect()))) == sorted(map(str, expected(rows, found)))


def test_a_lost_row_is_not_verified_and_no_rows_give_none(spark):
    leaves = spark.createDataFrame([(k, "a", leaf(k, "a", "t"), leaf(k, "a", "t") if k else None) for k in range(20)], "doc_id long, source string, leaf string, found string")
    assert [r.doc_id for r in manifest.verify(leaves).where("not verified").collect()] == [0]
    assert manifest.verify(leaves.limit(0)).count() == 0


# --------------------------------------------------------------------- packing

def test_pieces_hold_every_id_once_without_gaps(spark):
    rng = random.Random(4)
    texts = [(k, "s", " ".join(rng.choice(["alpha", "beta,", "Gamma", "δέλτα"]) for _ in range(rng.choice([0, 3, 40, 900])))) for k in range(150)]
    texts += [(200, "s", None), (201, "s", "word " * 9000), (None, "s", "no id"), (3, "s", "same id")]
    definition = read_tokenizer()
    encoder = WordEncoder(definition)
    whole = [(i, (*encoder.tokenizer.encode(t or "", add_special_tokens=False).ids, 2)) for i, _, t in texts]
    pieces = packing.pack(packing.token_ids(table(spark, texts), definition)).collect()
    sequences = {}
    for piece in pieces:
        ids = np.frombuffer(piece.ids, "<u4")
        assert len(ids) == piece.length > 0
        assert any(i == piece.doc_id and len(t) == piece.doc_tokens and t[piece.start : piece.start + piece.length] == tuple(ids.tolist()) for i, t in whole)
        sequences.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    assert sum(p.length for p in pieces) == sum(len(t) for _, t in whole)
    for held in sequences.values():
        ends = np.cumsum([length for _, length in sorted(held)])
        assert [offset for offset, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 4096
    assert len(sequences) <= sum(len(t) for _, t in whole) / 4096 * 1.02 + 1


def test_differencing_evens_out_and_awkward_lengths_are_cut():
    sizes = np.random.default_rng(2).integers(1, 900, 2000)
    load = np.bincount(packing.differencing(sizes, 40), sizes, 40)
    assert load.sum() == sizes.sum() and load.max() - load.min() < 5
    lengths = np.full(300, 2100)  # two of them do not fit into a window
    of, length, window = packing.windows(lengths)
    assert (np.bincount(of, length) == lengths).all() and np.bincount(window, length).max() <= 4096
    assert window.max() + 1 <= 300 * 2100 / 4096 * 1.02 + 1


def test_packing_no_documents_gives_no_pieces(spark):
    assert packing.pack(packing.token_ids(table(spark, [(1, "s", "x")]).limit(0), read_tokenizer())).count() == 0


# --------------------------------------------------------------- periodic runs

def plain_runs(words):
    smallest = {}
    for period in range(len(words) // 4, 0, -1):
        first = 0
        while first + period < len(words):
            end = first
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - first >= max(6, 4 * period) and end > first:
                smallest[first, end + period] = period
            first = end + 1
    return sorted((first, end - first, period) for (first, end), period in smallest.items())


def test_runs_match_a_plain_search(spark):
    rng = random.Random(9)
    texts = ["", None, " \n ", "a", "a " * 5, "a " * 6, "a " * 3000, "a b " * 4 + "a", "x " + "a b c " * 700 + "a a a a a a a a", "é　é " * 9]
    for _ in range(300):
        text = []
        while len(text) < rng.choice([10, 60, 200]):
            unit = [rng.choice("abc") for _ in range(rng.randint(1, 7))]
            text += unit * rng.choice([1, 1, 3, 4, 6]) + unit[: rng.randint(0, len(unit))]
        texts.append("\t".join(text))
    texts += texts[20:25]
    rows = periodic_runs.periodic_runs(table(spark, [(k, "s", t) for k, t in enumerate(texts)])).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = [w.decode() for w in (texts[row.doc_id] or "").encode().split()]
        want = plain_runs(words)
        assert [tuple(x) for x in row.runs] == want
        gone = {k for first, length, period in want for k in range(first + period, first + length)}
        assert row.collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_the_strongest_run_is_reported(spark):
    row = periodic_runs.run_report(table(spark, [(1, "s", "a b a b a b a b x c c c c c c y d d d d d d"), (2, "s", None)])).orderBy("doc_id").collect()
    assert (row[0].n_runs, row[0].start, row[0].length, row[0].period, row[0].exponent_milli) == (3, 9, 6, 1, 6000)
    assert (row[1].n_runs, row[1].start, row[1].exponent_milli) == (0, None, None)
    assert row[0].runs_sha256 == digest("0,8,2\n", "9,6,1\n", "16,6,1\n")
