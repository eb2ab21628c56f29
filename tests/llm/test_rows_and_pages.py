"""No text is lost: rows that share a doc_id, pages with stray quotes, and the whole
pipeline.  All rows and pages are made up for the tests."""

import random
import time

import pytest

import corpus_pipeline
from fleetdeck.llm import span_dedup
from fleetdeck.llm.html_blocks import blocks
from fleetdeck.sources import lake

DOCS = "doc_id long, text string, lang string, source string, n_chars long, number string"


def prose(rng, words):
    return " ".join("".join(rng.choice("aeioustrnl") for _ in range(rng.randint(2, 9))) for _ in range(words))


def sentences(rng, n):
    return " ".join(prose(rng, 12).capitalize() + "." for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, text, "en", "s", len(text or ""), "kept") for i, text in rows], DOCS)


def test_texts_that_share_an_id_keep_what_is_theirs(spark):
    rng = random.Random(1)
    shared, own = sentences(rng, 5), sentences(rng, 5)
    rows = [(1, shared), (2, shared), (2, own), (None, f"{shared} {own}"), (None, None), (3, own.upper()), (3, own.upper())]
    out = span_dedup.drop_repeated_passages(table(spark, rows)).select("document.*")
    kept = sorted((r.doc_id or 0, r.text or "") for r in out.collect())
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "number"]
    # Rows without doc_id come first, so theirs are the first copies of both passages.
    assert kept == sorted([(1, ""), (2, ""), (2, ""), (0, f"{shared} {own}"), (0, ""), (3, ""), (3, "")])


def test_passages_match_a_plain_search(spark):
    rng = random.Random(5)
    passages = [sentences(rng, rng.randint(1, 6)) for _ in range(6)]
    rows = [(k, " ".join([sentences(rng, 1), rng.choice(passages), sentences(rng, 2), rng.choice(passages)])) for k in range(40)]
    first, want = {}, {}
    for doc_id, text in rows:  # ids ascend, so the first copy is the first seen
        parts = span_dedup.sentences(text)
        gone = set()
        for a, b, _ in sorted(span_dedup.runs(parts)):
            words = " ".join(parts[a : b + 1]).lower().split()
            if first.setdefault(tuple(words), (doc_id, a)) != (doc_id, a):
                gone |= set(range(a, b + 1))
        want[doc_id] = "".join(part for k, part in enumerate(parts) if k not in gone)
    out = span_dedup.drop_repeated_passages(table(spark, rows)).select("document.doc_id", "document.text").collect()
    assert {r.doc_id: r.text for r in out} == want


def test_passages_in_scripts_without_spaces_are_found(spark):
    rng = random.Random(2)
    passage = "".join("".join(chr(rng.randint(0x4E00, 0x9000)) for _ in range(14)) + "。" for _ in range(5))
    out = span_dedup.drop_repeated_passages(table(spark, [(1, passage), (2, "一二三。" + passage), (3, "四五六。")])).select("document.*")
    assert {r.doc_id: r.text for r in out.collect()} == {1: passage, 2: "一二三。", 3: "四五六。"}


@pytest.mark.parametrize("page, texts", [
    ("<p title=don't>Hello world</p><p>Two's</p>", ["Hello world", "Two's"]),
    ('<p class="a"">Hello world</p>', ["Hello world"]),
    ("<p class='a>b' x = \"c'd\">One</p>a < b", ["One", "a < b"]),
    ("</ odd>One<p =x>Two", ["One", "Two"]),
    ("<a href=http://x/?a='b'>One</a>", ["One"]),
])
def test_stray_quotes_hide_no_text(page, texts):
    assert [b.text for b in blocks(page)] == texts


def test_names_come_from_attributes_only():
    page = "<div title='class=ad' CLASS=mainText id=\"top bar\"><p data-class=no>One</div>"
    assert blocks(page)[0].path == ["div main text top bar", "p"]


@pytest.mark.parametrize("part", ['<p a=" ', "<p a=' x", "<p title=don't>w", '<p "', "<! ", "<!-- ", "<a <b "])
def test_long_broken_pages_take_no_time(part):
    start = time.monotonic()
    blocks(part * (1_000_000 // len(part)))
    assert time.monotonic() - start < 5


def test_the_pipeline_judges_every_row_by_itself(spark, tmp_path):
    rng = random.Random(3)
    item = prose(rng, 40)
    clean = [(k, prose(rng, 120)) for k in range(60)]
    rows = [
        *clean, (5, "too short"), (None, "short too"), (100, clean[7][1]), (7, clean[7][1]), (None, clean[8][1]),
        (9, f"{prose(rng, 60)} {item} {prose(rng, 30)}"), (None, f"{prose(rng, 60)} {item}"), (101, None), (102, ""),
    ]
    folder = str(tmp_path)
    table(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = lake.staged(stage(spark, docs, folder), "stage")
        assert docs.columns == DOCS.replace("long", "").replace("string", "").replace(" ", "").split(",")
    # Documents whose only line an earlier one has are left empty; of these, too, one stays.
    assert sorted(r.text for r in docs.collect()) == sorted(["", *(text for _, text in clean)])
    assert corpus_pipeline.run(spark, folder).count() == len(clean) + 1


def test_the_pipeline_takes_empty_tables_and_leaves_only_its_result(spark, tmp_path):
    folder = str(tmp_path)
    table(spark, [(1, "x")]).limit(0).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


    before = set(lake._STAGED)
    assert corpus_pipeline.run(spark, folder).count() == 0
    assert len(set(lake._STAGED) - before) == 1
