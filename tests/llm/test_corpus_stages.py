"""Stages that filter documents, on texts made up for the test."""

from __future__ import annotations

import random

from clickreef.llm import decontamination, fair_mix, gray_index, repeated_passages, toxic_spans
from tests.llm.test_operators import words


def test_passages_of_fifty_words_are_cut_and_other_columns_stay(spark):
    rng = random.Random(2)
    passage = words(rng, 55, "abcdefghijklmnop")
    whole = words(rng, 80)
    texts = [f"{words(rng, 40)} {passage} {words(rng, 30)}" for _ in range(3)] + [words(rng, 90), None, "", whole, whole]
    rows = [(i, text, len(text or ""), f"c{i}", f"v{i}", f"w{i}") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint, cut_id string, version string, rest string")
    got = {row.doc_id: row for row in repeated_passages.readable_rest(docs).collect()}
    assert set(got) == {0, 1, 2, 3, 4, 5}
    for i in range(3):
        assert passage[20:-20] not in got[i].text and got[i].n_chars == len(got[i].text) > 100
    assert all(tuple(got[i]) == rows[i] for i in (3, 4, 5)) and all(tuple(got[i])[3:] == rows[i][3:] for i in got)


def test_held_out_labels_change_no_toxicity_score(spark):
    rng = random.Random(6)
    docs = spark.createDataFrame([(i, words(rng, 30) + (" vile scum" if i % 4 == 0 else "")) for i in range(200)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id bigint, toxic int")
    held = toxic_spans.fold(labels["doc_id"], 5) == 0
    flipped = labels.withColumn("toxic", toxic_spans.F.when(held, 1 - labels["toxic"]).otherwise(labels["toxic"]))
    first, second = ({r.doc_id: r.score for r in toxic_spans.score_toxicity(docs, known, sample_docs=20).collect()} for known in (labels, flipped))
    assert first == second


def test_items_that_share_an_id_or_have_none_are_found(spark):
    rng = random.Random(9)
    items = [(1, words(rng, 40)), (1, words(rng, 40)), (None, words(rng, 40)), (2, words(rng, 3)), (3, None)]
    texts = [f"{words(rng, 20)} {text} {words(rng, 20)}" for _, text in items[:4]] + [words(rng, 90), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = decontamination.benchmark_matches(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {(r.doc_id, r.item_id, r.start_word, r.similarity) for r in got} == {(0, 1, 20, 1.0), (1, 1, 20, 1.0), (2, None, 20, 1.0), (3, 2, 20, 1.0)}


def test_mix_keeps_repeated_rows_rows_without_an_id_and_other_columns(spark):
    rng = random.Random(4)
    rows = [(i if i % 5 else None, "ab"[i % 2], words(rng, 20), f"p{i}", i) for i in range(60)]
    rows += [(1, "b", rows[1][2], "again", 60), (70, None, None, "null", 61), (71, "a", "", "empty", 62)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string, planned_id string, key int")
    mixed = fair_mix.mix_documents(docs)
    got = mixed.collect()
    assert mixed.columns == [*docs.columns, "copy", "finish"] and [r.finish for r in got] == sorted(r.finish for r in got)
    assert len({(r.key, r.copy) for r in got}) == len(got)
    assert {tuple(r)[:5] for r in got} <= set(rows) and not {61, 62} & {r.key for r in got}
    # 20 words each: both sources together take 150 % of all words
    assert abs(len(got) - 1.5 * 61) <= 1 and any(r.doc_id is None for r in got)


def test_near_duplicates_without_an_id_give_way(spark):
    rng = random.Random(5)
    text, other = words(rng, 50), words(rng, 50)
    rows = [(None, text, "a"), (7, text, "b"), (3, text, "c"), (None, other, "d"), (9, None, "e"), (8, "", "f")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, row_id string")
    assert {r.row_id for r in gray_index.one_of_each_class(docs).collect()} == {"c", "d", "f"}
    assert gray_index.one_of_each_class(docs).columns == docs.columns


def test_stages_accept_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, source string, text string, n_chars bigint")
    for stage in (gray_index.one_of_each_class, repeated_passages.readable_rest, fair_mix.mix_documents):
        assert stage(docs).collect() == []
