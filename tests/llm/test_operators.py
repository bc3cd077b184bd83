"""The training-data operators against brute-force versions, on small tables made up for each test."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from clickreef.llm import chat_snapshots, decontamination, fair_mix, gray_index, language_codes, lattice_lm, neighbour_graph, quality_votes, repeated_passages, toxic_spans

DOCS = "doc_id bigint, text string, lang string, source string, copy int, size string, component string"
PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def words(rng: random.Random, n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts with near and exact copies, a shared passage, and odd rows; some column names clash on purpose."""
    rng = random.Random(5)
    passage = words(rng, 100)
    texts = [words(rng, rng.randint(1, 200)) for _ in range(40)]
    texts += [texts[3], texts[3] + " end", words(rng, 30) + " " + passage + " " + words(rng, 30), passage + " " + words(rng, 9)]
    texts += [None, "", "  \n ", "É", "ha " * 400, "Word"]
    rows = [(i, t, None if i % 7 == 0 else "xy"[i % 2], None if i % 11 == 0 else f"s{i % 3}", 1, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(40)] + [(40, None, None)], "doc_id bigint, quality int, toxic int")


def texts_of(docs) -> dict[int, bytes]:
    return {row.doc_id: (row.text or "").encode() for row in docs.collect()}


@pytest.mark.parametrize("together", [2048, 2])
def test_repeated_runs_are_removed_as_by_brute_force(spark, docs, together):
    # made-up near copies: each has a few letters changed, so that runs of any length are shared by some of them
    rng = random.Random(8)
    base, copies = words(rng, 400), []
    for i in range(60):
        copy = list(base)
        for at in rng.choices(range(len(copy)), k=i % 6):
            copy[at] = rng.choice("xyz")
        copies.append((100 + i, "".join(copy)))
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(copies, "doc_id bigint, text string"))
    texts = texts_of(docs)
    seen = Counter(t[i : i + 400] for t in texts.values() for i in range(len(t) - 399))
    rows = {row.doc_id: row for row in repeated_passages.removal_report(docs, together).collect()}
    assert rows.keys() == texts.keys()
    for doc, text in texts.items():
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - 399):
            if seen[text[i : i + 400]] > 1:
                gone[i : i + 400] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        row = rows[doc]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), int(gone.sum()), spans)
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert sum(row.n_removed for row in rows.values()) > 1000


def test_simhash_groups_match_all_pairs(docs):
    prints = {}
    for doc, text in texts_of(docs).items():
        w = text.lower().split()
        runs = [b" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or ([b" ".join(w)] if w else [])
        hashes = [xxhash.xxh64_intdigest(run, seed=42) for run in runs]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {doc: doc for doc in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    rows = gray_index.simhash_classes(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {d: (f"{prints[d]:016x}", group[d]) for d in prints}
    assert gray_index.one_of_each_class(docs).count() == len(set(group.values()))


def test_index_finds_every_close_pair():
    rng = np.random.default_rng(1)
    codes = rng.integers(0, 1 << 63, 40, np.uint64)[rng.integers(0, 40, 600)] ^ (np.uint64(1) << rng.integers(0, 64, 600).astype(np.uint64))
    group = np.sort(rng.integers(0, 3, 600))
    order = np.lexsort((gray_index.gray_rank(codes), group))
    codes = codes[order]
    found = {(int(a), int(b)) for x, y in gray_index.close_pairs(codes, group, 2) for a, b in zip(x, y)}
    close = (np.bitwise_count(codes[:, None] ^ codes) <= 2) & (group[:, None] == group)
    assert found == {(a, b) for a, b in zip(*map(np.ndarray.tolist, np.nonzero(close))) if a < b}


def test_mix_gives_each_source_its_target(docs):
    rows = fair_mix.mixed_sizes(docs).collect()
    sizes = {doc: len(text.split()) for doc, text in texts_of(docs).items()}
    assert {r.doc_id: r.size for r in rows} == sizes
    assert all(r.taken in (0, r.size, 2 * r.size) for r in rows)
    source = {r.doc_id: r.source for r in docs.collect()}
    for name in set(source.values()):
        own = [r for r in rows if source[r.doc_id] == name]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own) / 2
    assert sum({source[r.doc_id]: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(sizes.values()))
    mixed = fair_mix.mix_documents(docs)
    assert mixed.count() == sum(r.taken // r.size for r in rows if r.size)


def test_targets_stop_at_twice_the_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 0)], "source string, size bigint")
    targets = {r.source: r.target for r in fair_mix.source_targets(sizes).collect()}
    assert targets == pytest.approx({"a": 20, "b": 295 / 3, "c": 590 / 3, None: 0})


def test_only_maximal_conversations_are_rendered(spark):
    # Made-up chat turns: conversation 1 begins 2, 3 repeats 2, 4 differs in its first turn.
    rows = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "<|im_end|>"), (2, 1, "assistant", "<|im_end|>"), (3, 0, "user", "hi"), (3, 1, "assistant", "<|im_end|>"), (4, None, None, None)]
    kept = chat_snapshots.maximal_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()
    assert sorted(map(tuple, kept)) == [
        (2, 2, 2, "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\n<| im_end|><|im_end|>\n"),
        (4, 1, 1, "<|im_start|>unknown\n<|im_end|>\n"),
    ]


def test_benchmark_items_are_found(spark):
    rng = random.Random(2)
    item, other = words(rng, 40), words(rng, 3)
    changed = item.split()
    changed[1] = "changed"
    rows = [(1, words(rng, 50) + " " + item.upper() + " " + words(rng, 9)), (2, " ".join(changed)), (3, words(rng, 99)), (4, None), (5, " ".join(item.split()[:20])), (6, "x " + other)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, item), (8, other), (9, None)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): (r.start_word, round(r.similarity, 3)) for r in decontamination.benchmark_matches(docs, benchmark).collect()}
    assert found == {(1, 7): (50, 1.0), (2, 7): (0, round(34 / 38, 3)), (6, 8): (1, 1.0)}
    assert {r.doc_id for r in decontamination.without_benchmark(docs, benchmark).collect()} == {3, 4, 5}
    assert decontamination.benchmark_matches(docs, benchmark.limit(0)).count() == 0


def test_benchmark_items_match_as_by_brute_force(spark):
    # made-up items, put into made-up documents with up to six words changed, added or left out
    rng = random.Random(21)
    items = [words(rng, rng.randint(6, 60)).split() for _ in range(40)]
    items += [items[0][:20] + items[1][:20], items[2] * 2]
    texts = []
    for i in range(200):
        part = list(rng.choice(items))
        for _ in range(i % 7):
            at = rng.randrange(len(part))
            part[at : at + rng.randint(0, 1)] = rng.choice([[], ["new"], ["one", "more"]])
            part = part or ["none"]
        texts.append(words(rng, rng.randint(1, 60)).split() + part + words(rng, rng.randint(1, 60)).split())

    def shingles(run: list[str]) -> Counter:
        return Counter(tuple(run[i : i + 5]) for i in range(len(run) - 4))

    wanted = set()
    sets = [shingles(item) for item in items]
    for doc, text in enumerate(texts):
        own = shingles(text)
        for item, asked in enumerate(sets):
            size = len(items[item])
            windows = [shingles(text[i : i + size]) for i in range(len(text))] if own & asked else []
            if any((w & asked).total() >= 0.8 * (w | asked).total() for w in windows):
                wanted.add((doc, item))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(docs, benchmark).collect()}
    assert found == wanted and len(wanted) > 40


def test_maximal_conversations_match_all_prefixes(spark):
    # made-up chats over few different turns, so that many begin with one another or are equal
    rng = random.Random(13)
    chats = {i: [(rng.choice(["user", None]), rng.choice(["a", "b"])) for _ in range(rng.randint(1, 5))] for i in range(150)}
    rows = [(i, place, *turn) for i, chat in chats.items() for place, turn in enumerate(chat)]
    begun = {tuple(chat[:n]) for chat in chats.values() for n in range(1, len(chat))}
    alike = Counter(map(tuple, chats.values()))
    first = {tuple(chats[i]): i for i in sorted(chats, reverse=True)}
    wanted = {(i, len(chat), alike[chat]) for chat, i in first.items() if chat not in begun}
    kept = chat_snapshots.maximal_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    assert {(r.conv_id, r.n_turns, r.n_logged) for r in kept.collect()} == wanted


def test_embeddings_link_as_by_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((300, 16))
    vectors = np.concatenate([base, base[:40] + 0.1 * rng.standard_normal((40, 16)), base[0] + 0.15 * rng.standard_normal((90, 16))])
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [1.0]]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    # vectors of a rarer length: three in about one direction, one in another, and a pair of copies of yet another length
    rows += [(2000 + i, v) for i, v in enumerate([[1.0, 2.0], [2.0, 4.0], [1.0, 2.1], [2.0, -1.0], [3.0, 1.0, 1.0], [3.0, 1.0, 1.0]])]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    group = np.arange(len(unit))
    for _ in group:
        group = np.array([group[row].min() for row in linked])
    got = {r.vec_id: (r.n_links, r.component_id) for r in neighbour_graph.link_embeddings(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    want = {i: (int(linked[i].sum()) - 1, int(group[i])) for i in range(len(unit))} | {1000 + i: (0, 1000 + i) for i in range(len(odd))}
    want |= {2000: (2, 2000), 2001: (2, 2000), 2002: (2, 2000), 2003: (0, 2003), 2004: (1, 2004), 2005: (1, 2004)}
    assert got == want


def test_a_large_group_does_not_hide_missed_pairs(spark, monkeypatch):
    # with small chunks, few orders and no passes, the search misses many pairs, as it would among far more vectors
    monkeypatch.setattr(neighbour_graph, "CHUNK", 8)
    monkeypatch.setattr(neighbour_graph, "ORDERS", 2)
    rng = np.random.default_rng(6)
    single = rng.standard_normal((60, 32))
    vectors = np.concatenate([single, single + 0.3 * rng.standard_normal((60, 32)), single[0] + 0.02 * rng.standard_normal((150, 32)), single[:1].repeat(30, axis=0), single[5:6]])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    group = np.arange(len(unit))
    for _ in range(9):
        group = np.array([group[row].min() for row in linked])
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in neighbour_graph.link_embeddings(rows, passes=0).collect()}
    assert got == {i: (int(linked[i].sum()) - 1, int(group[i])) for i in range(len(unit))}


def test_lattice_sums_over_all_segmentations():
    pieces = [b"a", b"b", b"ab", b"ba"]
    lattice = lattice_lm.PieceLattice(pieces, np.log([0.4, 0.3, 0.2, 0.1]))
    chance = dict(zip(pieces, [0.4, 0.3, 0.2, 0.1]))

    def total(word: bytes) -> float:
        return sum(chance.get(word[:n], 0) * total(word[n:]) for n in (1, 2) if n <= len(word)) if word else 1.0

    some = [b"a", b"abba", b"babab"]
    assert lattice.log_chance(some) == pytest.approx([math.log(total(w)) for w in some])


@pytest.mark.skipif(not os.path.exists(PIECES), reason="needs a vocabulary file")
def test_base_likelihood_matches_counts(docs):
    rows = {r.doc_id: r for r in lattice_lm.score_texts(docs, PIECES).collect()}
    tokens = {doc: text.lower().split() + [b" "] for doc, text in texts_of(docs).items()}
    seen = Counter(t for doc, found in tokens.items() if not rows[doc].held_out for t in found)
    total = sum(seen.values())
    for doc, found in tokens.items():
        row = rows[doc]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(found), sum(seen[t] > 0 for t in found), total)
        assert row.base_score == pytest.approx(sum(math.log10((seen[t] + 0.5) / (total + 0.5 * (len(seen) + 1))) for t in found))
        assert row.score < 0


@pytest.mark.skipif(not os.path.exists(PIECES), reason="needs a vocabulary file")
def test_likelihood_spells_words_by_the_vocabulary_weights(spark):
    # made-up texts; some words are long
    rng = random.Random(7)
    texts = [words(rng, 20) + " " + "".join(rng.choices("abcdefgh", k=5 * i)) for i in range(30)]
    rows = {r.doc_id: r for r in lattice_lm.score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), PIECES).collect()}
    tokens = [text.encode().split() + [b" "] for text in texts]
    seen = Counter(t for doc, found in enumerate(tokens) if not rows[doc].held_out for t in found)
    once = [t for t, n in seen.items() if n == 1]
    lattice = lattice_lm.read_pieces(PIECES)
    chance, step = lattice.chance, 1e-4
    # the number of pieces is how fast the log chance grows with the log weight of every piece
    lattice.chance = chance + step
    more = lattice.log_chance(once).sum()
    lattice.chance = chance - step
    pieces = (more - lattice.log_chance(once).sum()) / (2 * step) / len(once)
    lattice.chance = chance + math.log(1 - 1 / pieces)
    total = sum(seen.values())
    for doc, found in enumerate(tokens):
        spelled = np.exp(lattice.log_chance(found)) / (pieces - 1)
        want = sum(math.log10((seen[t] + len(seen) * s) / (total + len(seen))) for t, s in zip(found, spelled))
        assert rows[doc].score == pytest.approx(want, rel=1e-5)


def test_classifiers_learn_held_out_rows(spark):
    # Made-up words: "grumpf" stands for an insult; low quality is one word over and over.
    rng = random.Random(9)
    rows, marks = [], []
    for i in range(600):
        toxic, good = int(i % 4 == 0), int(i % 3 > 0)
        text = words(rng, 60, "abcdefgh" if i % 2 else "stuvwxyz") if good else f"{words(rng, 1)} " * 60
        rows.append((i, text + (" grumpf grumpf you" if toxic else ""), "left" if i % 2 else "right"))
        marks.append((i, good, toxic))
    rows += [(700, None, None), (701, "12 !", "left")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame(marks, "doc_id bigint, quality int, toxic int")
    known = {i: (good, toxic) for i, good, toxic in marks}
    for result, place in ((quality_votes.score_quality(docs, labels), 0), (toxic_spans.score_toxicity(docs, labels), 1)):
        held = [r for r in result.collect() if r.held_out and r.doc_id in known]
        assert sum(r.predicted == known[r.doc_id][place] for r in held) >= 0.95 * len(held) > 50
    spans = {r.doc_id: r.spans for r in toxic_spans.score_toxicity(docs, labels).collect()}
    assert {rows[0][1][s.start : s.end] for s in spans[0]} >= {"grumpf"} and spans[700] == []
    langs = {r.doc_id: r.lang_pred for r in language_codes.identify_languages(docs).collect()}
    assert langs[700] == langs[701] == "und"
    assert all(langs[i] == lang for i, text, lang in rows[:600] if known[i][0])


def test_toxicity_scores_keep_the_share_of_the_labels(spark):
    # made-up texts that say nothing about their labels, so the best score is the share of toxic ones
    rng = random.Random(12)
    docs = spark.createDataFrame([(i, words(rng, 5)) for i in range(3000)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 20 == 0)) for i in range(3000)], "doc_id bigint, toxic int")
    scores = [r.score for r in toxic_spans.score_toxicity(docs, labels, sample_docs=100).collect()]
    assert sum(scores) / len(scores) == pytest.approx(0.05, abs=0.015)


def test_rare_languages_of_one_script_are_told_apart(spark):
    # made-up words; the many texts in ASCII use more different bytes than the few in Georgian letters
    rng = random.Random(3)
    common = "".join(map(chr, range(33, 127)))
    rows = [(i, words(rng, 60, common), "common") for i in range(1500)]
    rows += [(2000 + i, words(rng, 60, "აბგდევზთ" if i % 2 else "იკლმნოპჟ"), "left" if i % 2 else "right") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    for sample_docs in (5000, 20):
        found = {r.doc_id: r.lang_pred for r in language_codes.identify_languages(docs, sample_docs=sample_docs).collect()}
        assert found == {i: lang for i, _, lang in rows}


def test_code_lengths_follow_the_longest_context_seen():
    text = np.frombuffer(b"abab", np.uint8)
    tree = language_codes.ContextTree(*np.unique(language_codes.contexts(text, np.array([0, 4]), 0, 4), return_counts=True))
    asked = np.frombuffer(b"aac", np.uint8)
    bits = tree.code_lengths(language_codes.contexts(asked, np.array([0, 1, 3]), 0, 3))
    # "a" starts a text: 1 of 1 seen and 1 kind; "c" is new after "a" in three contexts, then among all bytes
    assert bits[:2] == pytest.approx([1, 1])
    assert bits[2] == pytest.approx(3 * 1 + math.log2(3 / 1) + math.log2(6 / 2) + 8)


def test_empty_tables(docs, labels):
    none, unlabelled = docs.limit(0), labels.limit(0)
    assert repeated_passages.removal_report(none).count() == 0
    assert gray_index.simhash_classes(none).count() == 0
    assert fair_mix.mixed_sizes(none).count() == 0
    assert language_codes.identify_languages(none).count() == 0
    assert toxic_spans.score_toxicity(none, labels).count() == 0
    assert {r.predicted for r in toxic_spans.score_toxicity(docs, unlabelled).collect()} == {0}
    assert {r.score for r in quality_votes.score_quality(docs, unlabelled).collect()} == {0.5}
