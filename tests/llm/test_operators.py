"""Corpus operators against brute force on small tables with nulls, empties, repeats and long texts."""

from __future__ import annotations

import hashlib
import itertools
import os
import re
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from leiledger.llm import (decontamination, labelled, language, licenses, mixing, neighbours, quality, repeats, simhash,
                           token_counts, toxicity)
from .conftest import prose

ODD = [None, "", " ", "é", "one two", "x" * 5000, prose(1, 3000), prose(2), prose(2), "tab\tand\nline"]


def test_simhash_groups_equal_all_pairs(table):
    near = [" ".join(prose(3, 400).split()[:-k] + ["other"] * k) for k in range(4)]
    texts = ODD + near
    got = {r.doc_id: r for r in simhash.simhash_components(table(texts)).collect()}

    def bits(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        h = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    prints = [bits(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    assert [got[i].bits % 2**64 for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == group
    assert simhash.simhash_components(table(["a"]).limit(0)).count() == 0


def test_hamming_links_lose_no_pair(spark):
    base = 0x0123456789ABCDEF
    values = [base] + [base ^ (1 << i) for i in (0, 31, 32, 63)] + [base ^ (1 << i) ^ (1 << j) ^ (1 << 7) for i, j in ((1, 40), (33, 50))]
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    got = {(r.a, r.b) for r in simhash.hamming_links(spark.createDataFrame([(v,) for v in signed], "bits long")).collect()}
    assert got == {(min(a, b), max(a, b)) for a, b in itertools.combinations(signed, 2)
                   if ((a ^ b) % 2**64).bit_count() <= 2}


def test_repeats_equal_a_count_of_every_string(table):
    shared = prose(5, 60)
    texts = ODD + [prose(6) + shared + prose(7), "é" + shared + " end", shared[:199], "ab" * 400, prose(8) + shared[30:260]]
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[p:p + 200] for d in data for p in range(len(d) - 199))
    got = {r.doc_id: r for r in repeats.remove_repeats(table(texts).withColumn("kind", F.lit("extra"))).collect()}
    for i, d in enumerate(data):
        gone = {b for p in range(len(d) - 199) if seen[d[p:p + 200]] > 1 for b in range(p, p + 200)}
        assert hashlib.sha256(got[i].kept).digest() == hashlib.sha256(bytes(c for b, c in enumerate(d) if b not in gone)).digest()
        assert sum(s.stop - s.start for s in got[i].removed) == len(gone)
        assert got[i].kind == "extra"


def test_leaks_survive_replaced_words_and_clean_text_stays(table, spark):
    item = prose(11, 40)
    words = item.split()
    words[12] = words[27] = "changed"
    texts = ODD + [prose(12) + " " + item, prose(13) + " " + " ".join(words) + " " + prose(14), prose(15, 500)]
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "short item")], "item_id long, text string")
    got = decontamination.contaminated_passages(table(texts), items).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.n_same) for r in got} == {(10, 1, 120, 40), (11, 1, 120, 38)}


def test_every_allowed_replacement_leaves_a_seed():
    for size in range(4, decontamination.MIN_WORDS + 1):
        reads = [sum(1 << at + i for i, c in enumerate(mask) if c == "1")
                 for mask, most in decontamination.MASKS.items() if most is None or size <= most
                 for at in range(size - len(mask) + 1)]
        changed = size - int(np.ceil(decontamination.AGREEMENT * size))
        for spots in itertools.combinations(range(size), changed):
            assert any(not r & sum(1 << i for i in spots) for r in reads), (size, spots)


def test_short_items_are_found(table, spark):
    items = [(n, prose(60 + n, n)) for n in (4, 5, 6, 8, 10, 15)]
    texts = []
    for n, text in items:
        words = text.split()
        for i in range(n // 5):
            words[(i + 1) * n // (n // 5 + 1)] = "changed"
        texts.append(prose(80 + n) + " " + " ".join(words) + " " + prose(100 + n))
    got = decontamination.contaminated_passages(table(texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.n_same) for r in got} == {
        (i, n, 120, n - n // 5) for i, (n, _) in enumerate(items)}


def test_shortest_items_are_looked_for_on_request(table, spark):
    items = spark.createDataFrame([(n, " ".join(["zebra", "quagga", "okapi"][:n])) for n in (1, 2, 3)], "item_id long, text string")
    docs = table([f"{prose(1, 30)} zebra quagga okapi {prose(2, 30)}", f"zebra {prose(3, 30)} quagga", prose(4)])
    assert decontamination.contaminated_passages(docs, items).count() == 0
    got = decontamination.contaminated_passages(docs, items, least_words=1).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in got} == {(0, 1, 30), (0, 2, 30), (0, 3, 30), (1, 1, 0)}


def test_items_with_null_or_repeated_ids_are_found(table, spark):
    items = [(None, prose(40, 30)), (None, prose(41, 30)), (1, prose(42, 30)), (1, prose(43, 30))]
    docs = table([prose(50 + i) + " " + text for i, (_, text) in enumerate(items)])
    got = decontamination.contaminated_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.n_same) for r in got} == {
        (i, item_id, 120, 30) for i, (item_id, _) in enumerate(items)}


def test_license_phrases_and_notices(table):
    notice = "This work is licensed under the GNU Lesser Public License, version 3."
    texts = ODD + ["Released under the MIT License.\nmit\nlicense", "Licensed under CC BY-NC 4.0.", notice, "the license of the city"]
    got = {r.doc_id: r for r in licenses.license_matches(table(texts)).collect()}
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    assert [got[i].n_words for i in range(len(texts))] == [len(word.findall((t or "").lower())) for t in texts]
    assert [(p.label, p.word) for p in got[10].phrases] == [("mit", 3), ("mit", 5)]
    assert [b.label for b in got[11].blocks] == ["cc-by-nc"]
    assert [b.label for b in got[12].blocks] == ["gpl"] and not got[12].phrases
    assert not got[13].phrases and not got[13].blocks


def test_wrapped_license_notices_are_found(table):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\n"
           "of this software and associated documentation files (the \"Software\"), to deal")
    bsd = ("# Redistribution and use in source and binary forms, with or without\n"
           "# modification, are permitted provided that the following conditions are\n# met:")
    halves = mit.split("\n")
    texts = [mit, prose(30, 70) + "\n" + bsd + "\n" + prose(31, 70), mit + "\n" + prose(32, 90) + "\n" + bsd, *halves]
    got = {r.doc_id: [(b.label, b.word, b.containment) for b in r.blocks] for r in licenses.license_matches(table(texts)).collect()}
    assert got == {0: [("mit", 0, 1.0)], 1: [("bsd", 70, 1.0)], 2: [("mit", 0, 1.0), ("bsd", 114, 1.0)], 3: [], 4: []}


def test_piece_likelihood_sums_all_segmentations():
    pieces = [b" ", b"a", b"b", b" a", b"ab", b" ab", b"ba"]
    model = language.PieceModel(pieces, {"x": {i: i + 1 for i in range(7)}, "y": {0: 5, 1: 9}})
    chance = {p: np.array([(i + 1.1) / 28.7, {0: 5.1, 1: 9.1}.get(i, 0.1) / 14.7]) for i, p in enumerate(pieces)}

    def total(word):
        return 1.0 if not word else sum(chance[word[:k]] * total(word[k:]) for k in range(1, min(3, len(word)) + 1) if word[:k] in chance)
    words = [b" ab", b" abba", b" b", b" " + b"ab" * 9]
    got = model.word_likelihoods(np.frombuffer(b"".join(words), np.uint8), np.cumsum([0, *map(len, words)]))
    assert np.allclose(np.exp(got), [total(w) for w in words])


def test_long_words_have_the_same_likelihood(monkeypatch):
    rng = np.random.default_rng(2)
    pieces = [b" ", b"a", b"b", b"c", b"ab", b" ab", b"bca", b"caab", b"abcabcab"]
    model = language.PieceModel(pieces, {"x": dict(enumerate(range(1, 10))), "y": {0: 5, 4: 9, 7: 3}})
    words = [b" " + bytes(rng.choice([97, 98, 99], n).tolist()) for n in (3, 700, 30, 64, 65, 900, 0, 4000)]
    data, bounds = np.frombuffer(b"".join(words), np.uint8), np.cumsum([0, *map(len, words)])
    monkeypatch.setattr(language, "LONG_WORD", 10_000)
    want = model.word_likelihoods(data, bounds)
    monkeypatch.setattr(language, "LONG_WORD", 60)
    monkeypatch.setattr(language, "BLOCK_BYTES", 64)
    assert np.allclose(model.word_likelihoods(data, bounds), want)


def test_a_long_text_without_spaces_is_identified(table):
    """300,000 bytes in one word."""
    texts = [*[prose(i) for i in range(20)], *["грустно было видеть это поле " * 20] * 20]
    model = language.learn(table(texts, langs=["x"] * 20 + ["ru"] * 20).where("lang IS NOT NULL"))
    docs = table(["грустнобыловидетьэтополе" * 6_500, prose(3, 60_000).replace(" ", "")])
    assert {r.doc_id: r.lang_pred for r in language.identify(docs, model).collect()} == {0: "ru", 1: "x"}


def test_languages_are_told_apart_and_blanks_are_undetermined(table):
    other = prose(20, 2000).replace("a", "ø").replace("n", "zh")
    docs = table(ODD + ["12 34 !", other[:900], prose(21)], langs=["x"] * 11 + ["y", "x"])
    got = {r.doc_id: r for r in language.identify(docs, language.learn(docs), ("doc_id", "source")).collect()}
    assert [got[i].lang_pred for i in (0, 1, 2, 10, 11, 12)] == ["und"] * 4 + ["y", "x"]
    assert {r.lang_pred for r in language.identify(docs, language.learn(docs.limit(0))).collect()} == {"und"}


def test_rare_languages_are_learned_from_a_small_sample(table):
    rare = [prose(i, 200).replace("a", "ø").replace("n", "zh") for i in (22, 23)]
    docs = table([prose(i, 20) for i in range(400)] + rare, langs=["x"] * 400 + ["y"] * 2)
    model = language.learn(docs, most=40)
    assert model.langs == ["x", "y"]
    assert {r.doc_id for r in language.identify(docs, model).where("lang_pred = 'y'").collect()} == {400, 401}
    shares = labelled.class_shares(docs, "lang", 40)
    assert shares["y"] == 1 and abs(shares["x"] - 38 / 400) < 1e-9


def test_mix_meets_targets_with_whole_documents(table):
    texts = [prose(i, 20 + i % 7) for i in range(600)] + [None, ""]
    sources = ["big"] * 500 + ["mid"] * 60 + [None] * 40 + ["big", "empty"]
    docs = table(texts, sources=sources).withColumn("size", mixing.word_count(F.col("text"))) \
        .withColumn("place", mixing.place("doc_id", "text"))
    rows = mixing.mix_sources(docs).collect()
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
        assert 0 <= r.copies <= 2
    assert len(rows) == 602 and all(abs(taken[s] - target[s]) <= 26 for s in target)
    sizes = {s: sum(len((t or "").split()) for t, of in zip(texts, sources) if of == s) for s in target}
    assert target["mid"] == 2 * sizes["mid"] and abs(sum(target.values()) - 1.5 * sum(sizes.values())) < 1e-6


def test_neighbours_are_exactly_ranked_and_bad_vectors_left_out(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 8))
    x[7] = x[8]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8), (None, [1.0] * 8), (1004, [])]
    usable = neighbours.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert usable.count() == 300
    got = neighbours.nearest(usable, usable.where("vec_id % 100 = 0 or vec_id = 5"), 10).collect()
    found = 0
    for q in (0, 5, 100, 200):
        apart = np.linalg.norm(x - x[q], axis=1)
        best = [i for i in np.lexsort((np.arange(300), apart)) if i != q][:10]
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.score for r in mine] == sorted(r.score for r in mine)
        assert all(abs(r.score - apart[r.vec_id]) < 1e-12 for r in mine)
        found += len({r.vec_id for r in mine} & set(best))
    assert found >= 36


def test_far_queries_and_small_tables_get_all_their_neighbours(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(200, 8))
    x[:3] *= 1000
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(500 + i, v.tolist()) for i, v in enumerate(rng.normal(size=(6, 5)))]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = neighbours.nearest(table, table.where("vec_id < 3 or vec_id >= 500")).collect()
    for q in range(3):
        apart = np.linalg.norm(x - x[q], axis=1)
        mine = sorted((r.rank, r.vec_id) for r in got if r.query_id == q)
        assert mine == list(enumerate([i for i in np.argsort(apart) if i != q][:10], 1))
    for q in range(500, 506):
        assert {r.vec_id for r in got if r.query_id == q} == set(range(500, 506)) - {q}


def test_tokens_of_sections_add_up(table):
    encoding, _ = token_counts.load_encoding(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.tiktoken")
    texts = ODD + ["a\n\n\n\nb c\n", "ünïcödé\nline"]
    got = token_counts.section_tokens(table(texts)).collect()
    for i, t in enumerate(texts):
        own = [r for r in got if r.doc_id == i]
        assert sum(r.n_tokens for r in own) == len(encoding.encode_ordinary(t or ""))
        assert sum(r.n_bytes for r in own) == len((t or "").encode())


def test_very_long_white_space_gives_the_same_tokens(table):
    encoder, _ = token_counts.load_encoding(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.tiktoken")
    for space in (" " * 20_000, "\n" * 20_000, " \n\t\u3000" * 5_000):
        for text in (space, f"a{space}b", f"{space}\nb{space}", f"!{space} 7{space}\t"):
            assert encoder.encode_ordinary(text) == encoder._words.encode_ordinary(text)
    text = "a" + " " * 1_000_000 + "b\nc"
    assert [(r.section, r.n_bytes) for r in token_counts.section_tokens(table([text])).collect()] == [(0, 1_000_003), (1, 1)]


def test_crossing_token_goes_to_the_section_with_most_of_it():
    owned, crossing = token_counts.tokens_by_section(np.array([2, 6, 8, 12]), np.array([3, 10, 12]))
    assert owned.tolist() == [1, 3, 0] and crossing.tolist() == [0, 2, 0]


def test_attention_gradients_and_held_out_quality(table):
    rng = np.random.default_rng(0)
    rows, begin, labels = rng.normal(size=(9, quality.FEATURES)), np.array([0, 2, 3, 9]), np.array([1.0, 0.0, 1.0])
    model = quality.train(rows, begin, labels, steps=3)
    loss = lambda: -np.mean(np.log(np.where(labels > 0, p := model.forward(rows, begin)[0], 1 - p)))
    for name, grad in model.gradients(rows, begin, labels).items():
        spot = (0,) * grad.ndim
        model.weights[name][spot] += 1e-5
        up = loss()
        model.weights[name][spot] -= 2e-5
        assert abs((up - loss()) / 2e-5 - grad[spot]) < 1e-6
        model.weights[name][spot] += 1e-5
    junk = lambda i: prose(i, 90) + " " + " | ".join(prose(i + 500, 60).split())
    docs = table([prose(i, 150) if i % 2 else junk(i) for i in range(80)]).withColumn("label", (F.col("doc_id") % 2).cast("int"))
    model = quality.learn(docs.where("doc_id < 60"))
    scores = {r.doc_id: r.score for r in quality.score_quality(docs.where("doc_id >= 60"), model).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in scores)
    assert all(0 <= r.score <= 1 for r in quality.score_quality(table(ODD), model).collect())


def _worded(spark, size, good):
    """Documents of 40 words; good ones differ only in which words they prefer."""
    word = "concat('w', pmod(xxhash64(id, k), 500), if({good} and pmod(xxhash64(k, id), 4) = 0, 'x', ''))"
    return spark.range(size).selectExpr("id AS doc_id", f"cast({good} AS int) AS label",
                                        f"array_join(transform(sequence(1, 40), k -> {word.format(good=good)}), ' ') AS text")


def test_words_alone_tell_quality(spark):
    docs = _worded(spark, 1200, "id % 2 = 0")
    model = quality.learn(docs.where("doc_id < 800"))
    got = quality.score_quality(docs.where("doc_id >= 800"), model).collect()
    assert np.mean([(r.score > 0.5) == (r.doc_id % 2 == 0) for r in got]) > 0.95


def test_few_good_documents_among_very_many_are_learned(spark):
    """60 good documents among 200,000; half as many new ones must come out on top of 2,000 others."""
    labels = spark.range(200_000).selectExpr("id AS doc_id", "cast(id % 3331 = 0 AS int) AS quality")
    docs = _worded(spark, 260_000, "(id % 3331 = 0 or id >= 200000 and id % 2000 = 0)")
    model = quality.learn(*labelled.class_sample(docs, labels, "quality", quality.SAMPLE_DOCS))
    got = quality.score_quality(docs.where("doc_id >= 200000 and (doc_id % 3331 > 0) and doc_id % 25 = 0"), model).collect()
    scores = sorted(got, key=lambda r: -r.score)
    good = sum(r.doc_id % 2000 == 0 for r in got)
    assert sum(r.doc_id % 2000 == 0 for r in scores[:good]) >= 0.9 * good


def test_terms_are_found_at_word_starts_and_within_one_edit():
    terms = ["grobul", "zark"]
    automaton = toxicity.TermAutomaton(terms)

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, old = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(row[-1] + 1, old[j] + 1, old[j - 1] + (x != y)))
        return row[-1]
    words = ["grobul", "grobulish", "grobl", "grabul", "gr0bul", "ggrobul", "robul", "gro", "zark", "zarky", "zrk", "grobulx", "groxulx", "é"]
    text = " ".join(words)
    letters = np.array(list(map(ord, text)), np.uint32)
    starts = np.array([0, *[i + 1 for i, c in enumerate(text) if c == " "]])
    found, hits = automaton.find(letters, starts, starts + np.array(list(map(len, words))))
    want = {i: 2 * t + (0 if w.startswith(term) else 1) for i, w in enumerate(words) for t, term in enumerate(terms)
            if w.startswith(term) or (t == 0 and edits(w, term) <= 1)}
    assert dict(zip(found.tolist(), hits.tolist())) == want


def test_terms_of_rare_toxic_documents_are_learned(table):
    # Made-up sentences with an invented insult.
    docs = table([prose(i, 20) for i in range(1000)] + [prose(i, 20) + " you grobul" for i in range(1000, 1012)])
    labels = docs.select("doc_id", (F.col("doc_id") >= 1000).cast("int").alias("toxic"))
    sample, weights = labelled.class_sample(docs, labels, "toxic", 100)
    assert sample.where("label = 1").count() == 12 and sample.count() < 200
    assert weights[1] == 1 and abs(weights[0] - 1000 / 88) < 1e-9
    terms = toxicity.learn_terms(toxicity.distinct_texts(sample), weights)
    assert terms == ["grobul"]
    evidence, rest = toxicity.hit_evidence(sample, toxicity.TermAutomaton(terms), weights)
    assert evidence[0] > 2 and rest < 0.001


def test_quoted_terms_score_below_abuse(table):
    # Made-up sentences with an invented insult.
    texts = ["you are a grobul and a grobul", 'he said "grobul" again', "nothing here", None, "you grobal"]
    automaton = toxicity.TermAutomaton(["grobul"])
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(table(texts), automaton, [2.2, 0.85], 0.01).collect()}
    assert got[0] > 0.5 > got[1] and got[4] > 0.5 and abs(got[2] - 0.01) < 1e-9 and abs(got[3] - 0.01) < 1e-9
    empty = toxicity.TermAutomaton([])
    assert all(r.score <= 0.011 for r in toxicity.score_toxicity(table(ODD), empty, [], 0.01).collect())
