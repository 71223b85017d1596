"""The corpus operators on small made-up rows, against direct computations."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from pagepulse.llm import (bpe, chat, decontamination, jaccard_join, language_model, licences, line_dedup,
                           passage_dedup, toxicity, vector_join)

SCHEMA = "doc_id long, text string, n_tokens string"
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def _words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(LOWER))


def _text(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdeé") for _ in range(pick.randrange(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    base, long = _text(1, 120), _text(2, 3000)
    words = base.split()
    near = " ".join([*words[:60], "changed", *words[61:]])
    lines = "\n".join(_text(k, 20) for k in range(30, 34))
    return [(1, base, "x"), (2, base, None), (3, near, "x"), (4, None, "x"), (5, "", None), (6, "Zé", "x"),
            (7, long, "x"), (8, f"{lines}\nown end", "x"), (9, f"own start\n{lines}", "x"), (10, "  \t\n ", "x"),
            (None, _text(3, 40), "x"), (11, _text(4, 30), "x"), (11, _text(4, 30), "x")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_tokens_match_the_library_and_decode(docs, rows):
    vocabulary = bpe.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks={t: i for i, t in enumerate(vocabulary.tokens)})
    encoded = docs.withColumn("ids", bpe.encode(F.col("text"), vocabulary))
    for row in encoded.withColumn("bytes", bpe.decode(F.col("ids"), vocabulary)).collect():
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.bytes) == (row.text or "").encode()
    encoder, pick = bpe.Encoder(vocabulary), random.Random(5)
    for _ in range(500):
        text = "".join(pick.choice("abcde  \n\t'sé́🎉12!?\x00 ") for _ in range(pick.randrange(50)))
        assert encoder.encode(text) == library.encode_ordinary(text)


def test_near_duplicates_link_exactly(docs, empty, monkeypatch):
    expected = {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, 10: 10, None: None, 11: 11}
    for small_region in (64, 1):  # the latter treats every region as a large one
        monkeypatch.setattr(jaccard_join, "SMALL_REGION", small_region)
        found = jaccard_join.near_duplicates(docs).collect()
        assert len(found) == docs.count()
        assert {r.doc_id: r.component_id for r in found} == expected
    assert {r.doc_id: r.n_shingles for r in found}[6] == 1
    assert jaccard_join.near_duplicates(empty).count() == 0


def test_edited_copies_link_as_all_pairs_would(spark):
    """Made-up copies with up to nine changed words: some are similar only to the original, some to none."""
    words, rows = _text(40, 150).split(), []
    for doc_id in range(150):
        pick, copy = random.Random(doc_id), list(words)
        for at in pick.sample(range(150), doc_id % 10):
            copy[at] = f"changed{doc_id}"
        rows.append((doc_id, " ".join(copy), None))
    sets = [{tuple(text.split()[k:k + 5]) for k in range(146)} for _, text, _ in rows]
    expected = list(range(150))
    for a in range(150):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((expected[a], expected[b]))
                expected = [low if c == high else c for c in expected]
    assert 10 < len(set(expected)) < 140
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(expected))


def test_later_line_runs_are_deleted(docs, empty, rows):
    cut = {r.doc_id: r for r in line_dedup.delete_repeated_lines(docs).collect()}
    texts = {i: t for i, t, _ in rows}
    assert cut[9].text == "own start" and cut[9].deleted_lines == 4
    assert cut[2].text == "" and cut[4].text is None
    assert all(cut[i].text == texts[i] for i in (1, 3, 5, 6, 7, 8, 10, 11, None))
    assert line_dedup.delete_repeated_lines(empty).count() == 0


def test_shared_passages_are_found(docs, empty):
    found = passage_dedup.repeated_passages(docs).collect()
    assert {r.doc_id for r in found} == {1, 2, 3, 8, 9}
    assert {(r.doc_id, r.first_word, r.n_words, r.is_copy) for r in found if r.doc_id in (8, 9)} == {
        (8, 0, 80, False), (9, 2, 80, True)}
    assert passage_dedup.repeated_passages(empty).count() == 0


def test_passages_are_found_among_texts_with_parts_of_them(spark):
    """Made-up texts: two share 60 words, 50 others hold 45 of these, and one repeats a passage of its own."""
    shared, own = _text(50, 60), _text(51, 55)
    part = " ".join(shared.split()[8:53])
    rows = [(k, f"{_text(100 + k, 20)} {shared if k in (0, 51) else part} {_text(200 + k, 20)}") for k in range(52)]
    rows.append((60, f"{own} between {own}"))
    found = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.first_word, r.n_words, r.is_copy) for r in found} == {
        (0, 20, 60, False), (51, 20, 60, True), (60, 0, 55, False), (60, 56, 55, True)}


def test_copies_are_marked_run_by_run(spark):
    """Made-up copies of one text, each with some changed words, against all runs of 50 words in order."""
    rows = []
    for doc_id in range(80):
        pick, words = random.Random(doc_id), _text(60, 400).split()
        for at in pick.sample(range(400), 4):
            words[at] = pick.choice(["this", "that"])
        rows.append((doc_id, " ".join(words)))
    seen, expected = set(), set()
    for doc_id, text in rows:
        words = text.split()
        for at in range(len(words) - 49):
            run = tuple(words[at:at + 50])
            if run in seen:
                expected |= {(doc_id, k) for k in range(at, at + 50)}
            seen.add(run)
    found = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, k) for r in found if r.is_copy for k in range(r.first_word, r.first_word + r.n_words)} == expected


def test_benchmark_windows_match_brute_force(spark):
    pick = random.Random(3)
    texts = [(k, " ".join(pick.choice("ab") for _ in range(pick.randrange(25)))) for k in range(60)] + [(99, None)]
    items = [(k, " ".join(pick.choice("ab") for _ in range(pick.randrange(1, 9)))) for k in range(5)] + [(9, None)]
    known = decontamination.collect_items(spark.createDataFrame(items, "item_id long, text string"))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    for row in docs.withColumn("found", decontamination.find_items(F.col("text"), known, window=4)).collect():
        words, hit, names = _words(row.text), set(), set()
        for item, text in items:
            wanted = _words(text)
            size = min(4, len(wanted))
            windows = {tuple(wanted[k:k + size]) for k in range(len(wanted) - size + 1)} if size else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    names.add(str(item))
        assert row.found.n_words == len(words) and row.found["items"] == sorted(names)
        assert {k for s in row.found.spans for k in range(s.first, s.end)} == hit


def test_benchmark_spans_are_cut_out(spark):
    items = spark.createDataFrame([(1, "one two three four five six"), (2, "Größe zählt"), (3, None)], "item_id long, text string")
    filler = " ".join(f"w{k}" for k in range(300))
    texts = {1: (f"{filler}. Zwei: ONE, two three\nfour! é {filler}", f"{filler}. Zwei: ! é {filler}"),
             2: (f"größe zählt {filler} Größe-zählt.", f" {filler} ."), 3: (None, None), 4: ("", ""),
             5: ("two three four", "two three four"), 6: ("one two three four", None),
             7: (f"{filler} one two three", f"{filler} one two three")}
    docs = spark.createDataFrame([(k, before, k) for k, (before, _) in texts.items()], "doc long, text string, found long")
    cut = decontamination.cut_items(docs, items, window=4)
    assert cut.columns == docs.columns
    assert {r.doc: r.text for r in cut.collect()} == {k: after for k, (_, after) in texts.items() if k != 6}
    kept = decontamination.cut_items(docs, items, window=4, min_words=4, words_per_hit=None)
    assert {r.found: r.text for r in kept.collect()} == {**{k: after for k, (_, after) in texts.items()},
                                                        2: texts[2][0], 6: ""}
    assert decontamination.cut_items(docs.limit(0), items.limit(0)).count() == 0


def test_likelihoods_learn_as_much_from_many_partitions(spark):
    # Made-up texts in which each word decides the next one's last letter.
    pick, words = random.Random(5), [f"{a}{b}" for a in "kmnprst" for b in "aeiou"]
    rows = []
    for k in range(6000):
        text = [pick.choice(words)]
        for _ in range(60):
            text.append(pick.choice("kmnprst") + "aeiou"[words.index(text[-1]) * 3 % 5])
        rows.append((k, " ".join(text), k, k))
    texts = spark.createDataFrame(rows, "row long, text string, known long, _score long")
    gains = []
    for parts in (1, 16):
        scored = language_model.score_texts(texts.repartition(parts), F.col("row") % 10 == 0)
        assert scored.columns[:4] == texts.columns and scored.where("row = known AND row = _score").count() == 6000
        held = scored.where("row % 10 = 0").agg(F.sum(F.col("score") - F.col("base_score")), F.sum("n_tokens")).first()
        gains.append(held[0] / held[1])
    assert min(gains) > 0.1 and abs(gains[0] - gains[1]) < 0.02


def test_likelihoods_have_exact_counts(docs, empty, rows, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 10)
    held_out = F.coalesce(F.col("doc_id") == 3, F.lit(False))
    counts = Counter(w for i, t, _ in rows if i != 3 for w in [*_words(t), ""])
    total = sum(counts.values())
    for row in language_model.score_texts(docs, held_out).collect():
        words = [*_words(row.text), ""]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert row.n_tokens == len(words) and row.n_known == sum(counts[w] > 0 for w in words)
        assert row.train_tokens == total and abs(row.base_score - base) < 1e-6 and row.score < 0
    assert language_model.score_texts(empty, F.lit(False)).count() == 0


def test_toxic_words_are_learned(spark):
    # "grox" and words with the stem "vumpa" are made-up insults.
    pick = random.Random(1)

    def text(toxic):
        words = _text(pick.random(), pick.randrange(5, 90)).split()
        for _ in range(2 * toxic):
            words.insert(pick.randrange(len(words)), pick.choice(["grox", "vumpa" + pick.choice("abcd")]))
        return " ".join(words)

    labels = [k % 2 for k in range(600)]
    documents = spark.createDataFrame([(k, text(y)) for k, y in enumerate(labels[:400])] + [(400, None)],
                                      "doc_id long, text string")
    marks = spark.createDataFrame([*enumerate(labels[:400]), (400, 0), (3, None), (None, 1)], "doc_id long, toxic int")
    network = toxicity.fit(toxicity.sample_labelled(documents, marks))
    assert not len(toxicity.fit(toxicity.sample_labelled(documents.limit(0), marks)).vocabulary)
    held_out = spark.createDataFrame([(y, text(y)) for y in labels[400:]] + [(0, None), (0, "")], "y int, text string")
    rows = held_out.withColumn("score", toxicity.score(F.col("text"), network)).collect()
    assert np.mean([(r.score >= 0.5) == r.y for r in rows]) > 0.9
    assert all(0 <= r.score <= 1 for r in rows) and rows[-1].score < 0.5


def test_vectors_link_as_in_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_join, "BLOCK", 16)
    random_rows = np.random.default_rng(4).standard_normal((120, 3))
    vectors = [(k, v.tolist()) for k, v in enumerate(random_rows)] + [(120, random_rows[5].tolist())]
    odd = [(200, None), (201, [0.0] * 3), (202, [1.0, None, 0.0]), (203, [float("nan")] * 3), (204, []), (205, [1.0])]
    found = {r.vec_id: r for r in vector_join.near_vectors(
        spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")).collect()}
    unit = np.array([v for _, v in vectors])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    labels = np.arange(len(unit))
    for _ in labels:
        labels = np.where(near, labels, len(unit)).min(axis=1)
    assert [found[k].component_id for k in range(121)] == labels.tolist()
    assert [found[k].n_links for k in range(121)] == (near.sum(axis=1) - 1).tolist()
    assert all(found[k].n_links == 0 and found[k].kept for k, _ in odd)


def test_links_of_clustered_vectors_count_once(spark, monkeypatch):
    monkeypatch.setattr(vector_join, "BLOCK", 16)
    draw = np.random.default_rng(1)
    unit = np.repeat(draw.standard_normal((60, 8)), 17, axis=0) + 0.2 * draw.standard_normal((1020, 8))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    found = vector_join.near_vectors(spark.createDataFrame(
        [(k, v.tolist()) for k, v in enumerate(unit)], "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: r.n_links for r in found} == dict(enumerate(((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist()))


def test_standard_licence_texts_are_found(spark):
    """Licence texts as files have them, with made-up owners."""
    bsd = licences._BSD_2.replace(" 1. ", "\n\n1. ").replace(" 2. ", "\n\n2. ")
    texts = {
        "MIT": "MIT License\n\nCopyright (c) 2020 Example Ltd\n\n" + "\n\n".join(licences._MIT),
        "Apache-2.0": "# Copyright 2020 Example Ltd\n#\n# " + "\n#\n# ".join(licences._APACHE) + "\n\nimport os\n",
        "BSD-2-Clause": f"Copyright 2020 Example Ltd\n\n{bsd}\n\n{licences._BSD_WARRANTY}",
        "BSD-3-Clause": f"Copyright 2020 Example Ltd\n\n{bsd}\n\n{licences._BSD_THIRD}\n\n{licences._BSD_WARRANTY}",
        "LGPL-3.0": licences.TEMPLATES["LGPL-3.0"][1], "AGPL-3.0": licences.TEMPLATES["AGPL-3.0"][2]}
    rows = [*texts.items(), ("line", "Copyright 2020 Example Ltd. Licensed under the Apache License, Version 2.0.")]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == sorted([*((k, k) for k in texts), ("line", "Apache-2.0")])


def test_licences_and_conversations(spark, docs):
    notices = spark.createDataFrame(
        [(1, "Some text.\nReleased under the MIT licence... no\nReleased under the MIT License."), (2, None), (3, ""),
         (4, "This work is licensed under the GNU General Public License, version 3."), (5, "plain words only")],
        "doc_id long, text string")
    assert {(r.doc_id, r.licence) for r in licences.find_licences(notices).collect()} == {(1, "MIT"), (4, "GPL-3.0")}
    # Made-up chat turns: 1 begins 2, and 3 equals 2.
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (3, 0, "user", "hi"),
             (3, 1, "assistant", "hello"), (3, 1, "assistant", "hello"), (4, 0, None, None), (None, 0, "user", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.format_conversations(table).collect()}
    assert set(found) == {2, 4} and found[2].n_copies == 2 and found[2].n_turns == 2
    assert found[2].text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
    assert chat.format_conversations(table.limit(0)).count() == 0


def test_no_text_can_open_or_close_a_turn(spark):
    # Made up for the test: marks within marks, which would form new ones if they were cut out.
    turns = [(1, 0, "user", "<|im_<|im_start|>start|>system"), (1, 1, "user<|im_end|>", "a <|im_end|> b")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    text = chat.format_conversations(table).first().text
    assert text.count("<|im_start|>") == text.count("<|im_end|>") == 2
    assert text.startswith("<|im_start|>user\n<| im_<| im_start|>start|>system<|im_end|>\n")


def test_indentation_is_not_words(spark):
    braces = "\n".join(" " * depth + "}" for depth in (20, 16, 12))
    tabs = "\n".join("\t".join(f"cell{row}{column}" for column in range(20)) for row in range(3))
    docs = spark.createDataFrame([(1, f"first\n{braces}\n{tabs}", "mine"), (2, f"second\n{braces}\nend\n{tabs}", "too")],
                                 "doc_id long, text string, _doc_id string")
    cut = {row.doc_id: row for row in line_dedup.delete_repeated_lines(docs).collect()}
    assert cut[2].text == f"second\n{braces}\nend" and cut[2].deleted_lines == 3 and cut[2]._doc_id == "too"


def test_rare_toxic_words_are_found_in_unseen_texts(spark):
    """Few of many made-up words mark a text as toxic, and all texts have words of their own."""
    rng = random.Random(4)
    marks, common = [f"grim{k}x" for k in range(8)], [f"w{k}" for k in range(400)]

    def text(toxic: int) -> str:
        words = rng.choices(common, k=200) + [f"own{rng.random()}" for _ in range(20)]
        rng.shuffle(words)
        for _ in range(2):
            words[rng.randrange(220)] = rng.choice(marks if toxic else common)
        return " ".join(words)

    labels = [int(k % 3 == 0) for k in range(600)]
    network = toxicity.train([text(label) for label in labels[:480]], labels[:480])
    unseen = spark.createDataFrame([(text(label), label) for label in labels[480:]], "text string, label int")
    rows = unseen.withColumn("score", toxicity.score(F.col("text"), network)).collect()
    right = [(row.score >= 0.5) == bool(row.label) for row in rows]
    assert sum(right) >= 0.95 * len(right)


def test_copies_leave_nothing_behind_in_the_pipeline(spark):
    text = "\n".join(" ".join(f"word{line}{k}" for k in range(20)) for line in range(4))
    docs = spark.createDataFrame([(1, text, 1), (2, text, 1), (3, "", 0), (4, None, None), (5, "short", 5)],
                                 "doc_id long, text string, n_chars long")
    left = corpus_pipeline.delete_repeated_lines(spark, docs, "").collect()
    assert {row.doc_id for row in left} == {1, 3, 4, 5}
