"""Each text operator against a plain version of itself, on small made-up rows
with nulls, empty texts, repeated rows and clashing column names."""

import collections
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from popweave.llm import decontaminate, language_id, licenses, lm_score, near_duplicates, piece_encoding, pieces, quality_model, quality_rules
from popweave.llm import range_coder, token_files, url_filter, words

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LOW = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
ODD = [None, "", " \n", "a", "é" * 70, "x " * 300, "The the THE.\nThe the THE.", "a\x00b\tc", "語 " * 20]


def made_up_texts(n, seed=1):
    """Made-up prose from a few syllables."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["the", "er", "ti", "on", "ha", "st"]) for _ in range(rng.randrange(1, 4)))
    return [" ".join(word() for _ in range(rng.randrange(60, 120))) for _ in range(n)]


def rows(texts, lang="en"):
    return [(i, t, lang, "s", 0) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = made_up_texts(30)
    near = texts[0].split()
    near[-1] = "changed"
    return spark.createDataFrame(rows(texts + ODD + [texts[0], texts[1], " ".join(near)]), SCHEMA)


def test_words_are_those_of_a_regular_expression():
    rng = random.Random(3)
    for _ in range(100):
        texts = [rng.choice([None, "".join(rng.choice("aB é\n.9語") for _ in range(9))]) for _ in range(5)]
        for kind, pattern in ((words.NOT_SPACE, r"[^\x20\x09-\x0D]+"), (words.LETTER_OR_DIGIT, r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")):
            found = []
            for part in words.text_slices(pa.array(texts, pa.string()), rng.choice([1, 9, 99])):
                own = words.split_words(part, kind)
                for a, b in zip(own.first, own.first[1:]):
                    found.append([bytes(part.data[s:e]).decode() for s, e in zip(own.starts[a:b], own.ends[a:b])])
            assert found == [re.findall(pattern, t or "") for t in texts]


def test_language_of_held_out_texts(spark):
    syllables = {"aa": "kilomu", "bb": "zextry"}  # two made-up languages
    rng = random.Random(2)
    make = lambda lang: " ".join("".join(rng.choice(syllables[lang]) for _ in range(5)) for _ in range(20))
    training = spark.createDataFrame([(i, make(lang), lang) for i in range(20) for lang in syllables], "doc_id bigint, text string, lang string")
    trees = language_id.learn_trees(language_id.training_texts(training))
    test = [(i, make(lang), lang, "s", 0) for i, lang in enumerate(["aa", "bb"] * 10)] + [(99, None, "aa", "s", 0), (98, "12 !", None, None, None)]
    frame = spark.createDataFrame(test, SCHEMA)
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.predict_languages(frame, trees).collect()}
    assert found == {i: ("und" if i > 90 else lang) for i, _, lang, _, _ in test}
    assert language_id.keep_identified(frame, trees).count() == 20
    empty = language_id.learn_trees(training.limit(0))
    assert {r["lang_pred"] for r in language_id.predict_languages(frame, empty).collect()} == {"und"}


def test_training_texts_are_those_with_the_lowest_hashes(spark):
    frame = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"), F.when(F.col("id") < 4900, "aa").otherwise("bb").alias("lang"))
    found = {(r["lang"], r["doc_id"]) for r in language_id.training_texts(frame, 20).collect()}
    ordered = frame.select("lang", "doc_id").orderBy(F.xxhash64("doc_id")).collect()
    assert found == {(lang, r["doc_id"]) for lang in ("aa", "bb") for r in [r for r in ordered if r["lang"] == lang][:20]}


def test_links_are_those_of_all_pairs(docs):
    sets = {}
    for r in docs.collect():
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (r["text"] or "").translate(LOW))
        sets[r["doc_id"]] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = collections.Counter()
    for i, a in sets.items():
        links[i] = sum(1 for j, b in sets.items() if i != j and a and b and len(a & b) >= 0.8 * len(a | b))
    found = near_duplicates.link_documents(docs).collect()
    assert {r["doc_id"]: r["n_links"] for r in found} == dict(links)
    classes = {r["doc_id"]: r["class_id"] for r in found}
    assert classes[39] == classes[41] == 0 and classes[40] == 1
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(classes.values()))
    assert near_duplicates.link_documents(docs.limit(0)).count() == 0


def plain_passages(docs, items, size=decontaminate.WINDOW):
    """Every document's words, words hit and items, by comparing all windows."""
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOW))
    windows = collections.defaultdict(set)
    for item, text in items:
        own = split(text)
        for k in range(max(1, len(own) - size + 1)) if own and item is not None else ():
            windows[tuple(own[k : k + size])].add(item)
    out = []
    for doc_id, text in docs:
        own, hit, found = split(text), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(own) - n + 1):
                if ids := windows.get(tuple(own[k : k + n])):
                    hit |= set(range(k, k + n))
                    found |= ids
        out.append((doc_id, len(own), len(hit), sorted(found)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("limit", ["1000000", "0"], ids=["windows shared", "windows shuffled"])
def test_passages_are_those_of_a_plain_comparison(spark, docs, limit):
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    cut = lambda i, a, b: " ".join(texts[i].split()[a:b])
    items = [(7, cut(3, 5, 25).upper()), (7, cut(3, 5, 25).upper()), (8, "not in any text at all"), (9, None), (None, "a"), (10, "")]
    items += [(11, cut(3, 20, 40)), (12, cut(5, -12, None)), (13, cut(6, 0, 10)), (14, "X x x"), (15, "the, THE"), (16, cut(7, 3, 12) + " end")]
    more = [(3, texts[3] + " " + texts[3]), (None, texts[5]), (3, None), (60, cut(5, -12, -2)), (61, cut(5, -12, -3)), (62, cut(6, 0, 9))]
    frame = docs.unionByName(spark.createDataFrame(more, "doc_id bigint, text string"), allowMissingColumns=True).withColumn("row", F.lit("x"))
    given = spark.createDataFrame(items, "item_id bigint, text string")
    spark.conf.set("popweave.broadcast.maxRows", limit)
    try:
        found = sorted([tuple(r) for r in decontaminate.find_passages(frame, given).collect()], key=repr)
        clean = decontaminate.drop_contaminated(frame, given)
        assert clean.columns == frame.columns
        kept = sorted([r["doc_id"] for r in clean.collect()], key=repr)
    finally:
        spark.conf.unset("popweave.broadcast.maxRows")
    expected = plain_passages([*texts.items(), *more], items)
    assert found == expected and {i for r in found for i in r[3]} == {7, 11, 12, 13, 14, 15}
    assert kept == sorted([r[0] for r in expected if not r[2]], key=repr)
    assert all(r["n_hit"] == 0 for r in decontaminate.find_passages(frame, given.limit(0)).collect())
    assert decontaminate.find_passages(frame.limit(0), given).count() == 0


def test_counts_behind_the_quality_rules(docs):
    found = {r["doc_id"]: r for r in quality_rules.measure(docs).collect()}
    for r in docs.collect():
        text = r["text"] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = collections.Counter(zip(w, w[1:], w[2:]))
        covered = {k + j for k in range(len(w) - 2) if runs[tuple(w[k : k + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert tuple(found[r["doc_id"]][c] for c in quality_rules.COUNTS) == expected


def test_cutoffs_reject_bad_texts_only_with_enough_proof(spark):
    texts = made_up_texts(40)
    bad = [t.replace(" ", "### ") for t in texts]  # made-up junk
    few = spark.createDataFrame(rows(texts + bad), SCHEMA)
    many = few.crossJoin(spark.range(60).select("id")).withColumn("doc_id", F.col("doc_id") * 60 + F.col("id")).drop("id")
    label = lambda frame: frame.select("doc_id", F.when(F.col("text").contains("###"), 0).otherwise(1).alias("quality"))
    learned = {n: quality_rules.learn_cutoffs(quality_rules.measure(frame), label(frame)) for n, frame in (("few", few), ("many", many))}
    assert not np.isfinite(learned["few"]).any()
    kept = quality_rules.keep_good(few, learned["many"])
    assert kept.where(F.col("text").contains("###")).count() == 0 and kept.count() == 40


def test_quality_model_on_held_out_texts(spark):
    texts = made_up_texts(120)
    mixed = [t if i % 3 else t.upper().replace(" ", "!! ") for i, t in enumerate(texts)]  # made-up junk
    frame = spark.createDataFrame(rows(mixed) + [(500, None, None, None, None)], SCHEMA)
    labels = frame.where("doc_id < 80").select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))
    scores = {r["doc_id"]: r["score"] for r in quality_model.score_quality(frame, quality_model.learn_quality(frame, labels)).collect()}
    assert all((scores[i] >= 0.3) == (i % 3 > 0) for i in range(80, 120)) and 0 <= scores[500] <= 1
    only = quality_model.learn_quality(frame, labels.where("quality = 1"))
    assert all(r["score"] > 0.9 for r in quality_model.score_quality(frame, only).collect())


def test_pieces_decode_to_the_same_text(docs):
    model = piece_encoding.default_model()
    back = piece_encoding.decode_documents(piece_encoding.encode_documents(docs, model), model)
    assert {r["doc_id"]: r["text"] for r in back.collect()} == {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_small_batches_hold_every_row_once():
    texts = pa.array(["ab", None, "", "é" * 9, "abc", ""], pa.string())
    for values in (texts, pa.array([[1, 2], None, [], [3] * 18, [4] * 3, []], pa.list_(pa.int32()))):
        batch = pa.record_batch({"x": values})
        parts = list(words.small_batches(batch, "x", 5))
        assert [v for part in parts for v in part["x"].to_pylist()] == values.to_pylist()
        assert [part.num_rows for part in parts] == [3, 1, 2]


def test_best_and_total_scores_are_those_of_all_segmentations():
    vocabulary = pieces.load_pieces(piece_encoding.default_model())
    ids = {vocabulary.spelled[i]: i for _, own in vocabulary.keys.values() for i in own.tolist()}

    def all_scores(word):
        if not word:
            return [0.0]
        out = [vocabulary.scores[vocabulary.byte_ids[word[0]]] + s for s in all_scores(word[1:])]
        for k in range(1, len(word) + 1):
            if word[:k] in ids:
                out += [vocabulary.scores[ids[word[:k]]] + s for s in all_scores(word[k:])]
        return out

    spelled = [" the".encode(), " étion".encode(), b"x", b" aaaaaa"]
    data, offsets = np.frombuffer(b"".join(spelled), np.uint8), np.r_[0, np.cumsum([len(s) for s in spelled])]
    best, begins = pieces.best_pieces(data, offsets, vocabulary)
    total = pieces.total_likelihood(data, offsets, vocabulary)
    for i, word in enumerate(spelled):
        scores = np.array(all_scores(word))
        assert np.isclose(vocabulary.scores[best[begins[i] : begins[i + 1]]].sum(), scores.max())
        assert np.isclose(total[i], np.log(np.exp(scores).sum()))


def test_very_long_words(monkeypatch):
    vocabulary = pieces.load_pieces(piece_encoding.default_model())
    rng = random.Random(6)
    spelled = [b" " + b"a" * 700, " ".encode() + "".join(rng.choice("語は学the") for _ in range(900)).encode(), b" the", b"=" * 1500]
    data, offsets = np.frombuffer(b"".join(spelled), np.uint8), np.r_[0, np.cumsum([len(s) for s in spelled])]
    results = []
    for very_long, looked_up in ((1 << 20, pieces.LOOKED_UP), (3, pieces.LOOKED_UP), (3, 100)):
        monkeypatch.setattr(pieces, "VERY_LONG", very_long)
        monkeypatch.setattr(pieces, "LOOKED_UP", looked_up)
        results.append((*pieces.best_pieces(data, offsets, vocabulary), pieces.total_likelihood(data, offsets, vocabulary)))
    for best, begins, total in results[1:]:
        assert (best == results[0][0]).all() and (begins == results[0][1]).all()
        np.testing.assert_allclose(total, results[0][2])
    monkeypatch.undo()
    text = "a" * 600_000  # longer than a block of hashes
    encoded = piece_encoding.encode_column(pa.array([text, "b"]), vocabulary)
    assert piece_encoding.decode_column(encoded, vocabulary).to_pylist() == [text, "b"]


def after_spaces(words):
    spelled = [b" " + w.encode() for w in words]
    return np.frombuffer(b"".join(spelled), np.uint8), np.cumsum([0, *map(len, spelled)])


def test_likelihoods(docs):
    vocabulary = pieces.load_pieces(piece_encoding.default_model())
    found = {r["doc_id"]: r for r in lm_score.score_texts(docs, F.col("doc_id") % 2 == 0, vocabulary).collect()}
    tokens = {r["doc_id"]: re.findall(r"[^\x20\x09-\x0D]+", (r["text"] or "").translate(LOW)) + [None] for r in docs.collect()}
    counts = collections.Counter(w for i, own in tokens.items() if i % 2 == 0 for w in own)
    n, kinds = sum(counts.values()), len(counts)
    known, fitted = [w for w in counts if w is not None], vocabulary
    own_share = np.where(vocabulary.scores < 0, np.exp(vocabulary.scores), 0)
    for _ in range(2):  # scores follow how often the best cuts of the known words use each piece
        used = np.bincount(pieces.best_pieces(*after_spaces(known), fitted)[0], minlength=len(own_share))
        share = used / used.sum() + 0.01 * own_share / own_share.sum()
        fitted = fitted._replace(scores=np.log(np.maximum(share / share.sum(), 1e-30)))
    for i, own in tokens.items():
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (len(own), sum(w in counts for w in own), n)
        assert np.isclose(found[i]["base_score"], sum(np.log10((counts[w] + 0.5) / (n + 0.5 * (kinds + 1))) for w in own))
        cuts = np.exp(pieces.total_likelihood(*after_spaces(own[:-1]), fitted)) if own[:-1] else np.zeros(0)
        whole = np.array([max(counts[w] - 0.75, 0) for w in own[:-1]])
        chances = (whole + 0.75 * len(known) * cuts) / (n - counts[None])
        stops = (counts[None] + 0.5) / (n + 1)
        assert np.isclose(found[i]["score"], (np.log(chances).sum() + np.log(1 - stops) * len(cuts) + np.log(stops)) / np.log(10))


def test_held_out_texts_are_likely_when_their_words_are_known(spark):
    # Made-up words, which the vocabulary's own scores make very unlikely.
    rng = random.Random(3)
    words = ["".join(rng.choice(["zex", "quo", "wib", "try"]) for _ in range(4)) for _ in range(50)]
    rows = [(i, " ".join(rng.choices(words, k=60))) for i in range(40)] + [(40, "zexzexquotryquo"), (41, None), (42, "zex" * 400)]
    vocabulary = pieces.load_pieces(piece_encoding.default_model())
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in lm_score.score_texts(docs, F.col("doc_id") % 4 != 1, vocabulary).collect()}
    assert found.keys() == {i for i, _ in rows} and all(np.isfinite(r["score"]) for r in found.values())
    assert all(found[i]["score"] > 1.05 * found[i]["base_score"] for i in range(1, 40, 4))


def test_likelihoods_without_training_texts(spark):
    vocabulary = pieces.load_pieces(piece_encoding.default_model())
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id bigint, text string")
    found = {r["doc_id"]: r["score"] for r in lm_score.score_texts(docs, F.lit(False), vocabulary).collect()}
    spelled = pieces.total_likelihood(*after_spaces(["a", "b"]), vocabulary).sum() / np.log(10)
    assert found == {1: pytest.approx(spelled + 3 * np.log10(0.5)), 2: pytest.approx(np.log10(0.5))}


def test_range_coder_round_trip():
    rng = np.random.default_rng(4)
    for n in (0, 1, 3000, 600_000):
        symbols = np.minimum(rng.zipf(1.4, n), 9000)
        table = range_coder.frequencies(np.bincount(symbols, minlength=2))
        coded, states, marks = range_coder.encode(symbols, table)
        assert (range_coder.decode(coded, states, marks, n, table) == symbols).all()
        if n > 500_000:
            later = range_coder.decode(coded, states, marks, n, table, checkpoint=1)
            assert (later == symbols[n - len(later) :]).all() and 0 < len(later) < n


def test_token_files_hold_the_ids_of_whole_texts(spark, docs, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
    token_files.write_token_files(token_files.tokenize(docs, path), scratch)
    whole, start = Tokenizer.from_file(path), 0
    stored = {r["doc_id"]: r for r in token_files.read_token_files(spark, scratch).collect()}
    for r in docs.orderBy("doc_id").collect():
        ids = [*whole.encode(r["text"] or "", add_special_tokens=False).ids, token_files.END_ID]
        assert stored[r["doc_id"]]["start"] == start
        assert np.frombuffer(stored[r["doc_id"]]["ids"], np.uint32).tolist() == ids
        start += len(ids)


def test_url_rules_and_reputation(spark):
    urls = ["https://a.Example.NET/en/1?x", "http://b.net/x", "http://b.net", "https://c.org/fr/2#y", "x", None, "http://example.com/de/"]
    urls += [f"http://bad.example.com/en/{i}" for i in range(60)] + [f"http://good.example.com/en/{i}" for i in range(60)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    outcomes = pages.where("page_id >= 7").select("page_id", F.col("url").contains("bad").alias("bad"))
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.filter_urls(pages, outcomes).collect()}
    expected = [("example.net/en/", "allow"), ("net/", "block"), (None, "allow"), ("org/fr/", "allow"), (None, "allow"), (None, "allow"), ("example.com/de/", "block")]
    assert [found[i] for i in range(7)] == expected
    assert found[7] == (None, "block") and found[100] == (None, "allow")


def test_registered_domains(spark):
    hosts = {"a.b.co.uk": ("co.uk", "b.co.uk"), "co.uk": ("co.uk", "co.uk"), "uk": ("uk", "uk"), "": ("", "")}
    hosts |= {"x.example.net": ("net", "example.net"), "a.co.com": ("com", "co.com"), "b.de": ("de", "b.de")}
    frame = spark.createDataFrame([(h,) for h in hosts], "host string")
    assert {r[0]: (r[1], r[2]) for r in frame.select("host", *url_filter.suffix_and_domain(F.col("host"))).collect()} == hosts
    # Made-up outcomes: the bad pages of one site say little about another one.
    outcomes = spark.createDataFrame([(f"{s}.co.uk", s == "bad") for s in ("bad", "good", "fine") for _ in range(50)] + [("new.co.uk", None), ("www.bad.co.uk", None)], "host string, bad boolean")
    means = {r["host"]: r["mean"] for r in url_filter.host_reputation(outcomes).collect()}
    assert means["www.bad.co.uk"] > means["new.co.uk"] > means["good.co.uk"]


def test_beta_probabilities():
    from popweave.llm.stats import beta_cdf, binomial_tail

    cases = [(1, 1), (3, 7), (40, 2), (2, 900), (500, 520)]
    a, b = np.array(cases).T
    for x in (0.01, 0.3, 0.5, 0.97):
        np.testing.assert_allclose(beta_cdf(x, a, b), [1 - binomial_tail(i - 1, i + j - 1, x) for i, j in cases], atol=1e-11)


def test_a_hot_host_does_not_hide_bad_ones(spark):
    # Made-up outcomes: a tenth of 2000 hosts is bad throughout, the others hardly
    # ever; one more host has a third of all labels and their average share.
    hosts = [(f"h{i}.d{i}.com", 100, 100 if i % 10 == 0 else 5) for i in range(2000)]
    average = sum(h[2] for h in hosts) / 200_000
    judged = []
    for more in ([], [("hot.com", 100_000, round(100_000 * average))]):
        counts = spark.createDataFrame(hosts + more, "host string, n int, k int")
        outcomes = counts.select("host", "k", F.explode(F.sequence(F.lit(1), "n")).alias("i")).select("host", (F.col("i") <= F.col("k")).alias("bad"))
        found = url_filter.host_reputation(outcomes).where(F.col("bad_for_sure") > url_filter.SURENESS)
        judged.append({r["host"] for r in found.collect()})
    assert judged == [{h for h, _, k in hosts if k == 100}] * 2


def test_licenses_are_found_and_inherited(spark):
    files = [
        ("a/LICENSE", "Released under the MIT License."),
        ("a/b/x.txt", "Some text.\nLicensed under the Apache License, Version 2.0."),
        ("a/b/y.txt", "nothing here"),
        ("a/c/z.txt", None),
        ("d/z.txt", ""),
        (None, "x"),
    ]
    frame = spark.createDataFrame(files, "path string, text string").withColumns({"given": F.lit(1), "file": F.lit(2), "above": F.lit(3)})
    found = {r["path"]: (r["license"], r["origin"]) for r in licenses.inherit_licenses(licenses.find_notices(frame)).collect()}
    assert found == {
        "a/LICENSE": ("MIT", "own"),
        "a/b/x.txt": ("Apache-2.0", "own"),
        "a/b/y.txt": ("Apache-2.0", "folder"),
        "a/c/z.txt": ("MIT", "folder"),
        "d/z.txt": (None, None),
        None: (None, None),
    }


def test_usual_notices_are_found(spark):
    gnu = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version."""
    mozilla = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""
    notices = [
        ("GPL-3.0", gnu.format(3)),
        ("GPL-2.0", gnu.format(2)),
        ("MPL-2.0", mozilla),
        ("MIT", "MIT License"),
        ("Apache-2.0", "Apache License"),
        ("MIT", "// SPDX-License-Identifier: MIT"),
        ("GPL-2.0", "// SPDX-License-Identifier: GPL-2.0-only"),
        (None, "// SPDX-License-Identifier: Zlib"),
        ("MIT", "Copyright 2020 by the authors of this page. Released under the MIT License."),
        (None, "You can read the terms of the offer in the file of the program"),
        (None, "The article compares the MIT License with older ones."),
        (None, "<p>Many projects moved from the GNU General Public License, version 2 to something else</p>"),
        ("MIT", "<p>Words before it</p><footer>Released under the MIT License</footer>"),
        ("Apache-2.0", "A long story first. This project is licensed under the Apache License, Version 2.0. And more of it"),
        ("MIT", "Author: somebody\nLicense: MIT License\nSize: large"),
    ]
    whole = [(name, text) for name, text in licenses.license_texts() if len(text) > 1000]
    expected = notices + whole + [(name, f"Some page\n{text}\nand more words " * 2) for name, text in notices[:4]]
    others = [(None, text) for text in made_up_texts(200)]
    frame = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(expected + others)], "id int, text string")
    found = {r["id"]: r["license"] for r in licenses.find_notices(frame).collect()}
    assert [(found[i], text[:60]) for i, (_, text) in enumerate(expected + others)] == [(name, text[:60]) for name, text in expected + others]
