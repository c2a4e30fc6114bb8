"""Near-duplicate links against a comparison of all pairs, on small made-up texts
with null, repeated and clashing ids."""

import random
import re

import pytest

from popweave.llm import near_duplicates

SCHEMA = "doc_id bigint, text string, node string, row int"


def made_up_rows():
    rng = random.Random(9)
    prose = lambda n: " ".join("".join(rng.choice(["ka", "lo", "mi", "tu"]) for _ in range(3)) for _ in range(n))
    changed = lambda text, word: " ".join([*text.split()[:-1], word])
    first, second, third, lone = (prose(60) for _ in range(4))
    rows = [(None, changed(first, "a")), (1, first), (2, changed(first, "b"))]  # near copies, one without an id
    rows += [(7, second), (7, lone), (5, changed(second, "c"))]  # one id with two texts, one of them a near copy
    rows += [(9, third), (9, third), (9, third)]  # equal rows
    rows += [(0, None), (None, None), (0, ""), (None, " . "), (0, "!")]  # no words
    rows += [(20 + i, changed(first, f"w{i}")) for i in range(20)] + [(50, "two words"), (51, "Two, words!"), (52, "other words")]
    return rows


def runs(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_links(rows):
    sets = [runs(t) for _, t in rows]
    linked = lambda a, b: len(a & b) >= 0.8 * len(a | b) and bool(a)
    near = [[j for j, b in enumerate(sets) if j != i and linked(a, b)] for i, a in enumerate(sets)]
    groups = list(range(len(rows)))
    for _ in rows:
        groups = [min([groups[i], *[groups[j] for j in near[i]]]) for i in range(len(rows))]
    return near, groups


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_CLASSES, 4], ids=["whole buckets", "buckets dealt into blocks"])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_CLASSES", block)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x", i) for i, r in enumerate(rows)], SCHEMA)
    near, groups = plain_links(rows)
    least = lambda ids: min((i for i in ids if i is not None), default=None)
    expected = [(r[0], least(rows[j][0] for j in range(len(rows)) if groups[j] == g), len(n)) for r, g, n in zip(rows, groups, near)]
    found = near_duplicates.link_documents(docs).collect()
    assert sorted([(r.doc_id, r.class_id, r.n_links) for r in found], key=repr) == sorted(expected, key=repr)
    assert sum(r.kept for r in found) == len(set(groups))

    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    stayed = {r.row for r in kept.collect()}
    assert sorted(groups[i] for i in stayed) == sorted(set(groups))
    assert 4 in stayed  # has its id in common with a near copy only
