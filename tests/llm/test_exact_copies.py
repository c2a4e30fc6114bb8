"""Exact copies against a plain comparison of texts, on small made-up rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from popweave.llm import exact_copies

LOW = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def made_up_rows():
    rng = random.Random(5)
    texts = [None, "", "", "a", "A", "É", "é", "ab" * 40, "AB" * 40, "ab" * 40 + "c", "a\x00b", " a", "a ", "\n"]
    for length in (7, 8, 9, 15, 16, 17, 24, 100, 1000):  # around the ends of blocks of 8 bytes
        text = "".join(rng.choice("xyZé") for _ in range(length))
        texts += [text, text.upper().replace("É", "é"), text + "x", text[:-1], text[:-1] + "y", text]
    rows = [(i, t) for i, t in enumerate(texts)]
    # Repeated rows, one id with two texts, and rows without an id.
    return rows + [(3, "a"), (3, "a"), (3, "b"), (None, "b"), (None, "b"), (None, "only here"), (None, "x" * 50)]


def plain_copies(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault((text or "").translate(LOW), []).append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        sha = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, keep, len(ids), sha) for i in ids]
    return sorted(out, key=repr)


@pytest.mark.parametrize("key_of", [F.xxhash64, lambda c: F.crc32(c) % 3], ids=["keys", "keys that many blocks share"])
def test_groups_are_those_of_equal_texts(spark, key_of):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id bigint, text string, name string, row int")
    found = exact_copies.find_copies(docs, size=8, key_of=key_of).collect()
    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found], key=repr) == plain_copies(rows)
    kept = [r for r in found if r.kept]
    assert len(kept) == len({r.text_sha256 for r in kept}) == len({r.text_sha256 for r in found})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_whole_blocks_and_no_rows(spark, tmp_path):
    rows = [(i, t) for i, t in enumerate(["w" * 9000, "W" * 9000, "w" * 8999 + "v", "w" * 4096])]
    spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'en' lang", "'s' source", "1L n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    found = exact_copies.exact_copies(spark, str(tmp_path))
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found.collect()) == plain_copies(rows)
    assert exact_copies.find_copies(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
