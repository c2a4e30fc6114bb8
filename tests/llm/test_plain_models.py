"""Code lengths and licence similarities against plain versions of their formulas."""

import collections
import math
import re

import pyarrow as pa
import pytest

from popweave.llm import language_id, licenses
from tests.llm.test_operators import ODD, made_up_texts


def letters(text):
    """Lower-case letters with single spaces between the words, after three spaces."""
    data = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in (text or "").lower().encode())
    return b"   " + re.sub(b" +", b" ", data).lstrip(b" ")


def followers(texts):
    """What followed each context of up to three bytes, and how often."""
    seen = collections.defaultdict(collections.Counter)
    for data in map(letters, texts):
        for at in range(3, len(data)):
            for size in range(4):
                seen[data[at - size : at]][data[at]] += 1
    return seen


def bits(seen, context, byte):
    after = seen.get(context, {})
    total, kinds = sum(after.values()), len(after)
    if byte in after:
        return math.log2((total + kinds) / after[byte])
    escape = math.log2((total + kinds) / kinds) if total else 0.0
    return escape + (bits(seen, context[1:], byte) if context else 8.0)


def test_code_lengths(spark):
    # Made-up languages; texts that end or start with spaces lie side by side.
    training = {"aa": made_up_texts(4), "bb": ["zébra kilo mu ", " xé zé, mu-mu"], "cc": ["语言 模型 a"]}
    rows = [(i, text, lang) for lang, texts in training.items() for i, text in enumerate(texts)]
    trees = language_id.learn_trees(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert trees.languages == list(training)
    texts = [*ODD, *made_up_texts(3, seed=5), "kilo ", "  kilo", "mu zébra", "语言 qq", "?", "? a"]
    found = language_id.code_lengths(pa.array(texts), trees)
    for i, lang in enumerate(training):
        seen = followers(training[lang])
        plain = [sum(bits(seen, data[at - 3 : at], data[at]) for at in range(3, len(data))) for data in map(letters, texts)]
        assert found[:, i].tolist() == pytest.approx(plain, abs=1e-6)


def test_similarity_is_the_cosine_of_weighted_words(spark):
    split = lambda text: re.findall(r"[a-z0-9]+", text.lower())
    headers = [(name, split(text)) for name, text in licenses.HEADERS]
    changed = [[f"other{k}" if k % 11 == 5 else word for k, word in enumerate(header)] for _, header in headers]
    texts = [*map(" ".join, changed), *made_up_texts(20)]
    frequency = collections.Counter(word for text in texts for word in set(split(text)))
    unknown = len(texts) / licenses.RAREST
    weighted = lambda text: {w: n * math.log((len(texts) + 2) / (frequency.get(w, unknown) + 1)) for w, n in collections.Counter(text).items()}
    frame = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = {r["id"]: (r["license"], r["similarity"]) for r in licenses.find_notices(frame).collect()}
    for i, (name, header) in enumerate(headers):
        a, b = weighted(changed[i]), weighted(header)
        cosine = sum(a[w] * b.get(w, 0) for w in a) / math.hypot(*a.values()) / math.hypot(*b.values())
        assert found[i] == (name, pytest.approx(cosine)), name
    assert all(found[i][0] is None for i in range(len(headers), len(texts)))
