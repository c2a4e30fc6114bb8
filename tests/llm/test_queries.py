"""The queries over whole tables: every column against a plain version, on small
made-up tables."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from popweave.llm import decontaminate, language_id, lm_score, piece_encoding, pieces, quality_model, quality_rules, token_files, url_filter
from tests.llm.test_operators import ODD, plain_passages

SYLLABLES = {"aa": ["ki", "lo", "mu", "ta"], "bb": ["zex", "try", "quo", "wib"]}  # two made-up languages


def prose(rng, lang, n=80):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(4)) for _ in range(n))


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    """A folder of tables, their documents by id and their benchmark items."""
    rng, folder = random.Random(8), tmp_path_factory.mktemp("tables")
    docs = [(i, prose(rng, lang), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    docs = [(i, text.replace(" ", " ## ") if i % 5 == 3 else text, lang) for i, text, lang in docs]  # made-up junk
    items = [(1, " ".join(docs[4][1].split()[10:30]).upper()), (20, " ".join(docs[4][1].split()[40:45])), (3, None), (4, prose(rng, "aa", 20))]
    docs += [(200 + i, text, None) for i, text in enumerate(ODD)]
    docs += [(300, docs[0][1], "aa"), (301, docs[2][1] + " end", "bb")]  # a copy and a near copy
    write = lambda name, **columns: pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    ids, texts, langs = (list(c) for c in zip(*docs))
    write("documents", doc_id=ids, text=texts, lang=langs, source=["s"] * len(ids), n_chars=[len(t or "") for t in texts])
    write("labels", doc_id=ids[:120], quality=pa.array([int(i % 5 != 3) for i in range(120)], pa.int32()), toxic=pa.array([0] * 120, pa.int32()))
    write("benchmark", item_id=[i for i, _ in items], text=[t for _, t in items])
    write("pages", page_id=ids, url=[f"http://h{i % 5}.example.com/en/{i}" if i % 7 else None for i in ids], html=texts)
    return str(folder), dict(zip(ids, texts)), items


def held_out(doc_id, folds, fold):
    return zlib.crc32(str(doc_id).encode()) % folds == fold


def test_languages(spark, tables):
    folder, texts, _ = tables
    found = {r.doc_id: r for r in language_id.language_id(spark, folder).collect()}
    assert found.keys() == texts.keys()
    assert all(r.held_out == held_out(i, 4, 2) and 0 <= r.score <= 1 for i, r in found.items())
    assert [found[i].lang_pred for i in range(120)] == ["aa", "bb"] * 60
    assert {found[i].lang_pred for i in (200, 201, 202)} == {"und"}


def test_quality(spark, tables):
    folder, texts, _ = tables
    found = {r.doc_id: r for r in quality_model.quality_scores(spark, folder).collect()}
    assert found.keys() == texts.keys()
    assert all(r.held_out == held_out(i, 5, 0) and r.predicted == int(r.score >= 0.3) for i, r in found.items())
    assert all(found[i].predicted == int(i % 5 != 3) for i in range(120) if found[i].held_out)


def test_contamination(spark, tables):
    folder, texts, items = tables
    digest = lambda ids: hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
    expected = [(i, n, hit, len(ids), digest(ids), hit > 0) for i, n, hit, ids in plain_passages(texts.items(), items)]
    found = sorted([tuple(r) for r in decontaminate.decontamination(spark, folder).collect()], key=repr)
    assert found == expected and [r[0] for r in found if r[5]] == [4]


def test_rules(spark, tables):
    folder, texts, _ = tables
    found = {r.doc_id: r for r in quality_rules.quality_rules(spark, folder).collect()}
    assert found.keys() == texts.keys()
    for i, r in found.items():
        assert r.n_words == len((texts[i] or "").split()) and r.n_symbols == sum((texts[i] or "").count(c) for c in "#*$%&|<>")
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert all(found[i].kept for i in range(120) if i % 5 != 3)


def test_urls(spark, tables):
    folder, texts, _ = tables
    found = {r.page_id: r for r in url_filter.url_filter(spark, folder).collect()}
    assert found.keys() == texts.keys()
    for i, r in found.items():
        assert (r.host, r.path, r.rule) == ((f"h{i % 5}.example.com", f"/en/{i}", None) if i % 7 else ("", "", None))
    assert found[1].verdict == "allow" and found[3].verdict == "block"  # all labelled pages of the second host are bad


def test_token_ids(spark, tables):
    folder, texts, _ = tables
    tokenizer, start = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)), 0
    found = {r.doc_id: r for r in token_files.token_files(spark, folder).collect()}
    assert found.keys() == texts.keys()
    for i in sorted(texts):
        ids = np.array([*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, token_files.END_ID], "<u4")
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_likelihoods_learn_from_four_fifths(spark, tables):
    folder, texts, _ = tables
    found = {r.doc_id: r for r in lm_score.lm_scores(spark, folder).collect()}
    known = {w for i, t in texts.items() if not held_out(i, 5, 1) for w in (t or "").lower().split()}
    for i, r in found.items():
        own = (texts[i] or "").lower().split()
        assert (r.held_out, r.n_tokens, r.n_known) == (held_out(i, 5, 1), len(own) + 1, sum(w in known for w in own) + 1)
    assert found.keys() == texts.keys() and len({r.train_tokens for r in found.values()}) == 1


def test_pipeline_keeps_clean_texts_once(spark, tables):
    folder, texts, _ = tables
    out = corpus_pipeline.run(spark, folder).toArrow()
    vocabulary = pieces.load_pieces(piece_encoding.default_model())
    kept = dict(zip(out["doc_id"].to_pylist(), piece_encoding.decode_column(out["pieces"].combine_chunks(), vocabulary).to_pylist()))
    assert all(text == texts[i] for i, text in kept.items())
    clean = {i for i in range(120) if i % 5 != 3 and i != 4}
    assert clean <= kept.keys() and not kept.keys() & {4, 200, 201, 202, 300, 301}
