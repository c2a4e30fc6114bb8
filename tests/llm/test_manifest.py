"""The manifest against a plain Merkle tree, on small made-up documents."""

import hashlib
import zlib

from popweave.llm import manifest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row[0], row[3], row[2], row[4], text]
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes):
    """The root over some nodes, and each node's siblings: a (before, after) pair a level."""
    paths, spans = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, wider = [], []
        for at in range(0, len(nodes), 3):
            run = nodes[at : at + 3]
            for k in range(len(run)):
                for i in spans[at + k]:
                    paths[i].append(("".join(run[:k]), "".join(run[k + 1 :])))
            parents.append(sha(*run))
            wider.append([i for s in spans[at : at + 3] for i in s])
        nodes, spans = parents, wider
    return nodes[0], paths


def plain_manifest(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row[3], []).append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted(by_source[source], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[1])))
        trees.append((own, *climb([leaf(r, r[1]) for r in own])))
    root, above = climb([t[1] for t in trees])
    out = []
    for (own, subroot, below), top in zip(trees, above):
        for row, path in zip(own, below):
            path = path + top
            even = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0
            node = leaf(row, row[1].replace("\n", "") if even and row[1] is not None else row[1])
            for before, after in path:
                node = sha(before, node, after)
            proof = sha(*[s for level in path for s in level])
            out.append((row[0], leaf(row, row[1]), subroot, root, proof, node, node == root))
    return sorted(out, key=repr)


def written(spark, rows, folder):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA + ", node string, place int")
    docs.write.parquet(f"{folder}/documents.parquet")
    return sorted(map(tuple, manifest.dataset_manifest(spark, str(folder)).collect()), key=repr)


def test_proofs_lead_to_the_root_unless_the_text_changed(spark, tmp_path):
    rows = [(i * 7 % 1000, f"line {i}\nnext" if i % 3 else f"line {i}", "en", s, i) for s, n in (("hot", 28), ("b", 9), ("ü", 3), ("z", 1), ("B", 2)) for i in range(n)]
    rows += [(5, None, None, None, None), (None, "\n", "en", None, 1), (5, "", "", "", 0), (8, "x\ny", "en", "hot", 3), (8, "x\ny", "en", "hot", 3)]
    expected = plain_manifest(rows)
    assert written(spark, rows, tmp_path / "many") == expected
    assert {r[-1] for r in expected} == {True, False}


def test_one_row_is_its_own_root(spark, tmp_path):
    rows = [(3, "a\nb", "en", "s", 3)]
    found = written(spark, rows, tmp_path / "one")
    assert found == plain_manifest(rows)
    assert found[0][1] == found[0][2] == found[0][3]


def test_no_rows_have_no_root(spark, tmp_path):
    assert written(spark, [], tmp_path / "none") == []
