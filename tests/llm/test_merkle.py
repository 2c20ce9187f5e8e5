"""The manifest against a plain tree, and what a changed document does to its proof."""

from __future__ import annotations

from hashlib import sha256

from tagroll.llm.merkle import verified_documents

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, received string, tree int, pos string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """The top node, and for each node the siblings on its way up."""
    ways = [([], k) for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        ways = [(way + [runs[k // 16][:k % 16], runs[k // 16][k % 16 + 1:]], k // 16) for way, k in ways]
        nodes = [digest("".join(r)) for r in runs]
    return (nodes or [None])[0], [way for way, _ in ways]


def manifest(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: sorted(((r[0] is not None, r[0] or 0, leaf(r[:5])) for r in rows if r[1] == s)) for s in sources}
    trees = {s: tree([x for _, _, x in leaves[s]]) for s in sources}
    root, ways = tree([trees[s][0] for s in sources])
    return sorted((str(i if there else None), x, trees[s][0], root, digest("".join(n for part in own + way for n in part)))
                  for s, way in zip(sources, ways) for (there, i, x), own in zip(leaves[s], trees[s][1]))


def check(spark, rows):
    docs = spark.createDataFrame([(*r, r[4], 1, "x") for r in rows], SCHEMA)
    found = verified_documents(docs, {"text": "received"}).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == manifest(rows)
    assert all(r.verified and r.folded_root == r.root for r in found)


def test_trees_of_all_heights(spark):
    sizes = {"a": 1, "b": 2, "é": 16, "B": 17, "": 256, "long": 300, None: 33} | {f"s{k}": 1 for k in range(14)}
    rows = [(i * 7 % 1000, s, "en" if i % 3 else None, i, f"text {i} ü" if i % 5 else None) for s, n in sizes.items() for i in range(n)]
    check(spark, rows)


def test_a_tree_of_more_than_two_stored_levels(spark):
    check(spark, [(i, "one", "en", 1, "") for i in range(4200)])


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    check(spark, [(1, "a", "en", 1, "same")] * 20 + [(None, None, None, None, None)] * 3 + [(None, "a", "en", 0, "x" * 100_000), (1, "a", "de", 1, "other")])
    check(spark, [(5, "a", "en", 1, "alone")])
    check(spark, [])


def test_only_changed_documents_fail(spark):
    rows = [(i, f"s{i % 3}", "en", 4, "Text", "Text" if i % 4 else "text", 0, "") for i in range(100)]
    found = verified_documents(spark.createDataFrame(rows, SCHEMA), {"text": "received"}).collect()
    assert all(r.verified == (r.doc_id % 4 > 0) for r in found) and len({r.root for r in found}) == 1
