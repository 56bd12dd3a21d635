"""The manifest against a tree that is built plainly, row by row."""

import hashlib

from pyspark.sql import functions as F

from moteflow.llm.manifest import dataset_manifest

FIELDS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, at int, size int, node string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([digest("".join(last[i:i + 3])) for i in range(0, len(last), 3)])
    return levels


def beside(levels, at):
    for nodes in levels[:-1]:
        start = at - at % 3
        yield "".join(nodes[start:at]), "".join(nodes[at + 1:start + 3])
        at //= 3


def expected(rows):
    """Sorted (doc_id, leaf, subroot, root, proof, folded root) of ``(doc_id, source, text, text now)`` rows."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    for members in groups.values():
        members.sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:3])))
    trees = {name: tree([leaf(*r[:3]) for r in groups[name]]) for name in names}
    top = tree([trees[name][-1][0] for name in names])
    out = []
    for number, name in enumerate(names):
        for at, row in enumerate(groups[name]):
            path = [*beside(trees[name], at), *beside(top, number)]
            node = leaf(row[0], row[1], row[3])
            for before, after in path:
                node = digest(before + node + after)
            out.append((row[0], leaf(*row[:3]), trees[name][-1][0], top[-1][0], digest("".join(a + b for a, b in path)), node))
    return sorted(out, key=str)


def manifest(spark, rows):
    docs = spark.createDataFrame([(*r[:3], 1, 2, "x") for r in rows], SCHEMA)
    now = F.regexp_replace("text", "\n", "")
    found = dataset_manifest(docs.withColumn("now", now), FIELDS, received={"text": "now"}).collect()
    assert all(r.verified == (r.folded_root == r.root) for r in found)
    return sorted((tuple(r)[:6] for r in found), key=str)


def with_now(rows):
    return [(*r, None if r[2] is None else r[2].replace("\n", "")) for r in rows]


def test_a_group_of_several_arrays_sparse_and_negative_keys(spark):
    rows = [(i * 7919 - 9_000_000 if i % 3 else -i, "many" if i % 4 else f"s{i % 36}", f"text\n{i}" if i % 5 else f"é{i}") for i in range(3000)]
    rows = list({r[0]: r for r in rows}.values())
    assert manifest(spark, rows) == expected(with_now(rows))


def test_nulls_repeated_keys_and_equal_rows(spark):
    rows = [(i % 40, None if i % 7 == 0 else "é" if i % 2 else "z", None if i % 11 == 0 else f"t\n{i % 60}") for i in range(400)]
    rows += [(None, "z", "no key"), (None, "z", "no key"), (None, None, None), (5, "alone", ""), (1 << 62, "z", "x" * 100_000)]
    assert manifest(spark, rows) == expected(with_now(rows))


def test_one_row_and_none(spark):
    assert manifest(spark, [(3, "a", "b")]) == expected([(3, "a", "b", "b")])
    assert manifest(spark, []) == []
