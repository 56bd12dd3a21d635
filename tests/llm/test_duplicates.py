"""Duplicate removal against plain comparisons of all pairs."""

import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import texts

from moteflow.llm import lines
from moteflow.llm.lines import without_repeated_lines
from moteflow.llm.near import distinct_documents, near_duplicates
from moteflow.llm.passages import without_repeats
from moteflow.session import checkpoint_root


def shingles(words, length):
    if len(words) < length:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + length]) for i in range(len(words) - length + 1)}


def alike(a, b):
    return bool(a and b) and 100 * len(a & b) >= 80 * len(a | b)


def components(sets):
    label = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if label[b] < label[a] and alike(sets[a], sets[b]):
                    label[a], changed = label[b], True
    return label


def test_near_duplicates_equal_all_pairs(spark):
    rows = texts.copies()
    sets = {k: shingles([w.lower() for w in texts.words(t)], 2) for k, t in rows}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(texts.frame(spark, rows), 2).collect()}
    assert found == {k: (len(sets[k]), c) for k, c in components(sets).items()}


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(texts.frame(spark, []), 2).count() == 0


def test_distinct_documents_keep_texts_without_words(spark):
    docs = texts.frame(spark, [(1, "a b c"), (2, "a b c"), (3, None), (4, "")])
    kept = distinct_documents(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 3, 4}


def test_distinct_documents_with_null_and_repeated_keys(spark):
    rows = [(None, "only here"), (None, "a b c"), (1, "a b c"), (2, "d e f"), (2, "d e f"), (2, "g h i"), (None, "j k"), (None, "j k")]
    kept = distinct_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter([(None, "only here"), (1, "a b c"), (2, "d e f"), (2, "g h i"), (None, "j k")])


def test_lines_with_one_changed_word_match(spark):
    first = "one two three four five six seven eight nine"
    docs = texts.frame(spark, [(1, first), (2, first.replace("five", "other")), (3, "one two three four")])
    kept = {r.doc_id: r.kept_text for r in without_repeated_lines(docs, width_bits=20).collect()}
    assert kept == {1: first, 2: "", 3: "one two three four"}


def test_lines_equal_a_scan_in_order(spark):
    rows, seen, expected = texts.copies(seed=4), [], {}
    for k, text in rows:
        kept = []
        for line in (text or "").split("\n"):
            found = set(texts.words(line))
            if not any(alike(found, s) for s in seen):
                kept.append(line)
            seen.append(found)
        expected[k] = "\n".join(kept)
    found = without_repeated_lines(texts.frame(spark, rows), width_bits=20)
    assert {r.doc_id: r.kept_text for r in found.collect()} == expected


class Everything:
    """Knows all parts as ones that may occur elsewhere."""

    def level(self, keys):
        return np.ones(len(keys), np.int8)


def passed_on(found, frequent):
    """The parts that each line is looked up by."""
    return [set(parts) for parts in lines._matchable(pa.array(found, pa.large_string()), frequent)[-2].to_pylist()]


def test_lines_that_match_share_a_part():
    rng = random.Random(8)
    for size in [*range(1, 40), 90, 400] * 8:
        a = [f"w{rng.randrange(10 ** 9)}" for _ in range(size)]
        b = list(a)
        for _ in range(size):
            changed = list(b)
            where = rng.randrange(len(b))
            changed[where:where + rng.choice((0, 1))] = rng.choice(([], [f"w{rng.randrange(10 ** 9)}"]))
            b = changed if alike(set(a), set(changed)) else b
        first, second = passed_on([" ".join(a), " ".join(b)], Everything())
        assert first & second, (a, b)


def test_unlike_lines_of_the_same_words_are_seldom_compared():
    rng = random.Random(9)
    found = [" ".join(f"w{rng.randrange(2000)}" for _ in range(40)) for _ in range(1000)]
    shared = Counter(part for parts in passed_on(found, Everything()) for part in parts)
    assert sum(n * (n - 1) // 2 for n in shared.values()) < 3 * len(found)


def test_parts_of_a_single_line_are_not_joined(spark, monkeypatch):
    # Every part looks repeated, as on input with many more parts than the sketch has counters.
    monkeypatch.setattr(lines, "LEVELS", (1, 64, 1024))
    joined, write = [], lines.WorkTables.write

    def watched(work, name, *parts):
        table = write(work, name, *parts)
        if table.columns == ["part", "mine"]:
            joined.extend(r.part for r in table.collect())
        return table

    monkeypatch.setattr(lines.WorkTables, "write", watched)
    first = "one two three four five six seven eight nine"
    docs = texts.frame(spark, [(1, first), (2, first.replace("five", "other")), (3, "a line that nothing else is like")])
    kept = {r.doc_id: r.kept_text for r in without_repeated_lines(docs, width_bits=20).collect()}
    assert kept == {1: first, 2: "", 3: "a line that nothing else is like"}
    assert set(Counter(joined).values()) == {2}


def test_line_dedup_keeps_no_table_but_its_result(spark):
    def tables():
        return {path.parent for path in Path(urlparse(checkpoint_root(spark)).path).rglob("part-*.parquet")}

    before, rows = tables(), texts.copies(seed=6)
    found = without_repeated_lines(texts.frame(spark, rows), width_bits=20)
    assert found.count() == len(rows)
    # The sketch of common parts, and the numbers of the lines to remove.
    assert len(tables() - before) == 2


def test_passages_equal_counting_all_windows(spark):
    rows, length = texts.copies(seed=5), 6
    split = {k: texts.words(t) for k, t in rows}
    counts = Counter(tuple(w[i:i + length]) for w in split.values() for i in range(len(w) - length + 1))
    expected = {}
    for k, w in split.items():
        gone = {i + j for i in range(len(w) - length + 1) if counts[tuple(w[i:i + length])] > 1 for j in range(length)}
        expected[k] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    for bits in (12, 24):  # a sketch far too small only makes more windows be grouped
        found = without_repeats(texts.frame(spark, rows), window=length, width_bits=bits)
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found.collect()} == expected
