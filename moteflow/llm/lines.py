"""Remove lines that are the same as, or nearly the same as, an earlier line.

A line is the set of its words.  Two lines match if their sets are at least
80 % alike, which an exact similarity join finds.  The words of a line are
dealt into cells by the leading bits of their hashes, and the words in a cell
are one part of the line.  Every word in which two lines differ changes one
cell, so lines with more parts than such words have a part in common, and the
first few parts of a line, from rare to common, are enough to find it.  Parts
of two and more words hardly ever meet by chance, however large the corpus.
Sizes and the parities of the words' hashes rule out most other pairs before
the sets are compared.

How common a part is comes from a count-min sketch; any order gives the same
matches, a good one only makes fewer candidates.  A part that the sketch knows
to be unique has no partner and is never passed on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from moteflow.llm.batches import WorkTables, add_from_text, read_table, rows_from_text
from moteflow.llm.sketch import Frequent, count_keys
from moteflow.llm.words import line_ranges, mix, shared, split_words, word_hashes

PERCENT = 80
# Words in a cell, on average, at most: fewer make parts that unlike lines share by chance, more leave long lines few rare parts.
CELL_WORDS = 3
# Counts that separate rare from common parts.
LEVELS = (2, 64, 1024)
SKETCH_BITS = 26
# Parts that reach this level may join many lines.
COMMON_LEVEL = 2
# Lines and rows whose sets are needed are marked by so many bits of their hash; a few others are read as well.
MARK_BITS = 24
PARITIES = ("low", "high")
# Shares of lines and parts that are shuffled one after the other; a power of two.
SLICES = 4


def _level(size: np.ndarray) -> np.ndarray:
    """Leading bits that deal sets of these sizes into cells of about ``CELL_WORDS`` words or fewer."""
    return np.ceil(np.log2(np.maximum(size / CELL_WORDS, 1))).astype(np.int64)


def _parts(words: np.ndarray, start: np.ndarray, size: np.ndarray) -> Iterator[tuple]:
    """Parts of each set: line, hash and number of words, in order of lines, one level of cells after the other.

    A set is dealt at the levels of all smaller sets that can match it, at its
    own, and on to the first one where it has more parts than words that may
    differ.  Of two sets that match, one has enough parts at a level that both
    are dealt at.
    """
    line_of, mixed = np.repeat(np.arange(len(size)), size), mix(words, 5)
    level, own, differ = _level(-(-size * PERCENT // 100)), _level(size), _most_different(size)
    dealt = np.ones(len(size), bool)
    while dealt.any():
        chosen = np.flatnonzero(dealt[line_of])
        line = line_of[chosen]
        bits = level[line]
        cell = np.where(bits > 0, words[chosen] >> np.minimum(64 - bits, 63).astype(np.uint64), np.uint64(0))
        new = np.ones(len(chosen), bool)
        new[1:] = (cell[1:] != cell[:-1]) | (line[1:] != line[:-1])
        first = np.flatnonzero(new)
        line = line[first]
        yield line, mix(np.add.reduceat(mixed[chosen], first) + level[line].astype(np.uint64), 6), np.diff(np.append(first, len(chosen)))
        dealt &= (level < own) | (np.bincount(line, minlength=len(size)) <= differ)
        level += 1


def _most_different(size: np.ndarray) -> np.ndarray:
    """In how many words sets of these sizes can differ from one that matches."""
    return (size + size * 100 // PERCENT) * (100 - PERCENT) // (100 + PERCENT)


def _all_parts(texts: pa.Array) -> np.ndarray:
    *_, words, start, size = _line_sets(texts)
    return np.concatenate([words[:0], *[part for _, part, _ in _parts(words, start, size)]])


def _parities(words: np.ndarray, start: np.ndarray) -> list[pa.Array]:
    """128 bits for each set: every word flips one, so sets differ in at least as many words as bits."""
    bit = mix(words, 21) >> np.uint64(57)
    flips = np.uint64(1) << (bit & np.uint64(63))
    return [pa.array(np.bitwise_xor.reduceat(np.where(bit >> np.uint64(6) == half, flips, np.uint64(0)), start).view(np.int64))
            for half in (0, 1)]


def _order(values: np.ndarray, line: np.ndarray) -> np.ndarray:
    """Order by line, then by value."""
    order = np.argsort(values)
    line = line[order]
    # Short integers are sorted in one pass over their bytes.
    return order[np.argsort(line.astype(np.uint16) if len(line) and line.max() < 1 << 16 else line, kind="stable")]


def _line_sets(texts: pa.Array) -> tuple:
    """Text, number and identity of each line with words, and its set: sorted words, start and size."""
    found = split_words(texts)
    begin, _, text_of = line_ranges(found.data, found.edges)
    number = np.arange(len(begin)) - np.searchsorted(text_of, text_of)
    line_of = np.repeat(np.arange(len(begin)), np.diff(np.append(np.searchsorted(found.start, begin), len(found.start))))
    words = word_hashes(found)
    order = _order(words, line_of)
    words, line_of = words[order], line_of[order]
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (line_of[1:] != line_of[:-1])
    words, line_of = words[new], line_of[new]
    lines, start, size = np.unique(line_of, return_index=True, return_counts=True)
    identity = np.add.reduceat(mix(words, 9), start) if len(start) else words
    return text_of[lines], number[lines], identity, words, start, size


def _matchable(texts: pa.Array, frequent: Frequent) -> tuple:
    """Lines with a part among their first ones that may occur elsewhere; equal lines always have one.

    Gives the text, number, identity, size and parities of each, the rare ones of these parts, and the common ones.
    """
    text_of, number, identity, words, start, size = _line_sets(texts)
    differ, lines, keys, levels = _most_different(size), [text_of[:0]], [words[:0]], [np.zeros(0, np.int8)]
    for line, part, n_words in _parts(words, start, size):
        common = frequent.level(part)
        # From rare to common, then those of several words first.
        rank = (common.astype(np.uint64) << np.uint64(60)) | ((n_words == 1).astype(np.uint64) << np.uint64(59)) | (part >> np.uint64(5))
        order = _order(rank, line)
        first = np.flatnonzero(np.diff(line, prepend=-1))
        place = np.arange(len(line)) - np.repeat(first, np.diff(np.append(first, len(line))))
        key = order[(common[order] > 0) & (place <= differ[line])]
        lines.append(line[key])
        keys.append(part[key])
        levels.append(common[key])
    line = np.concatenate(lines)
    order = np.argsort(line, kind="stable")
    line, part, common = line[order], np.concatenate(keys)[order], np.concatenate(levels)[order] >= COMMON_LEVEL
    kept = np.bincount(line, minlength=len(size)) > 0

    def lists(chosen: np.ndarray) -> pa.Array:
        edges = np.cumsum(np.bincount(line[chosen], minlength=len(size))[kept])
        return pa.ListArray.from_arrays(np.concatenate([[0], edges]).astype(np.int32), pa.array(part[chosen].view(np.int64)))

    parities = _parities(words, start) if len(start) else [pa.array([], pa.int64())] * 2
    return (text_of[kept], pa.array(number[kept].astype(np.int32)), pa.array(identity[kept].view(np.int64)),
            pa.array(size[kept].astype(np.int32)), *[p.filter(pa.array(kept)) for p in parities],
            lists(~common), lists(common))


def _marks(hashes: DataFrame) -> np.ndarray:
    """A bitmap of ``2**MARK_BITS`` bits with the leading bits of each ``hash``; its size is fixed."""
    slot = F.shiftrightunsigned("hash", 64 - MARK_BITS)
    parts = hashes.groupBy(F.shiftright(slot, 15).alias("part")).agg(F.bitmap_construct_agg(slot.bitwiseAND((1 << 15) - 1)).alias("bits"))
    marks = np.zeros(1 << MARK_BITS - 3, np.uint8)
    for row in parts.toLocalIterator():
        marks[row["part"] << 12:row["part"] + 1 << 12] = np.frombuffer(row["bits"], np.uint8)
    return marks


def _marked(hashes: np.ndarray, marks: np.ndarray) -> np.ndarray:
    slot = (hashes >> np.uint64(64 - MARK_BITS)).astype(np.int64)
    return (marks[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).view(bool)


def _marked_sets(texts: pa.Array, marks: np.ndarray) -> tuple:
    """Identity and set of each distinct marked line."""
    text_of, _, identity, words, start, size = _line_sets(texts)
    first = np.unique(identity, return_index=True)[1]
    first = first[_marked(identity[first], marks)]
    return (text_of[first], pa.array(identity[first].view(np.int64)),
            pa.array([words[a:a + n].tobytes() for a, n in zip(start[first].tolist(), size[first].tolist())], pa.binary()))


@F.arrow_udf(BooleanType())
def _alike(a: pa.Array, b: pa.Array) -> pa.Array:
    out = []
    for x, y in zip(a, b):
        x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
        common = shared(x, y)
        out.append(100 * common >= PERCENT * (len(x) + len(y) - common))
    return pa.array(out, pa.bool_())


def _possible(a: str, b: str) -> Column:
    """Whether sets of these sizes and parities can be alike enough."""
    least, most = F.least(f"{a}.size", f"{b}.size"), F.greatest(f"{a}.size", f"{b}.size")
    differ = sum(F.bit_count(F.col(f"{a}.{half}").bitwiseXOR(F.col(f"{b}.{half}"))) for half in PARITIES)
    return ((100 * least >= PERCENT * most)
            & ((100 + PERCENT) * differ <= (100 - PERCENT) * (F.col(f"{a}.size") + F.col(f"{b}.size"))))


def _with_earlier_match(work: WorkTables, pairs: DataFrame, distinct: DataFrame, docs: DataFrame, text: str, name: str) -> DataFrame:
    """The distinct ``line`` of pairs (``line``, ``other``) that are alike, by their full sets, as the table ``name``.

    These are made again from the texts, of the rows where such lines stand first.
    """
    context = docs.sparkSession.sparkContext
    wanted = pairs.select("line").union(pairs.select("other")).distinct()
    lines = context.broadcast(_marks(wanted.withColumnRenamed("line", "hash")))
    rows = context.broadcast(_marks(distinct.join(wanted, "line", "left_semi").select(F.col("first._row").alias("hash"))))

    def needed(row: pa.Array) -> pa.Array:
        return pa.array(_marked(row.to_numpy(zero_copy_only=False).view(np.uint64), rows.value))

    # Rows are chosen where their texts are read: a filter of its own would hold a second Python worker for each task.
    sets = work.write("sets", rows_from_text(docs, "_row", text, "line bigint, set binary", lambda texts: _marked_sets(texts, lines.value), needed)
                      .groupBy("line").agg(F.first("set").alias("set")))
    lines.destroy()
    rows.destroy()
    for side in ("line", "other"):
        pairs = pairs.join(sets.select(F.col("line").alias(side), F.col("set").alias(f"_{side}")), side)
    found = work.write(name, pairs.where(_alike("_line", "_other")).select("line").distinct())
    work.drop("sets")
    return found


def _slice(column: str, number: int) -> Column:
    """Whether a hash belongs to this one of ``SLICES`` equal shares of all hashes."""
    return F.col(column).bitwiseAND(SLICES - 1) == number


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", width_bits: int = SKETCH_BITS) -> DataFrame:
    """``_row`` and the numbers (from 0) of the lines to remove, for rows that have some.

    Lines are ordered by ``key``, then by their number.  Lines that share a
    common part are first compared with the earliest of them, which leaves few
    of a large group; then all others are compared that share any part.
    Tables hold the few first parts of each distinct line; whole sets are made
    only of lines in pairs that sizes and parities allow.

    Lines are put together, and rare parts are joined, one slice of their hashes
    after the other, and each table goes after its last use.  So the disk never
    holds more than a slice of what the joins shuffle.
    """
    known = docs.sparkSession.sparkContext.broadcast(count_keys(docs, text, _all_parts, LEVELS, depth=1, width_bits=width_bits))
    work = WorkTables(docs.sparkSession, "lines")
    schema = "number int, line bigint, size int, low bigint, high bigint, rare array<bigint>, common array<bigint>"
    lines = work.write("lines", rows_from_text(docs.select(F.struct(F.col(key).alias("key"), "_row").alias("_of"), text), "_of", text, schema,
                                               lambda texts: _matchable(texts, known.value)))
    known.destroy()
    facts = ("size", *PARITIES)
    # Lines are put in order by their first key and number there, equal ones by their identity.
    distinct = work.write("distinct", *[
        lines.where(_slice("line", n)).groupBy("line").agg(F.min(F.struct("_of.key", "number", "_of._row")).alias("first"),
                                                           *[F.first(c).alias(c) for c in (*facts, "rare", "common")])
        for n in range(SLICES)])
    places = work.write("places", lines.select(F.struct("_of", "number").alias("place"), "line"))
    work.drop("lines")

    described = distinct.select("line", F.struct("first.key", "first.number", "line", *facts).alias("mine"), "common")
    common = described.select(F.explode("common").alias("part"), "mine")
    pivots = common.groupBy("part").agg(F.min("mine").alias("pivot"))
    met = common.join(pivots, "part").where("mine.line != pivot.line").where(_possible("mine", "pivot"))
    pairs = work.write("pivots", met.select("mine.line", F.col("pivot.line").alias("other")).distinct())
    near = _with_earlier_match(work, pairs, distinct, docs, text, "near")

    for n in range(SLICES):
        # Most rare parts have one line only, whatever the sketch could tell: they go before anything else is known of their lines.
        # The sketch bounds how many lines a rare part has.
        met = (distinct.select(F.explode("rare").alias("part"), "line").where(_slice("part", n))
               .withColumn("_lines", F.count(F.lit(1)).over(Window.partitionBy("part"))).where("_lines > 1").select("part", "line"))
        sharing = work.write(f"sharing{n}", met.join(described, "line").select("part", "mine").union(common.where(_slice("part", n))))
        mine = sharing.join(near, F.col("mine.line") == near["line"], "left_anti")
        further = (mine.join(sharing.withColumnRenamed("mine", "other"), "part").where(_possible("mine", "other"))
                   .where("struct(other.key, other.number, other.line) < struct(mine.key, mine.number, mine.line)"))
        pairs = work.write("further", further.select("mine.line", F.col("other.line").alias("other")).distinct())
        work.drop(f"sharing{n}")
    near = near.union(_with_earlier_match(work, pairs.distinct(), distinct, docs, text, "nearer")).distinct()
    work.drop("distinct", "pivots", "further")

    firsts = places.groupBy("line").agg(F.min("place").alias("first"))
    later = (places.join(firsts, "line").join(near.withColumn("_near", F.lit(True)), "line", "left")
             .where(F.col("_near") | (F.col("place") != F.col("first"))))
    found = work.write("later", later.groupBy(F.col("place._of._row").alias("_row")).agg(F.collect_set("place.number").alias("_later")))
    work.drop("places", "near", "nearer")
    return found


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Add ``n_lines``, ``n_removed`` and ``kept_text``, each text without lines that match an earlier one.

    Columns of these names are replaced.  Lines without words stay.  Null and empty texts keep the empty text.
    Rows that are equal in all columns are one document and keep the same lines.
    """
    keyed = docs.withColumn("_row", F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]))

    def keep(texts: pa.Array, later: pa.Array) -> list[pa.Array]:
        sizes, removed, kept = [], [], []
        for value, gone in zip(texts.to_pylist(), later.to_pylist()):
            found, gone = value.split("\n"), set(gone or ())
            sizes.append(len(found))
            removed.append(len(gone))
            kept.append("\n".join(line for i, line in enumerate(found) if i not in gone) if gone else value)
        return [pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]

    return add_from_text(keyed.join(repeated_lines(keyed, key, text, **options), "_row", "left"), text,
                         "n_lines bigint, n_removed bigint, kept_text string", keep, also=("_later",)).drop("_row", "_later")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without lines that match an earlier line: counts and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return without_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
