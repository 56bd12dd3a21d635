"""Remove passages that occur elsewhere, word for word.

A window is a fixed number of consecutive words.  A count-min sketch first
tells which windows may be repeated: each window is counted by the least of the
short runs it holds, which equal windows share and neighbouring windows mostly
share too, so few keys cover all windows.  Only windows estimated to be
repeated are then grouped exactly; the estimate never misses one.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moteflow.llm.batches import add_from_text, read_table, rows_from_text
from moteflow.llm.sketch import WIDTH_BITS, Frequent, count_keys
from moteflow.llm.words import Words, run_hashes, split_words, word_hashes

WINDOW = 35
# Words of the short runs that stand for a window.
RUN = 12
_PLACE = np.uint64((1 << 28) - 1)


def _windows(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of every window, and the distinct keys with the one that stands for each window."""
    ends = np.repeat(words.first[1:], words.counts())
    start = np.flatnonzero(np.arange(len(hashes)) + window <= ends)
    if not len(start):
        return start, np.zeros(0, np.uint64), start
    run = min(RUN, window)
    runs = run_hashes(hashes, run)
    least = (runs & ~_PLACE) | np.arange(len(runs), dtype=np.uint64)
    width, span = window - run + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:len(runs) - width + 1], least[width - span:])
    place = (least[start] & _PLACE).astype(np.int64)
    new = np.concatenate([[True], place[1:] != place[:-1]])
    return start, runs[place[new]], np.cumsum(new) - 1


def _estimated(texts: pa.Array, frequent: Frequent, window: int) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words, their hashes, and the windows that may be repeated."""
    words = split_words(texts)
    hashes = word_hashes(words)
    start, keys, key_of = _windows(words, hashes, window)
    return words, hashes, start[frequent.level(keys).astype(bool)[key_of]]


def without_repeats(docs: DataFrame, text: str = "text", window: int = WINDOW, width_bits: int = WIDTH_BITS) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text``, without the words of repeated windows.

    A window is repeated if its words also start anywhere else, in any row,
    the same one included.  Kept words are joined by single blanks.  Null and
    empty texts keep the empty text; repeated rows lose all their windows.
    """
    def keys_of(texts: pa.Array) -> np.ndarray:
        words = split_words(texts)
        return _windows(words, word_hashes(words), window)[1]

    shared = docs.sparkSession.sparkContext.broadcast(count_keys(docs, text, keys_of, width_bits=width_bits))

    def suspects(texts: pa.Array) -> tuple:
        words, hashes, start = _estimated(texts, shared.value, window)
        text_of = np.searchsorted(words.first, start, "right") - 1
        return (text_of, *[pa.array(run_hashes(hashes, window, salt)[start].view(np.int64)) for salt in (1, 2)],
                pa.array(start - words.first[text_of]))

    def keep(texts: pa.Array, single: pa.Array) -> list[pa.Array]:
        words, _, start = _estimated(texts, shared.value, window)
        repeated = np.zeros(len(words.start) + 1, np.int64)
        repeated[start] = 1
        for first, alone in zip(words.first.tolist(), single.to_pylist()):
            if alone:
                repeated[first + np.array(alone)] = 0
        total = np.cumsum(repeated)[:-1]
        removed = total - np.concatenate([np.zeros(min(window, len(total)), np.int64), total[:-window]]) > 0
        counts = np.diff(np.concatenate([[0], np.cumsum(removed)])[words.first])
        kept = []
        for i, value in enumerate(texts.cast(pa.large_binary()).to_pylist()):
            found = value.split()
            if counts[i]:
                found = compress(found, (~removed[words.first[i]:words.first[i + 1]]).tolist())
            kept.append(b" ".join(found))
        return [pa.array(words.counts()), pa.array(counts), pa.array(kept, pa.binary()).cast(pa.string())]

    keyed = docs.withColumn("_row", F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]))
    single = (rows_from_text(keyed, "_row", text, "a bigint, b bigint, at bigint", suspects)
              .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.first("_row").alias("_row"), F.first("at").alias("at"))
              .where("n = 1").groupBy("_row").agg(F.collect_list("at").alias("_single")))
    return add_from_text(keyed.join(single, "_row", "left"), text, "n_words bigint, n_removed bigint, kept_text string",
                         keep, also=("_single",)).drop("_row", "_single")


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages of 35 words that occur elsewhere: counts and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
