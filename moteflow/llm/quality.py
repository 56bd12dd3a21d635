"""Quality rules whose thresholds carry a guarantee.

Four measures of a whole text (symbols, repeated lines, words in repeated
three-word runs, letters a word) each get a cutoff per language.  Labelled
documents decide it: a cutoff is allowed only if the exact binomial bound on
the good documents it rejects stays under the permitted rate, with the error
chance shared over all cutoffs tried.  Of the allowed cutoffs the strictest is
used; a language with too few labels gets none and loses nothing by the rule.

All of it is DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moteflow.llm.batches import held, read_table, small_side

RUN = 3
WORD = r"[^\x20\x09-\x0D]"
SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
# Cutoffs tried for each measure: a text fails if the measure is above.
CUTOFFS = {
    "symbol_share": [0.005, 0.01, 0.02, 0.03, 0.05, 0.1, 0.2, 0.3],
    "dup_line_share": [0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9],
    "repeat_share": [0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45],
    "word_length": [6.0, 6.5, 7.0, 7.5, 8.0, 9.0, 10.0, 12.0],
}
# At most this share of a language's good documents may be lost to all rules together,
# but for the error chance over all languages.
FALSE_REJECTION = 0.02
ERROR_CHANCE = 0.05
LEAST_WORDS = 50


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts of each whole text (null: none).

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_lines`` (with a word), ``n_dup_lines`` (those equal to an earlier
    line) and ``n_repeat_words`` (words in three-word runs that the text has
    twice or more).

    Equal runs are found by sorting plain numbers: the upper bits of a run's
    hash followed by the run's place in the text.  Runs that agree in these
    bits are then compared by their full hashes.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in COUNTS]
    following = ", ".join(f"get(_hashes, i + {k})" for k in range(1, RUN))
    steps = {
        "_body": f"coalesce(cast(`{text}` AS string), '')",
        "_words": rf"regexp_extract_all(_body, r'{WORD}+', 0)",
        "_lines": rf"filter(split(_body, '\n'), line -> btrim(line, '{SPACES}') != '')",
        "_hashes": "transform(_words, word -> xxhash64(word))",
        "_runs": f"transform(slice(_hashes, 1, greatest(size(_hashes) - {RUN - 1}, 0)), (hash, i) -> xxhash64(hash, {following}))",
        "_bits": "length(bin(size(_runs)))",
        "_sorted": "if(size(array_distinct(_runs)) = size(_runs), array(), sort_array("
                   "transform(_runs, (hash, place) -> shiftleft(shiftright(hash, _bits), _bits) + place)))",
        "_alike": "sort_array(transform(filter(_sorted, (x, i) -> shiftright(x, _bits) = shiftright(get(_sorted, i - 1), _bits)"
                  " OR shiftright(x, _bits) = shiftright(get(_sorted, i + 1), _bits)),"
                  " x -> named_struct('run', get(_runs, int(x - shiftleft(shiftright(x, _bits), _bits))),"
                  " 'place', x - shiftleft(shiftright(x, _bits), _bits))))",
        "_repeated": "sort_array(transform(filter(_alike, (x, i) -> x.run = get(_alike, i - 1).run OR x.run = get(_alike, i + 1).run), x -> x.place))",
    }
    staged = docs
    for name, step in steps.items():
        staged = staged.withColumn(name, F.expr(step))
    counts = {
        "n_words": "size(_words)",
        "word_chars": "length(array_join(_words, ''))",
        "n_symbols": f"length(_body) - length(translate(_body, '{SYMBOLS}', ''))",
        "n_lines": "size(_lines)",
        "n_dup_lines": "size(_lines) - size(array_distinct(_lines))",
        # Each repeated run adds the words that the one before it doesn't reach.
        "n_repeat_words": f"aggregate(_repeated, named_struct('n', 0L, 'reach', 0L), (done, place) -> "
                          f"named_struct('n', done.n + place + {RUN} - greatest(place, done.reach), 'reach', place + {RUN}), done -> done.n)",
    }
    # Filters on generated columns stay above the generator, so no count is made twice.
    row = F.array(F.struct(*[F.expr(counts[c]).cast("long").alias(c) for c in COUNTS]))
    return staged.select(*kept, F.inline(row))


def base_failed() -> Column:
    """Too short, or over half of the words in repeated runs."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _measures() -> dict[str, Column]:
    """The four measures, from the counts; 0 for texts without words."""
    def ratio(a: str, b: str) -> Column:
        return F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b)), F.lit(0.0))

    return {"symbol_share": ratio("n_symbols", "word_chars"), "dup_line_share": ratio("n_dup_lines", "n_lines"),
            "repeat_share": ratio("n_repeat_words", "n_words"), "word_length": ratio("word_chars", "n_words")}


def binomial_tail(successes: Column, trials: Column, rate: float) -> Column:
    """Chance of at most ``successes`` in ``trials`` at ``rate``, summed exactly; 1 from the mean on."""
    step = math.log(rate / (1 - rate))
    first = F.struct((trials * math.log1p(-rate)).alias("log"), F.exp(trials * math.log1p(-rate)).alias("sum"))

    def add(done: Column, j: Column) -> Column:
        log = done["log"] + F.log((trials - j + 1) / j) + step
        return F.struct(log.alias("log"), (done["sum"] + F.exp(log)).alias("sum"))

    terms = F.when(successes > 0, F.sequence(F.lit(1).cast("long"), successes)).otherwise(F.array().cast("array<bigint>"))
    return F.when(successes >= trials * rate, 1.0).otherwise(F.aggregate(terms, first, add)["sum"])


def fit_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The strictest allowed cutoff of each rule (null: none) for each ``stratum``.

    Uses every document that ``labels`` calls good (``quality`` 1) and that
    passes the base rules.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    values = _measures()
    tried = [(rule, c) for rule in values for c in CUTOFFS[rule]]
    counts = (measured.where(~base_failed()).select("doc_id", stratum, *[v.alias(k) for k, v in values.items()])
              .join(good, "doc_id").groupBy(stratum)
              .agg(F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(r) > c).alias(f"_{i}") for i, (r, c) in enumerate(tried)]))
    counts = held(counts)
    chance = ERROR_CHANCE / (len(tried) * max(1, counts.count()))
    tests = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(float(c)).alias("cutoff"), F.col(f"_{i}").alias("lost"))
                      for i, (r, c) in enumerate(tried)])
    allowed = binomial_tail(F.col("lost"), F.col("n"), FALSE_REJECTION / len(values)) <= chance
    return held(counts.select(stratum, "n", F.inline(tests)).groupBy(stratum).agg(
        *[F.min(F.when(allowed & (F.col("rule") == r), F.col("cutoff"))).alias(f"max_{r}") for r in values]))


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``base_failed`` and ``kept``, the verdict of the base rules and the fitted cutoffs."""
    values = _measures()
    limits = cutoffs.withColumnRenamed(stratum, "_stratum")
    above = [F.coalesce(v > F.col(f"max_{r}"), F.lit(False)) for r, v in values.items()]
    failed = above[0] | above[1] | above[2] | above[3]
    return (measured.join(small_side(limits), F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
            .withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~failed)
            .drop("_stratum", *[f"max_{r}" for r in values]))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with the same columns."""
    labelled = docs.select("doc_id", "lang", "text").join(labels.where("quality = 1"), "doc_id", "left_semi")
    cutoffs = fit_cutoffs(measure(labelled), labels)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), "lang", "text")
    return judge(measure(rows), cutoffs).where("kept").select("_row.*")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for all documents."""
    measured = held(measure(read_table(spark, folder, "documents").select("doc_id", "lang", "text")).drop("text"))
    return judge(measured, fit_cutoffs(measured, read_table(spark, folder, "labels"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
