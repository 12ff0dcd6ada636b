"""Quality rules whose limits follow from the corpus.

Each language and source has its own idea of a usual text. Quantile sketches
of a few rates are gathered for each pair and merged for each language and for
all documents; a text is dropped if a rate lies far outside the middle half of
its kind. All of it is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerhouse.session import stored

WHITE = r"[\x20\x09-\x0D]+"
#: Each rate with the least width its middle half is taken to have, so that a
#: rate which hardly varies does not turn small differences into faults.
RATES = {"word_length": 0.5, "symbols": 0.05, "repeated_lines": 0.05, "repeated_words": 0.08}
#: Widths of the middle half that a rate may lie outside it.
REACH = 4.0
#: How many documents of its language a group's own range is weighed against, and a language's against those of all.
PRIOR = 200.0


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once for each row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_in_repeats(words: Column) -> Column:
    """How many of ``words`` lie in a run of three that occurs twice or more."""
    hashes = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    def covered(runs: Column) -> Column:
        placed = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = let(placed, lambda p: F.filter(
            p, lambda e, k: F.coalesce(e["h"] == F.get(p, k - 1)["h"], F.lit(False)) | F.coalesce(e["h"] == F.get(p, k + 1)["h"], F.lit(False))
        ))
        starts = F.array_sort(F.transform(same, lambda e: e["i"]))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
            lambda sofar, i: F.struct((sofar["n"] + F.least(F.lit(3), i - sofar["last"])).alias("n"), i.alias("last")),
            lambda sofar: sofar["n"],
        )

    runs = F.slice(hashes, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    return let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r)))


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, source, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words) for every row of ``docs``; null texts have no words."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, WHITE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(words, lambda w: F.struct(F.size(w).alias("n"), words_in_repeats(w).alias("repeats")))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        counts.alias("words"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[^\x20\x09-\x0D]+", ""))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).alias("n_lines"),
    ).select(
        "doc_id", "lang", "source", F.col("words.n").cast("long").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
        F.col("words.repeats").cast("long").alias("n_repeat_words"), "n_lines",
    )


def usual_ranges(rates: DataFrame) -> DataFrame:
    """(lang, source, usual_<rate>) for each pair of language and source, each with
    ``low`` and ``high``. Sketches are gathered once a pair and merged from there.

    A pair's range is the mean of its own, weighted by its documents, and that of
    its language, weighted by ``PRIOR``; the latter leans on all documents alike.
    So a range moves smoothly while a group grows. Without rows there are none.
    """
    sketches = stored(
        rates.groupBy("lang", "source").agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(r).alias(r) for r in RATES]), "sketches"
    )
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(r).alias(r) for r in RATES]]

    def limits(level: str) -> list[Column]:
        out = []
        for rate, least in RATES.items():
            low, high = (F.kll_sketch_get_quantile_double(rate, F.lit(q)) for q in (0.25, 0.75))
            reach = REACH * F.greatest(high - low, F.lit(least))
            out.append(F.struct((low - reach).alias("low"), (high + reach).alias("high")).alias(f"{level}_{rate}"))
        return out

    own = sketches.select("lang", "source", F.col("n").alias("n_own"), *limits("own"))
    by_lang = sketches.groupBy("lang").agg(*merged).select("lang", F.col("n").alias("n_lang"), *limits("lang"))
    # Without rows the sketch of all is empty, and has no quantiles.
    of_all = sketches.agg(*merged).where("n > 0").select(*limits("all"))
    every = own.join(by_lang, "lang").join(F.broadcast(of_all))

    def blended(rate: str, side: str) -> Column:
        limit = F.col(f"all_{rate}")[side]
        for level in ("lang", "own"):
            n = F.col(f"n_{level}")
            limit = (n * F.col(f"{level}_{rate}")[side] + PRIOR * limit) / (n + PRIOR)
        return limit.alias(side)

    return every.select("lang", "source", *[F.struct(blended(r, "low"), blended(r, "high")).alias(f"usual_{r}") for r in RATES])


def judged(docs: DataFrame) -> DataFrame:
    """What ``measured`` gives for each row of ``docs``, with base_failed and kept.

    base_failed: fewer than 50 words, or more than half of them in repeats.
    kept: not failed, and every rate within the usual range of the row's
    language and source. Null languages and sources are kinds of their own; a
    pair whose documents all fail has no range. An empty table gives an empty result.
    """
    rates = {
        "word_length": F.col("word_chars") / F.greatest("n_words", F.lit(1)),
        "symbols": F.col("n_symbols") / F.greatest("n_words", F.lit(1)),
        "repeated_lines": F.col("n_dup_lines") / F.col("n_lines"),
        "repeated_words": F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
    }
    rows = stored(measured(docs).withColumns(rates), "text_measures")
    # Texts that fail anyway don't shape what is usual, but every pair has a range.
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    ranges = stored(usual_ranges(rows.where(~failed)), "usual_ranges")
    within = F.lit(True)
    for rate in RATES:
        within &= F.col(rate).between(F.col(f"usual_{rate}.low"), F.col(f"usual_{rate}.high"))
    return rows.join(ranges, ["lang", "source"], "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.coalesce(within, F.lit(True))).alias("kept"),
    )
