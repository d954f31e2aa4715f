"""Quality rules for documents, with limits that follow each language and source.

Two rules are fixed: a text needs enough words, and few of them may lie in repeated passages. The
others compare a text with its own kind: a document goes when it lies far outside what is usual
for its language and source. What is usual comes from quantile sketches: histograms with
logarithmic bins, which merge by adding counts and give quantiles within one percent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.session import scratch_root

WORD = "[^\\x20\\x09-\\x0D]"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20

#: Bins grow by this factor, so a bin's middle is within one percent of all its values.
GROWTH = 1.02
#: A source's sketch is read together with its language's, scaled down to so many documents. That
#: steadies small sources and hardly moves large ones.
LANGUAGE_DOCS = 50.0
#: A measure's limit is the upper quartile plus so many quartile distances plus a least width:
#: symbols for each word, and characters for each word of a text.
FAR = 4.0
LEAST_WIDTH = {"symbols": 0.1, "word_length": 0.5}
#: Mean word lengths are taken as if a text had so many more words of so many characters, since
#: those of short texts vary by chance.
USUAL_WORDS, USUAL_CHARS = 20, 5


def measured(docs: DataFrame) -> DataFrame:
    """``docs(text, ...)`` with its measures; null texts have none of anything.

    Adds ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines
    with a word that equal an earlier one) and ``n_repeat_words`` (words inside runs of five words
    that the text holds twice or more, first ones included). Columns with these names or starting
    with ``_q_`` are replaced.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    docs = docs.drop(*added, *(c for c in docs.columns if c.startswith("_q_")))
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    rows = docs.withColumns({"_q_words": words, "_q_lines": lines})
    rows = rows.withColumns(
        {
            "n_words": F.size("_q_words").cast("long"),
            "word_chars": F.length(F.array_join("_q_words", "")).cast("long"),
            "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, f"{SYMBOLS}+", ""))).cast("long"),
            "n_dup_lines": (F.size("_q_lines") - F.size(F.array_distinct("_q_lines"))).cast("long"),
            "_q_hashes": F.transform("_q_words", lambda word: F.xxhash64(word)),
        }
    )
    starts = F.sequence(F.lit(0), F.col("n_words").cast("int") - WINDOW)
    window = F.transform(starts, lambda at: F.xxhash64(*(F.get("_q_hashes", at + k) for k in range(WINDOW))))
    rows = rows.withColumn("_q_windows", F.when(F.col("n_words") >= WINDOW, window))
    # Only texts that repeat a window need its places: equal ones lie side by side when sorted.
    repeats = F.size(F.array_distinct("_q_windows")) < F.size("_q_windows")
    placed = F.array_sort(F.transform("_q_windows", lambda x, at: F.struct(x.alias("x"), at.alias("at"))))
    rows = rows.withColumn("_q_sorted", F.when(repeats, placed))

    def twice(item: Column, k: Column) -> Column:
        return (item["x"] == F.get("_q_sorted", k - 1)["x"]) | (item["x"] == F.get("_q_sorted", k + 1)["x"])

    found = F.transform(F.filter("_q_sorted", lambda item, k: F.coalesce(twice(item, k), F.lit(False))), lambda item: item["at"])
    rows = rows.withColumn("_q_found", F.array_sort(found))
    covered = F.transform("_q_found", lambda at, k: F.least(F.lit(WINDOW), F.get("_q_found", k + 1) - at))
    total = F.aggregate(covered, F.lit(0), lambda a, b: a + b)
    return rows.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long")).select(*docs.columns, *added)


def base_failed() -> Column:
    """Whether a measured text breaks one of the fixed rules."""
    repeated = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    return (F.col("n_words") < MIN_WORDS) | repeated


#: Up to so many limits (of a few numbers each) are sent to every task.
SMALL_ROWS = 50_000


def _measures() -> dict[str, Column]:
    words, chars = F.col("n_words"), F.col("word_chars")
    return {
        "symbols": F.col("n_symbols") / F.greatest(words, F.lit(1)),
        "word_length": (chars + USUAL_WORDS * USUAL_CHARS) / (words + USUAL_WORDS),
    }


def sketches(measures: DataFrame) -> DataFrame:
    """(lang, source, measure, bin, docs): one mergeable histogram for each group and measure.

    Bin b holds values up to ``GROWTH`` to the power b; zero has the null bin. Documents that
    break a fixed rule don't count.
    """
    usual = F.create_map(*(x for name, value in _measures().items() for x in (F.lit(name), value.cast("double"))))
    # No filter: Spark would move it below the columns it reads and compute these again and again.
    each = F.explode(F.when(~base_failed(), usual))
    rows = measures.select("lang", "source", each.alias("measure", "value"))
    bins = F.when(F.col("value") > 0, F.ceil(F.log("value") / math.log(GROWTH)))
    return rows.groupBy("lang", "source", "measure", bins.alias("bin")).agg(F.count("*").alias("docs"))


def limits(sketch: DataFrame) -> DataFrame:
    """(lang, source, symbols, word_length): the highest usual value of each measure."""
    language = sketch.groupBy("lang", "measure", "bin").agg(F.sum("docs").alias("docs"))
    share = F.col("docs") / F.sum("docs").over(Window.partitionBy("lang", "measure"))
    language = language.select(F.col("lang").alias("of"), "measure", "bin", (LANGUAGE_DOCS * share).alias("docs"))
    groups = sketch.select("lang", "source").distinct()
    shared = groups.join(language, F.col("lang").eqNullSafe(F.col("of"))).select("lang", "source", "measure", "bin", "docs")
    group = Window.partitionBy("lang", "source", "measure")
    rows = sketch.unionByName(shared).withColumns(
        {
            "below": F.sum("docs").over(group.orderBy(F.asc_nulls_first("bin"))),
            "all": F.sum("docs").over(group),
        }
    )
    middle = F.coalesce(F.pow(F.lit(GROWTH), F.col("bin") - 0.5), F.lit(0.0))
    low, high = (F.min(F.when(F.col("below") >= q * F.col("all"), middle)) for q in (0.25, 0.75))
    quartiles = rows.groupBy("lang", "source", "measure").agg(low.alias("low"), high.alias("high"))
    limit = F.col("high") + FAR * (F.col("high") - F.col("low"))
    width = F.create_map(*(F.lit(x) for item in LEAST_WIDTH.items() for x in item))
    quartiles = quartiles.withColumn("limit", limit + width[F.col("measure")])
    return quartiles.groupBy("lang", "source").pivot("measure", list(LEAST_WIDTH)).agg(F.first("limit"))


def judged(measures: DataFrame, limit: DataFrame) -> DataFrame:
    """``measures`` with ``base_failed`` and ``kept``, by the limits of each row's language and source."""
    limit = limit.select(*(F.col(c).alias(f"_q_{c}") for c in limit.columns))
    same = F.col("lang").eqNullSafe(F.col("_q_lang")) & F.col("source").eqNullSafe(F.col("_q_source"))
    unusual = F.lit(False)
    for name, value in _measures().items():
        unusual = unusual | F.coalesce(value > F.col(f"_q_{name}"), F.lit(False))
    rows = measures.join(limit, same, "left").withColumns({"base_failed": base_failed(), "kept": ~base_failed() & ~unusual})
    return rows.select(*(c for c in measures.columns if c not in ("base_failed", "kept")), "base_failed", "kept")


def quality(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every row of ``docs(doc_id, text, lang, source)``.

    Null texts have no words and are not kept. Null languages and sources are groups of their own.
    """
    scratch_root(docs.sparkSession)
    measures = measured(docs.select("doc_id", "text", "lang", "source")).drop("text").checkpoint()
    return judged(measures, limits(sketches(measures)))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs(text, lang, source, ...)`` that the rules keep, as they are.

    Null and empty texts go. Repeated rows are judged alike. Other columns may have any names.
    """
    scratch_root(docs.sparkSession)
    # Measuring takes a while, but keeping the measures would mean a second copy of all rows on disk.
    limit = limits(sketches(measured(docs.select("text", "lang", "source")))).checkpoint()
    if limit.count() <= SMALL_ROWS:
        limit = F.broadcast(limit)  # which spares the rows a shuffle
    rows = measured(docs.select("text", "lang", "source", F.struct("*").alias("row"))).drop("text")
    # A filter doesn't move below a row number that it reads, so each text is measured once here.
    rows = rows.withColumn("number", F.monotonically_increasing_id())
    return judged(rows, limit).where("kept and number >= 0").select("row.*")
