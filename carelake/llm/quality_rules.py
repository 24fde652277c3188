"""Quality rules on word counts and on how far a text's make-up is from its language.

Besides plain counts, a text's histogram of character classes and its histogram
of common words and all others together are compared with those of its language by Jensen-Shannon
distance.  The language references are averages over the corpus itself.  All
work is done by Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.session import workspace

WHITE_SPACE = r"[\x20\x09-\x0D]+"

# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = ("the", "of", "and", "to", "der", "die", "und", "den", "de", "la", "le", "les", "que", "el", "en", "los")
# Counted one by one; the other classes are lower-case letters and what is not ASCII.
MARKED_CLASSES = ("[A-Z]", "[0-9]", "[.,;:!?]", "[#*$%&|<>]")
N_CLASSES = len(MARKED_CLASSES) + 2

MIN_WORDS = 50
MAX_CHARACTER_DISTANCE = 0.3
# About a ninth of ordinary words are common ones.  Where a text has that share, 0.2 with
# all other words in the histogram equals 0.6 among the common words alone.
MAX_WORD_DISTANCE = 0.2


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` loops."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Words that lie in some three-word window found twice or more."""

    three = F.lit(3).cast("long")

    def covered(places: Column) -> Column:
        # Each window covers three words, less what the next one covers too.
        own = F.transform(places, lambda x, i: F.least(three, F.coalesce(F.get(places, i + 1) - x, three)))
        return F.aggregate(own, F.lit(0).cast("long"), lambda total, x: total + x)

    def of_windows(windows: Column) -> Column:
        n = F.size(windows).cast("long")

        def repeated(ordered: Column) -> Column:
            def name(i: Column) -> Column:
                return F.call_function("div", F.get(ordered, i), n)

            kept = F.filter(ordered, lambda x, i: F.coalesce(name(i - 1) == name(i), F.lit(False)) | F.coalesce(name(i + 1) == name(i), F.lit(False)))
            places = F.array_sort(F.transform(kept, lambda x: x % n))
            return _with(places, covered)

        # A window's hash and place in one number, so that one plain sort brings equals together.
        room = F.call_function("div", F.lit(1 << 62), n)
        keyed = F.sort_array(F.transform(windows, lambda x, i: F.pmod(x, room) * n + i))
        return F.when(F.size(F.array_distinct(windows)) == n, F.lit(0).cast("long")).otherwise(_with(keyed, repeated))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 3, F.lit(0).cast("long")).otherwise(_with(windows, of_windows))


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.transform(counts, lambda x: F.when(total > 0, x / total).otherwise(F.lit(0.0)))


def _distance(p: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of two histograms."""

    def term(x: Column, m: Column) -> Column:
        return F.when(x > 0, x * F.log2(x / m)).otherwise(F.lit(0.0))

    total = F.lit(0.0)
    for i, q in enumerate(reference):
        middle = (p[i] + F.lit(q)) / 2
        total = total + (term(p[i], middle) + term(F.lit(q), middle)) / 2
    return F.sqrt(F.greatest(total, F.lit(0.0)))


def measure(docs: DataFrame) -> DataFrame:
    """Counts and histograms of every text: one row for each row of ``docs``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    # Few characters are neither small letters nor spaces, so the classes are counted on those.
    def classes(marks: Column) -> Column:
        marked = [F.regexp_count(marks, F.lit(c)).cast("double") for c in MARKED_CLASSES]
        other = (F.octet_length(text) - F.length(text)).cast("double")
        return F.array(*marked, F.length(text) - F.length(marks), other)

    def common(found: Column) -> Column:
        each = [(F.size(found) - F.size(F.array_remove(found, w))).cast("double") for w in COMMON_WORDS]
        return F.array(*each)

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.aggregate(words, F.lit(0).cast("long"), lambda total, w: total + F.length(w)).alias("word_chars"),
            _repeat_words(words).alias("n_repeat_words"),
            _with(F.filter(words, lambda w: w.isin(*COMMON_WORDS)), common).alias("common"),
        )

    def repeats(lines: Column) -> Column:
        return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")

    words = F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("lang").cast("string").alias("lang"),
        _with(words, counts).alias("counts"),
        _with(lines, repeats).alias("n_dup_lines"),
        _with(F.regexp_replace(text, "[a-z ]+", ""), classes).alias("classes"),
    )


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts, distances and verdict for every row of ``docs`` (``doc_id``, ``text``, ``lang``).

    ``base_failed`` marks texts with fewer than 50 words, or with more than half
    of their words in repeated three-word windows.  ``kept`` further asks that
    the character classes lie close to those of the text's language, and the
    shares of the common words (in lower case) and of all other words too; these
    are compared for texts of at least 50 words.  A text without a language, or
    of one without a reference, is compared with the nearest of all.  References are averages by
    ``lang`` over texts that pass the base rules, one small row for each
    language; without any, distances are 0.  Null and empty texts have no words
    and fail.  Other columns are ignored.
    """
    workspace(docs.sparkSession)
    symbols = MARKED_CLASSES.index("[#*$%&|<>]")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    found = measure(docs).select(
        "doc_id", "lang", "counts.*", "n_dup_lines", F.col("classes")[symbols].cast("long").alias("n_symbols"), "classes"
    )
    found = found.withColumn("base_failed", failed).checkpoint(eager=True)
    n_common = F.aggregate("common", F.lit(0.0), lambda a, x: a + x)
    all_words = F.concat("common", F.array(F.col("n_words") - n_common))
    found = found.withColumn("_classes", _shares(F.col("classes"))).withColumn("_words", _shares(all_words))

    averages = [F.avg(F.col(c)[i]).alias(f"{c}{i}") for c, n in (("_classes", N_CLASSES), ("_words", len(COMMON_WORDS) + 1)) for i in range(n)]
    references = found.filter(~F.col("base_failed") & F.col("lang").isNotNull()).groupBy("lang").agg(*averages).collect()
    cut = 1 + N_CLASSES

    def from_language(column: str, rows: list[list[float]]) -> Column:
        distances = [_distance(F.col(column), row) for row in rows]
        if not distances:
            return F.lit(0.0)
        own = [F.when(F.col("lang") == reference["lang"], distance) for reference, distance in zip(references, distances)]
        return F.coalesce(*own, F.array_min(F.array(*distances)))

    judged = found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        from_language("_classes", [list(r)[1:cut] for r in references]).alias("character_distance"),
        F.when(F.col("n_words") >= MIN_WORDS, from_language("_words", [list(r)[cut:] for r in references])).alias("word_distance"),
    )
    close = (F.col("character_distance") <= MAX_CHARACTER_DISTANCE) & (F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & close).alias("kept"), "character_distance", "word_distance",
    )
