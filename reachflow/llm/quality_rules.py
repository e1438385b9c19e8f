"""Quality rules on the shape of a text, with built-in functions only.

Besides fixed rules (too few words, too much repetition), a document's histograms of
character classes and of its language's most common words are compared with those of all
documents in that language. The Jensen-Shannon distance between two histograms is 0 for
equal ones and 1 for ones with nothing in common. Short texts have ragged histograms, so
each comparison has a minimum length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachflow.llm.tables import materialize

#: Common words of each language, the bins of its word histogram.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "for", "with", "was", "are", "this"],
    "de": ["der", "die", "und", "den", "von", "zu", "das", "mit", "ist", "nicht", "ein", "auf"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "une", "que", "est", "pour"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "del", "las", "un", "por", "con"],
}
N_COMMON = 12
#: Distances above these reject a document.
MAX_CHARACTER_DISTANCE = 0.2
MAX_WORD_DISTANCE = 0.4
#: Texts shorter than these are not compared.
MIN_CHARACTERS = 200
MIN_WORDS = 50
WINDOW = 5


def _sum(columns: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, columns)


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Adds n_repeat_words: words inside five-word windows that the text holds twice or more.

    Each step is a column of its own that later ones refer to more than once, so Spark
    works it out once per row. Only texts with an equal pair of windows are sorted."""
    join = lambda a, b: F.xxhash64(a, b)
    after = lambda name, k: F.slice(name, k + 1, F.greatest(F.size(name) - k, F.lit(0)))
    docs = docs.withColumn("twos", F.zip_with("hashes", after("hashes", 1), join))
    fives = F.zip_with(F.zip_with("twos", after("twos", 2), join), after("hashes", 4), join)
    windows = F.slice(fives, 1, F.greatest(F.col("n_words").cast("int") - WINDOW + 1, F.lit(0)))
    docs = docs.withColumn("windows", windows)
    pairs = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    docs = docs.withColumn("pairs", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), pairs))
    next_to = lambda x, j: (F.get(F.col("pairs"), j - 1)["h"] == x["h"]) | (F.get(F.col("pairs"), j + 1)["h"] == x["h"])
    twice = F.filter("pairs", lambda x, j: F.coalesce(next_to(x, j), F.lit(False)))
    docs = docs.withColumn("starts", F.sort_array(F.transform(twice, lambda x: x["i"])))
    own = F.transform("starts", lambda p, j: F.least(F.coalesce(F.get(F.col("starts"), j + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
    total = F.aggregate(own, F.lit(0).cast("long"), lambda a, b: a + b)
    return docs.withColumn("n_repeat_words", F.coalesce(total, F.lit(0))).drop("twos", "windows", "pairs", "starts")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text, lang): counts of words, characters, symbols and repetitions,
    and its two histograms as arrays ``characters`` and ``common``. Words are runs of
    anything but white space; a null text has none."""
    text = F.coalesce("text", F.lit(""))
    blank = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), "\t\n\x0b\x0c\r", F.col("text"))
    words = F.filter(F.split(blank, " "), lambda w: w != "")
    with_word = F.filter(F.split("text", "\n", -1), lambda x: x.rlike("[^ \\t-\\r]"))
    out = docs.select("doc_id", "lang", text.alias("text")).withColumn("words", words)
    # everything but letters and blanks; short, so that counting in it is cheap
    out = out.withColumn("lines", with_word).withColumn("marks", F.regexp_replace("text", "[\\p{L}\\p{M} \\t-\\r]+", ""))
    every = sorted({w for ws in COMMON_WORDS.values() for w in ws})
    lists = F.create_map(*[x for k, v in COMMON_WORDS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    out = out.select(
        "doc_id",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.char_length("text").cast("long").alias("n_chars"),
        F.regexp_count("marks", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.regexp_count("text", F.lit("\\p{Lu}")).cast("long").alias("n_upper"),
        F.char_length("marks").cast("long").alias("n_marks"),
        F.regexp_count("marks", F.lit("[0-9]")).cast("long").alias("n_digits"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        F.element_at(lists, F.col("lang")).alias("bins"),
        F.filter("words", lambda w: w.isin(every)).alias("listed"),
    )
    out = out.withColumn("known", F.filter("listed", lambda w: F.array_contains(F.col("bins"), w)))
    counts = F.transform("bins", lambda b: F.size(F.filter("known", lambda w: w == b)).cast("long"))
    other = (F.col("n_words") - F.size("known")).cast("long")
    out = _repeated_words(out.withColumn("common", F.concat(counts, F.array(other))))
    letters = F.col("n_chars") - F.col("n_upper") - F.col("n_marks") - (F.col("n_chars") - F.col("word_chars"))
    classes = [letters, F.col("n_upper"), F.col("n_digits"), F.col("n_marks") - F.col("n_digits"), F.col("n_chars") - F.col("word_chars")]
    return out.select(
        "doc_id", "lang", "n_words", "word_chars", "n_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.array(*classes).alias("characters"), "common",
    )


def _distance(own: str, reference: str, bins: int) -> Column:
    """Jensen-Shannon distance (base 2) of two arrays of counts."""
    shares = lambda name: [F.try_divide(F.get(F.col(name), F.lit(i)), _sum([F.get(F.col(name), F.lit(j)) for j in range(bins)])) for i in range(bins)]
    p, q = shares(own), shares(reference)
    part = lambda a, b: F.when(a > 0, a * F.log2(F.try_divide(2 * a, a + b))).otherwise(0.0)
    return F.sqrt(F.greatest(_sum([part(a, b) + part(b, a) for a, b in zip(p, q, strict=True)]) / 2, F.lit(0.0)))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """The statistics of each document with character_distance and word_distance to its
    language, base_failed (under 10 words, or over a fifth of them repeated) and kept.

    Documents without a language are compared with all documents of none; a language
    without a list of common words has no word distance. A distance that is null, or of a
    text below the minimum length, rejects nothing. Each row has its own answer.
    """
    stats = materialize(text_statistics(docs), "text-statistics")
    totals = lambda name, bins: F.array(*[F.sum(F.get(F.col(name), F.lit(i))) for i in range(bins)]).alias(f"all_{name}")
    languages = stats.groupBy(F.coalesce("lang", F.lit("")).alias("language")).agg(totals("characters", 5), totals("common", N_COMMON + 1))
    out = stats.join(languages, F.coalesce("lang", F.lit("")) == F.col("language"), "left").withColumns({
        "character_distance": _distance("characters", "all_characters", 5),
        "word_distance": _distance("common", "all_common", N_COMMON + 1),
        "base_failed": (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20),
    })
    odd_characters = (F.col("n_chars") >= MIN_CHARACTERS) & (F.col("character_distance") > MAX_CHARACTER_DISTANCE)
    odd_words = (F.col("n_words") >= MIN_WORDS) & (F.col("word_distance") > MAX_WORD_DISTANCE)
    odd = F.coalesce(odd_characters, F.lit(False)) | F.coalesce(odd_words, F.lit(False))
    return out.withColumn("kept", ~F.col("base_failed") & ~odd).drop("language", "all_characters", "all_common", "characters", "common")
