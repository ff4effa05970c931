"""Quality rules for documents, with boilerplate found by how many documents share a line.

Everything here is built from Spark's own expressions; a text never leaves the JVM. Arrays
that later steps read more than once are columns of their own, so Spark computes them once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words, as a character class.
SPACE = r"[\x20\x09-\x0D]"
#: A line is boilerplate if more different documents of one host have it than both limits say,
MIN_DOCUMENTS = 5
MAX_SHARE = 0.02
#: or more than this, whatever the host's size.
MANY_DOCUMENTS = 10_000
#: A document is depleted if boilerplate makes up more than this share of its words.
MAX_REMOVED = 0.7
#: Limits of the base rules.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    ``n_dup_lines`` counts lines with a word that equal an earlier line. ``n_repeat_words``
    counts the words in runs of three that occur at least twice in the text. NULL counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.withColumn("__words", words_of(text)).withColumn("n_words", F.size("__words").cast("long"))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.withColumns(
        {
            "word_chars": F.length(F.array_join("__words", "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
            "__lines": lines,
        }
    )
    rows = rows.withColumn("n_dup_lines", (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"))
    runs = F.greatest(F.size("__words") - 2, F.lit(0))
    run = F.arrays_zip(*(F.slice("__words", k, runs).alias(f"w{k}") for k in (1, 2, 3)))
    rows = rows.withColumn("__runs", run).withColumn(
        "__runs",
        F.sort_array(F.transform("__runs", lambda x, i: F.struct(F.xxhash64(x["w1"], x["w2"], x["w3"]).alias("h"), i.alias("i")))),
    )
    # Equal runs are now neighbours; both of each such pair are repeated.
    rows = rows.withColumn("__next", F.slice("__runs", F.lit(2), F.greatest(F.size("__runs"), F.lit(1))))
    pairs = F.zip_with("__runs", "__next", lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    rows = rows.withColumn("__at", F.sort_array(F.array_distinct(F.flatten(F.array_compact(pairs)))))
    rows = rows.withColumn("__next", F.slice("__at", F.lit(2), F.greatest(F.size("__at"), F.lit(1))))
    covered = F.zip_with("__at", "__next", lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3))).cast("long"))
    rows = rows.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda s, x: s + x))
    return rows.drop("__words", "__lines", "__runs", "__next", "__at")


def judge_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    min_documents: int = MIN_DOCUMENTS,
    max_share: float = MAX_SHARE,
    many_documents: int = MANY_DOCUMENTS,
) -> DataFrame:
    """Per row: the id column, the statistics above, ``base_failed``, ``kept``, ``n_boilerplate_words`` and ``clean_text``.

    Lines are compared in lower case with single spaces. A line found in more than
    ``min_documents`` documents of a host, and in more than ``max_share`` of them or more than
    ``many_documents``, is boilerplate there; equal texts count as one document. ``clean_text``
    is the text without these lines, NULL for NULL.

    A document fails the base rules if it has fewer than 50 words or more than half of them
    repeat; it is kept if it passes and its clean text still has enough of its words. Rows
    without a host share one. Repeated rows are judged each.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"), F.col(text_col).alias("text")
    )
    judged = remove_lines(text_statistics(rows), frequent_lines(rows, min_documents, max_share, many_documents))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        judged.withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("n_boilerplate_words") <= MAX_REMOVED * F.col("n_words")))
        .select(
            F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", "kept", "n_boilerplate_words", "clean_text",
        )
    )


def remove_lines(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``clean_text``, the text without its host's ``lines``, and ``n_boilerplate_words``, the words removed.

    Their places are looked up once for all copies of a text on a host. Spark shuffles the
    texts themselves only if ``clean_text`` is used.
    """
    rows = rows.withColumn("sign", F.xxhash64("text"))
    each = rows.select("host", "sign", _line_keys("text").alias("keys")).dropDuplicates(["host", "sign"])
    places = each.select("host", "sign", F.posexplode("keys").alias("place", "key")).where("key IS NOT NULL")
    places = places.select("host", "sign", "place", "key.*").join(lines, ["host", "line"])
    removed = places.groupBy("host", "sign").agg(F.sum("n").alias("n_removed"), F.collect_list("place").alias("removed"))
    found = rows.join(removed, ["host", "sign"], "left")
    found = found.withColumn("all", F.when(F.col("removed").isNotNull(), F.split("text", "\n")))
    # The array is read twice, so Spark splits the text once and not for every line.
    left = F.array_except(F.sequence(F.lit(0), F.size("all") - 1), F.col("removed"))
    clean = F.array_join(F.transform(left, lambda k: F.get("all", k)), "\n")
    return found.withColumns(
        {
            "clean_text": F.when(F.col("removed").isNotNull(), clean).otherwise(F.col("text")),
            "n_boilerplate_words": F.coalesce("n_removed", F.lit(0)).cast("long"),
        }
    ).drop("all", "removed", "n_removed", "sign")


def frequent_lines(
    rows: DataFrame, min_documents: int = MIN_DOCUMENTS, max_share: float = MAX_SHARE, many_documents: int = MANY_DOCUMENTS
) -> DataFrame:
    """``host`` and hashed ``line`` of all boilerplate lines of rows with ``host`` and ``text``."""
    lines = F.array_distinct(F.array_compact(F.transform(_line_keys("text"), lambda x: x["line"])))
    # Copies of one document would make all its lines look shared.
    each = rows.select("host", F.xxhash64("text").alias("sign"), lines.alias("lines")).dropDuplicates(["host", "sign"])
    counts = each.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count("*").alias("n"))
    sizes = rows.select("host", F.xxhash64("text").alias("sign")).distinct().groupBy("host").agg(F.count("*").alias("documents"))
    often = (F.col("n") > max_share * F.col("documents")) | (F.col("n") > many_documents)
    return counts.where(F.col("n") > min_documents).join(sizes, "host").where(often).select("host", "line")


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, SPACE + "+"), lambda x: x != "")


def _normal(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(line), SPACE + "+", " "))


def _line_keys(text: str) -> Column:
    """Per line a hash of its words, ``line``, and their number, ``n``; NULL for lines without any."""
    n_words = lambda x: F.length(x) - F.length(F.replace(x, F.lit(" "))) + 1
    key = lambda x: F.struct(F.xxhash64(x).alias("line"), n_words(x).alias("n"))
    return F.transform(F.transform(F.split(text, "\n"), _normal), lambda x: F.when(x != "", key(x)))
