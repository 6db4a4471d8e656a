"""Find benchmark passages in the training documents with a positional inverted index.

The index holds postings (term, document, position), but only of terms that a
lookup starts from: for each window of benchmark words its two rarest, by their
counts in all documents.  A lookup shifts the rarest term's postings to where the
window would start, intersects them with the second term's, and compares the
whole window where both agree.  Where the second term is a few words off, the
match counts as a near one.

Everything is built-in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accessgap.llm.storage import bind, read_table, stored

#: Everything in ASCII but digits and letters parts words, once A to Z are lower case.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WINDOW = 10
SLOP = 3


def lookup_words(text: Column) -> Column:
    """Lower-case words of a text; a NULL text has none."""
    ascii_only = F.octet_length(text) == F.length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), SEPARATORS), "")


def benchmark_windows(items: DataFrame, width: int = WINDOW) -> DataFrame:
    """(window, item_ids, words): the different windows of all items.

    An item with fewer than ``width`` words is one window; one without words has
    none.
    """
    words = items.select("item_id", lookup_words(F.col("text")).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - width + 1, F.lit(1)))
    return (
        words.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i, width))).alias("words"))
        .groupBy("words")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .select(F.xxhash64("words").alias("window"), "item_ids", "words")
    )


def term_counts(words: DataFrame, windows: DataFrame) -> DataFrame:
    """How often each benchmark term occurs in the documents: (term, n)."""
    terms = stored(windows.select(F.explode("words").alias("term")).distinct(), "terms")
    return words.select(F.explode("words").alias("w")).join(terms, F.col("w") == F.col("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))


def lookup_terms(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """Add each window's two rarest terms and their places: t1, o1, t2, o2.

    Windows with a term that no document has can't occur and are left out.
    """
    places = windows.select("window", "words", F.posexplode("words").alias("o", "w"))
    rarest = (
        places.join(counts, F.col("w") == F.col("term"))
        .groupBy("window")
        .agg(F.sort_array(F.collect_list(F.struct("n", "o", "w"))).alias("by_n"), F.first("words").alias("words"))
        .where(F.size("by_n") == F.size("words"))
    )
    second = F.coalesce(F.get("by_n", F.lit(1)), F.get("by_n", F.lit(0)))
    return rarest.select(
        "window", "words", F.col("by_n")[0]["w"].alias("t1"), F.col("by_n")[0]["o"].alias("o1"), second["w"].alias("t2"), second["o"].alias("o2")
    )


def build_index(words: DataFrame, lookups: DataFrame) -> DataFrame:
    """Postings (term, doc, pos) of the terms that lookups start from."""
    terms = stored(lookups.select(F.explode(F.array("t1", "t2")).alias("term")).distinct(), "index-terms")
    each = words.select("doc", F.posexplode("words").alias("pos", "w"))
    return stored(each.join(terms, F.col("w") == F.col("term")).select("term", "doc", "pos"), "postings")


def intersect(index: DataFrame, lookups: DataFrame, slop: int = SLOP) -> DataFrame:
    """Places where a window may be: (doc, window, start, off), ``off`` words between the terms' expected and found distance.

    Postings of the second term are looked up in the one or two stretches of
    positions that lie within ``slop`` words.
    """
    wide = 2 * slop + 1
    first = (
        index.join(lookups.select("window", "t1", "o1", "t2", "o2"), F.col("term") == F.col("t1"))
        .select("doc", "window", (F.col("pos") - F.col("o1")).alias("start"), "t2", "o2")
        .withColumn("want", F.col("start") + F.col("o2"))
        .withColumn("near", F.explode(F.array_distinct(F.array(F.floor((F.col("want") - slop) / wide), F.floor((F.col("want") + slop) / wide)))))
    )
    second = index.select(F.col("term").alias("s_term"), F.col("doc").alias("s_doc"), F.col("pos").alias("s_pos"), F.floor(F.col("pos") / wide).alias("s_near"))
    return (
        first.join(second, (F.col("t2") == F.col("s_term")) & (F.col("doc") == F.col("s_doc")) & (F.col("near") == F.col("s_near")))
        .withColumn("off", F.abs(F.col("s_pos") - F.col("want")))
        .where(F.col("off") <= slop)
        .groupBy("doc", "window", "start")
        .agg(F.min("off").alias("off"))
    )


def _covered(spans: Column) -> Column:
    """Words covered by (start, end) spans sorted by start."""
    step = lambda a, s: F.struct(
        (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], a["end"]))).alias("n"), F.greatest(a["end"], s["end"]).alias("end")
    )
    return F.aggregate(spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), step, lambda a: a["n"])


def find_passages(docs: DataFrame, items: DataFrame, width: int = WINDOW, slop: int = SLOP) -> DataFrame:
    """(doc, hits, near): per document its exact and its near matches.

    ``doc`` is a struct of doc_id and the text's hash.  ``hits`` are structs
    (start, end, item_ids) in word positions, ``near`` the number of windows
    whose two rarest terms lie almost as far apart as in the benchmark, though
    the phrase differs.  Documents without any aren't returned.
    """
    words = docs.select(doc_key(docs).alias("doc"), lookup_words(F.col("text")).alias("words"))
    windows = stored(benchmark_windows(items, width), "windows")
    lookups = stored(lookup_terms(windows, term_counts(words, windows)), "lookups")
    places = intersect(build_index(words, lookups), lookups, slop)
    known = windows.select(F.col("window").alias("w"), "words", "item_ids")
    candidates = stored(
        places.join(known, F.col("window") == F.col("w"))
        .groupBy(F.col("doc").alias("found"))
        .agg(F.collect_list(F.struct("start", "off", "words", "item_ids")).alias("candidates")),
        "candidates",
    )
    same = lambda w, c: (c["off"] == 0) & (c["start"] >= 0) & (F.slice(w, F.greatest(c["start"], F.lit(0)) + 1, F.size(c["words"])) == c["words"])
    exact = bind(F.struct("words", "candidates"), lambda t: F.filter(t["candidates"], lambda c: same(t["words"], c)))
    # Texts are smaller than their word lists, so they are split again after the join.
    return (
        docs.select(doc_key(docs).alias("doc"), "text")
        .join(candidates, F.col("doc") == F.col("found"))
        .select("doc", lookup_words(F.col("text")).alias("words"), "candidates")
        .select("doc", F.size("candidates").alias("n"), exact.alias("exact"))
        .dropDuplicates(["doc"])
        .select(
            "doc",
            F.transform("exact", lambda c: F.struct(c["start"].alias("start"), (c["start"] + F.size(c["words"])).alias("end"), c["item_ids"].alias("item_ids"))).alias("hits"),
            (F.col("n") - F.size("exact")).alias("near"),
        )
    )


def doc_key(docs: DataFrame) -> Column:
    """Tells documents apart, also those without or with the same doc_id."""
    return F.struct(F.coalesce(docs["doc_id"], F.lit(-1)).alias("id"), F.xxhash64(docs["text"]).alias("hash"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark window occurs, columns unchanged."""
    bad = stored(find_passages(docs, items).where(F.size("hits") > 0).select(F.col("doc").alias("bad")), "contaminated")
    rows = docs.select(F.struct("*").alias("row"), doc_key(docs).alias("doc"))
    return rows.join(bad, F.col("doc") == F.col("bad"), "left_anti").select("row.*")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text.

    Columns: doc_id, n_words, n_hit (words inside a window's occurrence),
    n_items, items_sha256 (of the sorted item ids, comma-joined), contaminated,
    n_near.  A NULL text has no words; items without an id count as hits but not
    as items; repeated rows are returned each time; an empty table gives no rows.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = stored(find_passages(docs, read_table(spark, data_dir, "benchmark")), "found").withColumnRenamed("doc", "d")
    ids = F.array_sort(F.transform(F.array_distinct(F.flatten("hits.item_ids")), lambda i: i.cast("string")))
    return (
        docs.select("doc_id", doc_key(docs).alias("doc"), F.size(lookup_words(F.col("text"))).cast("long").alias("n_words"))
        .join(found, F.col("doc") == F.col("d"), "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce(_covered(F.array_sort("hits")), F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce(ids, F.array().cast("array<string>")).alias("ids"),
            F.coalesce("near", F.lit(0)).cast("long").alias("n_near"),
        )
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("ids").cast("long").alias("n_items"),
            F.sha2(F.array_join("ids", ","), 256).alias("items_sha256"),
            (F.col("n_hit") > 0).alias("contaminated"),
            "n_near",
        )
    )
