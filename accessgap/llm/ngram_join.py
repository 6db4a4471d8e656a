"""Find all documents whose sets of word n-grams overlap by a Jaccard similarity of 3/4.

The n-grams of the corpus have one global order.  It is cut into fragments,
each pair's common n-grams are counted fragment by fragment, and the partial
counts are summed per pair.  Which pairs to count follows from the order:

* Two sets that similar share n-grams near the head of any order.  A first pass
  looks at the heads in hash order and drops documents whose head shares too
  little with anyone else's.  It moves nine bytes per n-gram of a head.
* The rest is ordered by document frequency, rarest first.  Documents that share
  a rare n-gram are candidates.  In each such group all are first compared with
  the one that has the fewest n-grams of its own.  Groups of near copies are
  linked through it, so their pairs needn't be listed; only pairs that could
  still join two components are compared one by one, and only where enough
  n-grams follow the first one they share.

Documents with equal sets are one class from the start.  The links found are
exact and connect the same documents as all links would.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accessgap.llm.components import connected_components, merge_components
from accessgap.llm.hashing import mixed, ngram_hashes, text_groups, word_hashes
from accessgap.llm.storage import read_table, stored

NGRAM = 5
FRAGMENTS = 4
#: Heads are longer than they need be by this part of a set, so that they must share more.
HEAD_MARGIN = 0.15
#: N-grams of heads that one task compares, about.
BUCKET_GRAMS = 2_000_000
#: Characters whose n-grams a task holds at once, about.
PART_CHARS = 1 << 22
#: An n-gram that so many sets of one part share is sent on once per task.
COMMON = 16
#: Bits that mark documents, at most.  With more documents to mark, others pass as well until an exact join.
MARKS = 1 << 26
#: Bits in one row of marks, as Spark's bitmaps have it.
MARK_ROW = 1 << 15


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut batches into parts of bounded size, as n-grams take several times the room of their text."""
    for b in batches:
        for part in text_groups(b["text"], PART_CHARS):
            yield b.iloc[part]


def gram_sets(texts, n: int = NGRAM) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; A to Z count as lower case.

    A text with fewer than ``n`` words has one, all its words; one without
    words has none.
    """
    for group in text_groups(texts):
        words, _, at = word_hashes(texts[group], lower=True)
        grams = ngram_hashes(words, n)
        for start, end in zip(at[:-1], at[1:]):
            if end - start >= n:
                ordered = np.sort(grams[start : end - n + 1])
                yield ordered[np.append(True, ordered[1:] != ordered[:-1])]
            elif end > start:
                yield ngram_hashes(words[start:end], end - start)
            else:
                yield np.empty(0, np.uint64)


def set_key(grams: np.ndarray) -> int:
    """One 64-bit key for a set of n-grams."""
    return int(mixed(mixed(grams).sum(dtype=np.uint64)[None] + np.uint64(len(grams))).view(np.int64)[0])


def _set_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in _parts(batches):
        rows = [(len(s), set_key(s) if len(s) else None) for s in gram_sets(b["text"].tolist())]
        yield pd.DataFrame({"doc_id": b["doc_id"], "n": [r[0] for r in rows], "key": pd.array([r[1] for r in rows], "Int64")})


def _needed(n):
    """The least overlap that a set of ``n`` has with any set it links to."""
    return -(-3 * n // 4)


def _margin(n):
    return 1 + (n * HEAD_MARGIN).astype(np.int64)


def _head_rows(buckets: int):
    """Heads as packed rows (bucket, grams, owners, credits) for the first pass.

    N-grams are cut to 40 bits and owners to 32; a chance match can only keep a
    document in.  N-grams shared inside a part are credited at once and sent on
    once, common ones once per task, so that one found everywhere makes few rows.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        common = np.empty(0, np.uint64)
        for b in _parts(batches):
            heads, owners, seen = [], [], set()
            for s in gram_sets(b["text"].tolist()):
                key = set_key(s) if len(s) else None
                if key is None or key in seen:
                    continue
                seen.add(key)
                n = np.int64(len(s))
                heads.append(s[: n - _needed(n) + _margin(n)].copy())
                owners.append(np.full(len(heads[-1]), max(1, key & 0xFFFFFFFF), np.uint32))
            if not heads:
                continue
            grams, owner = mixed(np.concatenate(heads)), np.concatenate(owners)
            order = np.argsort(grams)
            grams, owner = grams[order], owner[order]
            again = grams[1:] == grams[:-1]
            sent = np.isin(grams, common)
            shared = np.append(again, False) | np.insert(again, 0, False) | sent
            lone = np.insert(~again, 0, True) & ~sent
            often = grams[COMMON - 1 :] == grams[: max(0, len(grams) - COMMON + 1)]
            common = np.union1d(common, grams[COMMON - 1 :][often])
            who, times = np.unique(owner[shared], return_counts=True)
            bucket = (grams % np.uint64(buckets)).astype(np.int64)
            first = np.argsort(bucket[lone], kind="stable")
            bucket, cut = bucket[lone][first], (grams[lone][first] >> np.uint64(24))
            # An owner of 0 stands for documents that have their credit already.
            owner = np.where(shared[lone], 0, owner[lone])[first]
            ends = np.searchsorted(bucket, np.arange(buckets + 1))
            out = []
            for k in np.flatnonzero(np.diff(ends)):
                part = slice(ends[k], ends[k + 1])
                five = cut[part].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]
                out.append((int(k), five.tobytes(), owner[part].astype("<u4").tobytes(), None, None))
            out.append((int(who[0]) % buckets if len(who) else 0, b"", b"", who.astype("<u4").tobytes(), times.astype("<u4").tobytes()))
            yield pd.DataFrame(out, columns=["bucket", "grams", "owners", "credited", "times"])

    return rows


def _credits(group: pd.DataFrame) -> pd.DataFrame:
    """How many n-grams of each owner's head other heads have as well, for one bucket."""
    five = np.frombuffer(b"".join(group["grams"]), np.uint8).reshape(-1, 5)
    grams = np.zeros((len(five), 8), np.uint8)
    grams[:, :5] = five
    grams, owner = grams.view("<u8").ravel(), np.frombuffer(b"".join(group["owners"]), "<u4")
    order = np.argsort(grams)
    grams, owner = grams[order], owner[order]
    again = grams[1:] == grams[:-1]
    shared = (np.append(again, False) | np.insert(again, 0, False))[: len(grams)] & (owner > 0)
    who, times = np.unique(owner[shared], return_counts=True)
    given = group.dropna(subset=["credited"])
    who = np.concatenate([who, np.frombuffer(b"".join(given["credited"]), "<u4")])
    times = np.concatenate([times, np.frombuffer(b"".join(given["times"]), "<u4")])
    return pd.DataFrame({"owner": who.astype(np.int64), "shared": times.astype(np.int64)})


def _similar(overlap: Column, n: Column, m: Column) -> Column:
    """Jaccard similarity of at least 3/4, in whole numbers."""
    return 7 * overlap >= 3 * (n + m)


def possible_sets(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """The classes of equal sets (key, n, doc_id) whose heads share enough with others."""
    total = sets.agg(F.sum("n")).first()[0] or 0
    buckets = max(16, int(total * (0.25 + HEAD_MARGIN)) // BUCKET_GRAMS)
    credits = (
        docs.select("text")
        .mapInPandas(_head_rows(buckets), "bucket int, grams binary, owners binary, credited binary, times binary")
        .groupBy("bucket")
        .applyInPandas(_credits, "owner long, shared long")
        .groupBy("owner")
        .agg(F.sum("shared").alias("shared"))
    )
    classes = sets.where("n > 0").groupBy("key", "n").agg(F.min("doc_id").alias("doc_id"))
    least = 1 + F.floor(F.ceil(F.col("n") * 0.75) * HEAD_MARGIN)
    return classes.join(credits, F.greatest(F.lit(1), F.col("key").bitwiseAND(F.lit(0xFFFFFFFF))) == F.col("owner")).where(
        F.col("shared") >= least
    ).select("key", "n", "doc_id")


def _place(size: int) -> Column:
    """The bit that stands for a row's document among ``size``."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(size))


def marked(ids: DataFrame) -> np.ndarray:
    """A bitmap with the documents in ``ids`` marked, as bytes; some others share their bits."""
    size = min(MARKS, max(MARK_ROW, 1 << (64 * ids.count()).bit_length()))
    rows = (
        ids.select(_place(size).alias("place"))
        .groupBy(F.floor(F.col("place") / MARK_ROW).alias("row"))
        .agg(F.bitmap_construct_agg(F.col("place") % MARK_ROW).alias("bits"))
    )
    marks = np.zeros((size // MARK_ROW, MARK_ROW // 8), np.uint8)
    for r in rows.toLocalIterator():
        marks[r["row"]] = np.frombuffer(r["bits"], np.uint8)
    return marks.ravel()


def _gram_rows(marks: Broadcast):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = marks.value

        def needed(b: pd.DataFrame) -> pd.DataFrame:
            place = b["place"].to_numpy()
            return b[(bits[place >> 3] >> (place & 7)) & 1 == 1]

        for b in _parts(map(needed, batches)):
            grams = [s for s in gram_sets(b["text"].tolist()) if len(s)]
            yield pd.DataFrame({"key": [set_key(s) for s in grams], "n": [len(s) for s in grams], "grams": [s.view(np.int64) for s in grams]})

    return rows


def class_grams(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """(key, n, grams) of each class, from the text of its document ``doc_id``.

    Texts stay where they are read: marks tell there which are needed, so only
    the n-grams of those are moved.
    """
    classes = classes.where("doc_id is not null")
    marks = marked(classes.select("doc_id"))
    rows = docs.select("text", _place(8 * len(marks)).alias("place")).mapInPandas(
        _gram_rows(docs.sparkSession.sparkContext.broadcast(marks)), "key long, n long, grams array<long>"
    )
    return rows.join(classes.select("key"), "key", "left_semi").dropDuplicates(["key"])


def ordered_sets(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """(key, n, s, grams) of the classes that can have links.

    ``grams`` are the ``s`` n-grams that other classes have too, in global order:
    by document frequency, then by hash; each is a struct (df, g).
    """
    grams = stored(class_grams(docs, classes), "grams")
    each = grams.select("key", "n", F.explode("grams").alias("g"))
    shared = each.groupBy("g").agg(F.count(F.lit(1)).alias("df")).where("df > 1").withColumnRenamed("g", "h")
    return stored(
        each.join(shared, F.col("g") == F.col("h"))
        .groupBy("key", "n")
        .agg(F.sort_array(F.collect_list(F.struct("df", "g"))).alias("grams"))
        .withColumn("s", F.size("grams").cast("long"))
        .where(4 * F.col("s") >= 3 * F.col("n")),
        "ordered",
    )


def fragments(ordered: DataFrame, pieces: int = FRAGMENTS) -> DataFrame:
    """Cut the global order into ``pieces`` ranges of about equal weight: (key, n, fragment, part)."""
    place = lambda x: x["df"] + (x["g"] / F.lit(2.0**64) + 0.5)
    cuts = (
        ordered.select(F.explode("grams").alias("x"))
        .agg(F.percentile_approx(place(F.col("x")), [i / pieces for i in range(1, pieces)]))
        .first()[0]
    ) or []
    edges = [float("-inf"), *cuts, float("inf")]

    def between(lo: float, hi: float) -> Column:
        return F.transform(F.filter("grams", lambda x: (place(x) > lo) & (place(x) <= hi)), lambda x: x["g"])

    parts = map(between, edges[:-1], edges[1:])
    return ordered.select("key", "n", F.posexplode(F.array(*parts)).alias("fragment", "part")).where(F.size("part") > 0)


def count_overlaps(pairs: DataFrame, cut: DataFrame) -> DataFrame:
    """The pairs (a, b) that are similar: partial counts per fragment, summed per pair."""
    left = cut.select(F.col("key").alias("k1"), F.col("n").alias("n1"), F.col("fragment").alias("f1"), F.col("part").alias("p1"))
    right = cut.select(F.col("key").alias("k2"), F.col("n").alias("n2"), F.col("fragment").alias("f2"), F.col("part").alias("p2"))
    return (
        pairs.join(left, F.col("a") == F.col("k1"))
        .join(right, (F.col("b") == F.col("k2")) & (F.col("f1") == F.col("f2")))
        .select("a", "b", "n1", "n2", F.size(F.array_intersect("p1", "p2")).alias("common"))
        .groupBy("a", "b", "n1", "n2")
        .agg(F.sum("common").alias("common"))
        .where(_similar(F.col("common"), F.col("n1"), F.col("n2")))
        .select("a", "b")
    )


def similar_classes(ordered: DataFrame) -> DataFrame:
    """(node, component) for all classes with links, ``component`` the smallest key they reach."""
    own = F.col("n") - F.col("s")
    length = F.col("n") - F.ceil(F.col("n") * 0.75) + 1 - own
    heads = stored(
        ordered.where(length > 0)
        .select("key", "n", "s", F.posexplode(F.slice("grams", 1, length.cast("int"))["g"]).alias("place", "g"))
        # The first n-gram that two sets have in common leaves them at most so many.
        .select("key", "n", "s", "g", (F.col("s") - F.col("place")).alias("rest")),
        "heads",
    )
    cut = stored(fragments(ordered), "fragments")
    hubs = heads.groupBy("g").agg(F.max(F.struct(F.col("s") / F.col("n"), "key", "n", "s")).alias("hub")).withColumnRenamed("g", "h")
    stars = stored(
        heads.join(hubs, F.col("g") == F.col("h"))
        .where(F.col("key") != F.col("hub.key"))
        .where(_similar(F.least("s", "hub.s"), F.col("n"), F.col("hub.n")))
        .select(F.greatest("key", "hub.key").alias("a"), F.least("key", "hub.key").alias("b"))
        .distinct(),
        "stars",
    )
    found = stored(count_overlaps(stars, cut), "found")
    # What is left: candidates in different components that are large enough for each other.
    labels = connected_components(found)
    labelled = heads.join(labels, F.col("key") == F.col("node"), "left").select(
        "key", "n", "rest", "g", F.coalesce("component", "key").alias("c")
    )
    least = heads.groupBy("g").agg(F.min("n").alias("least_n")).withColumnRenamed("g", "h")
    viable = stored(
        labelled.join(least, F.col("g") == F.col("h")).where(_similar(F.col("rest"), F.col("n"), F.col("least_n"))).drop("h", "least_n"),
        "viable",
    )
    mixed_groups = viable.groupBy("g").agg(F.min("c").alias("lo"), F.max("c").alias("hi")).where("lo <> hi").select(F.col("g").alias("h"))
    open_ = viable.join(mixed_groups, F.col("g") == F.col("h"), "left_semi")
    other = open_.select(*[F.col(c).alias(f"{c}2") for c in open_.columns])
    rest = (
        open_.join(
            other,
            (F.col("g") == F.col("g2"))
            & (F.col("key") > F.col("key2"))
            & (F.col("c") != F.col("c2"))
            & _similar(F.least("rest", "rest2"), F.col("n"), F.col("n2")),
        )
        .select(F.col("key").alias("a"), F.col("key2").alias("b"))
        .distinct()
        .join(stars, ["a", "b"], "left_anti")
    )
    return merge_components(labels, stored(count_overlaps(stored(rest, "rest"), cut), "found"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links lead to.

    Needs ``doc_id`` and ``text``.  A document without text or words has no
    n-grams, links to nothing and is its own component; repeated rows are
    returned each time; an empty table gives no rows.
    """
    docs = docs.select("doc_id", "text")
    sets = stored(docs.mapInPandas(_set_rows, "doc_id long, n long, key long"), "sets")
    ordered = ordered_sets(docs, stored(possible_sets(docs, sets), "classes"))
    labels = similar_classes(ordered)
    placed = sets.join(labels, F.col("key") == F.col("node"), "left").select(
        "doc_id", "n", F.coalesce("component", "key").alias("class")
    )
    first = placed.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("first")).withColumnRenamed("class", "c")
    return placed.join(first, F.col("class") == F.col("c"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("first", "doc_id").alias("component_id")
    )


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the one with the smallest doc_id stays.

    Of rows that share a doc_id one stays; rows without a doc_id all stay.
    """
    dropped = near_duplicate_groups(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("_dropped")).distinct()
    rows = docs.select(F.struct("*").alias("row")).join(stored(dropped, "dropped"), F.col("row.doc_id") == F.col("_dropped"), "left_anti")
    return rows.select("row.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate groups of all documents; see :func:`near_duplicate_groups`."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
