"""Tell good prose by its perplexity under an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model of word n-grams, one per
language, trained on documents that people labelled as good.  Of these, one half is
counted and the other half, which the model hasn't seen, sets the limits: a document
is kept when its perplexity is below a quantile of theirs in its language.

The model grows with the trusted text, so it stays distributed; only the table of single
words goes to all tasks.  All that the probability of a word depends on, besides that
table, are trusted trigrams with the same middle word as its own.  So trigrams meet by
their middle words: those of the trusted text are counted there, and those of all
documents looked up.  They travel as arrays of word numbers, many to a row.

A few insults hardly move a mean.  Two more models, of single words, are trained on
trusted documents and on documents labelled toxic, and the word that the second
finds likeliest, compared with the first, must not stand out from those of trusted
documents either.  As toxic documents are few and insults cross languages, these two
models take all languages together, and words without punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accessgap.llm.hashing import Lookup, mixed, text_groups, word_hashes
from accessgap.llm.storage import read_table, shuffles_removed, stored

ORDER = 3
#: Characters whose n-grams a task holds at once, about.
PART_CHARS = 1 << 20
#: Different trusted word pairs that are looked up in one group, about.
GROUP_PAIRS = 500_000
#: Documents are looked up in so many turns, so only a part of their trigrams is on disk at once.
TURNS = 4
QUANTILE = 0.995
#: The same for the worst word of each trusted document, over all languages.
TOXIC_QUANTILE = 0.98


def ngram_keys(texts, langs, order: int = ORDER) -> tuple[list[np.ndarray], np.ndarray]:
    """Keys of the n-grams that end at each word, for n = 1 to ``order``, and where texts start.

    A key is hashed from the last word backwards through the words before it,
    with the language.  Words before a text's start are empty.
    """
    words, _, at = word_hashes(texts, lower=True)
    lang = np.array([hash_of(x) for x in langs], np.uint64)
    counts = np.diff(at)
    place = np.arange(len(words)) - np.repeat(at[:-1], counts)
    shifted = [np.where(place >= k, np.roll(words, k), np.uint64(0)) for k in range(order)]
    keys, base = [], np.repeat(lang, counts)
    for n in range(1, order + 1):
        key = base
        for k in range(n - 1, -1, -1):
            key = mixed(key * np.uint64(3) + shifted[k])
        keys.append(key)
    # A context's key is that of the n-gram that ends one word earlier.
    return keys, at


@lru_cache(maxsize=10_000)
def hash_of(text: str | None) -> int:
    """The hash of a language's name; NULL and blank names share one."""
    return int(word_hashes([text or "-"])[0][0]) if (text or "-").strip() else 0


def _context(keys: np.ndarray, at: np.ndarray, langs) -> np.ndarray:
    """The keys moved on by one word; a text's first word has a context of its language alone."""
    out = np.roll(keys, 1)
    some = np.diff(at) > 0
    out[at[:-1][some]] = np.array([hash_of(x) for x in langs], np.uint64)[some]
    return out


def _training_rows(order: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            keys, at = ngram_keys(b["text"], b["lang"], order)
            lang = np.repeat(np.array([hash_of(x) for x in b["lang"]], np.uint64), np.diff(at))
            for n in range(order, 0, -1):
                yield pd.DataFrame(
                    {
                        "n": n,
                        "key": keys[n - 1].view(np.int64),
                        "context": (_context(keys[n - 2], at, b["lang"]) if n > 1 else lang).view(np.int64),
                        "shorter": (keys[n - 2] if n > 1 else lang).view(np.int64),
                    }
                )

    return rows


def level_tables(docs: DataFrame, order: int = ORDER) -> list[tuple[DataFrame, DataFrame]]:
    """The model of ``docs`` (text, lang): per order, the n-grams' shares and the contexts' back-off weights.

    The longest n-grams count by occurrence, shorter ones by the different words
    they follow, as Kneser and Ney have it.  Discounts for n-grams seen once,
    twice and more often come from how many there are of each.
    """
    grams = stored(
        docs.mapInPandas(_training_rows(order), "n int, key long, context long, shorter long")
        .groupBy("n", "key", "context", "shorter")
        .agg(F.count(F.lit(1)).alias("c")),
        "ngrams",
    )
    tables = []
    for n in range(order, 0, -1):
        level = grams.where(F.col("n") == n)
        if n < order:
            follows = grams.where(F.col("n") == n + 1).groupBy(F.col("shorter").alias("k")).agg(F.count(F.lit(1)).alias("after"))
            level = level.join(follows, F.col("key") == F.col("k")).select("key", "context", "shorter", F.col("after").alias("c"))
        times = {r["c"]: r["count"] for r in level.where("c <= 4").groupBy("c").count().collect()}
        discount = _discount(F.col("c"), times)
        totals = level.groupBy(F.col("context").alias("k")).agg(F.sum("c").alias("total"), F.sum(discount).alias("left"))
        weight = (F.col("left") / F.col("total")).cast("float").alias("weight")
        share = ((F.col("c") - discount) / F.col("total")).cast("float").alias("share")
        shares = level.join(totals, F.col("context") == F.col("k")).select("key", "shorter", share, weight)
        tables.append((shares, totals.select("k", weight)))
    return tables[::-1]


def _collected(shares: DataFrame, contexts: DataFrame) -> dict[str, np.ndarray]:
    """One order's tables as arrays, which take 12 bytes a row; rows as Python objects take some hundred."""
    a = shares.select("key", "share").toArrow()
    b = contexts.toArrow()
    return {
        "keys": a["key"].to_numpy().view(np.uint64),
        "share": a["share"].to_numpy(),
        "contexts": b["k"].to_numpy().view(np.uint64),
        "weight": b["weight"].to_numpy(),
    }


def fit(docs: DataFrame, order: int = ORDER) -> list[dict[str, np.ndarray]]:
    """The whole model of a few ``docs`` (text, lang) as arrays; see :func:`level_tables`."""
    return [_collected(*table) for table in level_tables(docs, order)]


def _discounts(times: dict[int, int]) -> list[float]:
    """Modified Kneser-Ney discounts for counts of 1, 2 and from 3 on; ``times`` tells how often counts up to 4 occur."""
    n = [max(times.get(k, 0), 1) for k in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.05) for k in (1, 2, 3)]


def _discount(c: Column, times: dict[int, int]) -> Column:
    d = _discounts(times)
    return F.when(c == 1, d[0]).when(c == 2, d[1]).otherwise(d[2])


def _times(counts: np.ndarray) -> dict[int, int]:
    return dict(enumerate(np.bincount(np.minimum(counts, 5), minlength=5)[:5].tolist()))


def _shares(counts: np.ndarray, context: np.ndarray, discounts: list[float]) -> tuple[np.ndarray, np.ndarray]:
    """The share of each n-gram in its context, given as a number, and what each context leaves to others."""
    off = np.array(discounts)[np.minimum(counts, 3) - 1]
    total = np.bincount(context, counts)
    return ((counts - off) / total[context]).astype(np.float32), (np.bincount(context, off) / total).astype(np.float32)


def _word_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        for group in text_groups(b["text"], PART_CHARS):
            part = b.iloc[group]
            (words, pairs), at = ngram_keys(part["text"], part["lang"], 2)
            lang = np.repeat(np.array([hash_of(x) for x in part["lang"]], np.uint64), np.diff(at))
            pairs, first = np.unique(pairs, return_index=True)
            yield pd.DataFrame({"lang": lang[first].view(np.int64), "word": words[first].view(np.int64), "pair": pairs.view(np.int64)})


def word_level(docs: DataFrame) -> dict[str, np.ndarray]:
    """The single words of ``docs`` (text, lang), frequent ones first, as the lowest level of a model.

    A word counts by the different words it follows; ``pairs`` is the sum of these counts.
    ``lang`` has each word's row in ``contexts``, the languages.
    """
    pairs = docs.mapInPandas(_word_pairs, "lang long, word long, pair long").distinct()
    with shuffles_removed(docs.sparkSession):
        found = pairs.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("c")).toArrow()
    lang, keys, counts = (found[x].to_numpy() for x in ("lang", "word", "c"))
    order = np.lexsort((keys, -counts))
    keys, counts = keys[order].view(np.uint64), counts[order]
    contexts, lang = np.unique(lang[order].view(np.uint64), return_inverse=True)
    share, weight = _shares(counts, lang, _discounts(_times(counts)))
    lang = lang.astype(np.min_scalar_type(len(contexts)))
    return {"keys": keys, "share": share, "contexts": contexts, "weight": weight, "lang": lang, "pairs": counts.sum()}


def word_probabilities(level: dict[str, np.ndarray]) -> np.ndarray:
    """Of each word by itself, then of an unseen word in each language and in any other."""
    unseen = np.append(level["weight"], 1.0) / (len(level["keys"]) + 1)
    return np.concatenate([level["share"] + unseen[level["lang"]], unseen])


class Words:
    """Numbers and probabilities of a model's words.

    Behind the words come, for each language and for all that the model doesn't know,
    a number for its unseen words, and then one for the start of its texts.
    """

    def __init__(self, level: dict[str, np.ndarray]):
        self._words, self._langs = Lookup(level["keys"]), Lookup(level["contexts"])
        self.size, self._unknown = len(level["keys"]), len(level["contexts"])
        self.p = word_probabilities(level)

    def trigrams(self, texts, langs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The word numbers of the trigram that ends at each word, where texts start, and which middle words are known."""
        keys, at = ngram_keys(texts, langs, 1)
        counts = np.diff(at)
        lang = self._langs.find(np.array([hash_of(x) for x in langs], np.uint64))
        lang = np.repeat(np.where(lang >= 0, lang, self._unknown), counts)
        row = self._words.find(keys[0])
        word = np.where(row >= 0, row, self.size + lang).astype(np.uint32)
        start = (self.size + self._unknown + 1 + lang).astype(np.uint32)
        place = np.arange(len(word)) - np.repeat(at[:-1], counts)
        before = [np.where(place >= k, np.roll(word, k), start) for k in (2, 1)]
        known = (before[1] < self.size) | ((place == 0) & (lang < self._unknown))
        return np.stack([*before, word]), at, known


class Trigrams(NamedTuple):
    """A model of trusted text: its words, its trigrams packed by middle word, and the discounts for pairs and trigrams."""

    level: dict[str, np.ndarray]
    packed: DataFrame
    groups: int
    discounts: list[list[float]]


PACKED = "part int, grams binary, texts binary, sizes binary"


def _packed_trigrams(shared, groups: int):
    """Rows of trigrams whose middle words belong to one group; ``texts`` and ``sizes`` tell whose they are."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = Words(shared.value)
        for b in batches:
            for group in text_groups(b["text"], PART_CHARS):
                texts = b.iloc[group]
                grams, at, known = words.trigrams(texts["text"].tolist(), texts["lang"].tolist())
                text = np.repeat(texts["text_key"].to_numpy(), np.diff(at))[known]
                part = (mixed(grams[1, known].astype(np.uint64)) % np.uint64(groups)).astype(np.uint16)
                order = np.argsort(part, kind="stable")
                grams, text, part = grams[:, known][:, order], text[order], part[order]
                runs = np.flatnonzero(np.append(True, (np.diff(part) != 0) | (np.diff(text) != 0))[: len(part)])
                sizes = np.diff(runs, append=len(part)).astype(np.uint32)
                parts, first = np.unique(part, return_index=True)
                ends = np.append(first[1:], len(part))
                spans = list(zip(first, ends, np.searchsorted(runs, first), np.searchsorted(runs, ends)))
                yield pd.DataFrame(
                    {
                        "part": parts.astype(np.int32),
                        "grams": [_compressed(grams[:, i:j]) for i, j, _, _ in spans],
                        "texts": [text[runs[k:m]].tobytes() for _, _, k, m in spans],
                        "sizes": [sizes[k:m].tobytes() for _, _, k, m in spans],
                    }
                )

    return rows


def _compressed(grams: np.ndarray) -> bytes:
    """Word numbers with their bytes of equal weight together, as they compress better so."""
    return pa.compress(np.ascontiguousarray(grams).view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(grams: bytes, sizes: bytes) -> np.ndarray:
    size = 12 * int(np.frombuffer(sizes, np.uint32).sum())
    data = np.frombuffer(pa.decompress(grams, size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(data.reshape(4, -1).T).view(np.uint32).reshape(3, -1).astype(np.uint64)


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A key for two word numbers, spread as :class:`Lookup` needs it."""
    return mixed(first << np.uint64(32) | second)


def _trigram_keys(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    return mixed(_pair(b, c) + a)


def _counted(packed: pd.DataFrame) -> tuple[np.ndarray, ...]:
    """Keys, first pairs and counts of the different trigrams; keys, first words and counts of the pairs that end them."""
    grams = np.concatenate([np.empty((3, 0), np.uint64), *map(_unpacked, packed["grams"], packed["sizes"])], axis=1)
    keys, first, counts = np.unique(_trigram_keys(*grams), return_index=True, return_counts=True)
    a, b, c = grams[:, first]
    pairs, first, follows = np.unique(_pair(b, c), return_index=True, return_counts=True)
    return keys, _pair(a, b), counts, pairs, mixed(b[first]), follows


def _count_times(packed: pd.DataFrame) -> pd.DataFrame:
    _, _, counts, _, _, follows = _counted(packed)
    times = [(n, c, t) for n, found in ((2, follows), (3, counts)) for c, t in _times(found).items()]
    return pd.DataFrame(times, columns=["n", "c", "times"])


def ngram_tables(docs: DataFrame) -> Trigrams:
    """The model of ``docs`` (text, lang).

    Trigrams count by occurrence, pairs and words by the different words they follow,
    as Kneser and Ney have it.  Discounts for those seen once, twice and more often come
    from how many there are of each.
    """
    with shuffles_removed(docs.sparkSession):
        level = word_level(docs)
        groups = min(max(32, int(level["pairs"]) // GROUP_PAIRS), 1 << 16)
        shared = docs.sparkSession.sparkContext.broadcast(level)
        packed = stored(docs.withColumn("text_key", F.lit(0).cast("long")).mapInPandas(_packed_trigrams(shared, groups), PACKED), "trigrams")
        found = packed.groupBy("part").applyInPandas(_count_times, "n int, c int, times long").groupBy("n", "c").agg(F.sum("times").alias("times"))
        times = {(r.n, r.c): r.times for r in found.collect()}
    return Trigrams(level, packed, groups, [_discounts({c: t for (m, c), t in times.items() if m == n}) for n in (2, 3)])


def bare_words(text: Column) -> Column:
    """The text with a space in place of everything but letters, marks and digits."""
    return F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}]+", " ")


def fit_words(docs: DataFrame) -> list[dict[str, np.ndarray]]:
    """The model of single words of ``docs`` (text), whatever their language.

    A word counts by the different words it follows, so one document that repeats a
    phrase over and over doesn't make its words frequent.
    """
    return [word_level(docs.select(bare_words(F.col("text")).alias("text"), F.lit(None).cast("string").alias("lang")))]


class Model:
    """Scores texts with fitted tables."""

    def __init__(self, levels: list[dict[str, np.ndarray]], unseen: float | None = None):
        self._levels = [(Lookup(x["keys"]), x["share"], Lookup(x["contexts"]), x["weight"]) for x in levels]
        self._unseen = unseen or 1 / (len(levels[0]["keys"]) + 1)

    @staticmethod
    def value(table: Lookup, values: np.ndarray, keys: np.ndarray, missing: float) -> np.ndarray:
        if not len(values):
            return np.full(len(keys), missing)
        row = table.find(keys)
        return np.where(row >= 0, values[row], missing)

    def log_probabilities(self, texts, langs) -> tuple[np.ndarray, np.ndarray]:
        """One per word, and where each text's words start."""
        keys, at = ngram_keys(texts, langs, len(self._levels))
        lang = np.repeat(np.array([hash_of(x) for x in langs], np.uint64), np.diff(at))
        p = np.full(len(keys[0]), self._unseen)
        for n, (grams, share, contexts, weight) in enumerate(self._levels):
            context = _context(keys[n - 1], at, langs) if n else lang
            p = self.value(grams, share, keys[n], 0.0) + self.value(contexts, weight, context, 1.0) * p
        return np.log(p), at

    def perplexities(self, texts, langs) -> np.ndarray:
        """One per text; NaN for a text without words."""
        return perplexities(*self.log_probabilities(texts, langs))


def perplexities(log_p: np.ndarray, at: np.ndarray) -> np.ndarray:
    total = np.append(0.0, np.cumsum(log_p))
    words = np.diff(at)
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.exp(-(total[at[1:]] - total[at[:-1]]) / np.where(words > 0, words, np.nan))


def worst_words(ratio: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The largest value of each text's words, at least 0."""
    out, some = np.zeros(len(at) - 1), np.diff(at) > 0
    if some.any():
        out[some] = np.maximum(np.maximum.reduceat(ratio, at[:-1][some]), 0)
    return out


def _looked_up(shared, discounts: list[list[float]]):
    """(text_key, log_p): what the trigrams of one group add to each text's log probability."""

    def look_up(trusted: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        p_word = word_probabilities(shared.value)
        keys, contexts, counts, pairs, middles, follows = _counted(trusted)
        contexts, context = np.unique(contexts, return_inverse=True)
        share, weight = _shares(counts, context, discounts[1])
        middles, middle = np.unique(middles, return_inverse=True)
        pair_share, pair_weight = _shares(follows, middle, discounts[0])
        keys, contexts, pairs, middles = map(Lookup, (keys, contexts, pairs, middles))
        texts, sums = [np.empty(0, np.int64)], [np.empty(0)]
        for row in asked.itertuples():
            a, b, c = _unpacked(row.grams, row.sizes)
            p = Model.value(pairs, pair_share, _pair(b, c), 0.0) + Model.value(middles, pair_weight, mixed(b), 1.0) * p_word[c]
            p = Model.value(keys, share, _trigram_keys(a, b, c), 0.0) + Model.value(contexts, weight, _pair(a, b), 1.0) * p
            sizes = np.frombuffer(row.sizes, np.uint32).astype(np.int64)
            texts.append(np.frombuffer(row.texts, np.int64))
            sums.append(np.add.reduceat(np.log(p), np.cumsum(sizes) - sizes))
        return pd.DataFrame({"text_key": np.concatenate(texts), "log_p": np.concatenate(sums)})

    return look_up


def add_perplexity(
    docs: DataFrame,
    tables: Trigrams,
    words: list[dict[str, np.ndarray]],
    toxic: list[dict[str, np.ndarray]],
) -> DataFrame:
    """``docs`` (text, lang) with ``perplexity`` and ``toxic_ratio`` in place of the text.

    ``perplexity`` is NULL for texts without words.  ``toxic_ratio`` is the worst
    word's log ratio between ``toxic`` and ``words``, the models of single words; it is
    0 where no toxic document has any of the text's words.
    """
    spark = docs.sparkSession
    level = spark.sparkContext.broadcast(tables.level)
    shared = spark.sparkContext.broadcast((words, toxic))

    @F.pandas_udf("words long, log_p double, toxic_ratio double")
    def score(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        words, toxic = shared.value
        trusted, usual_words, toxic_words = Words(level.value), Model(words), Model(toxic, 1e-30)
        for texts, langs, bare in batches:
            texts, langs, bare = texts.tolist(), langs.tolist(), bare.tolist()
            parts = [np.empty((3, 0))]
            for group in text_groups(texts):
                grams, at, known = trusted.trigrams(texts[group], langs[group])
                # After an unknown word, a word's own probability is all there is.
                log_p = np.where(known, 0.0, np.log(trusted.p[grams[2]]))
                no_langs = [None] * len(bare[group])
                (usual, bare_at), (other, _) = (m.log_probabilities(bare[group], no_langs) for m in (usual_words, toxic_words))
                total = np.append(0.0, np.cumsum(log_p))
                parts.append(np.stack([np.diff(at), total[at[1:]] - total[at[:-1]], worst_words(other - usual, bare_at)]))
            found = np.concatenate(parts, axis=1)
            yield pd.DataFrame({"words": found[0].astype(np.int64), "log_p": found[1], "toxic_ratio": found[2]})

    # Equal texts of one language have equal perplexities, so their sums may be taken together.
    text_key = F.xxhash64(F.coalesce("text", F.lit("")), F.coalesce("lang", F.lit("-")))
    scored = docs.withColumn("_s", score("text", "lang", bare_words(F.col("text")))).withColumn("_text_key", text_key).drop("text")
    asked = docs.select("text", "lang", text_key.alias("text_key"))
    turns = []
    with shuffles_removed(spark):
        by_words = stored(scored, "words")
        for turn in range(TURNS):
            rows = asked.where(F.pmod("text_key", F.lit(TURNS)) == turn).mapInPandas(_packed_trigrams(level, tables.groups), PACKED)
            found = tables.packed.groupBy("part").cogroup(rows.groupBy("part"))
            sums = found.applyInPandas(_looked_up(level, tables.discounts), "text_key long, log_p double")
            turns.append(stored(sums.groupBy("text_key").agg(F.sum("log_p").alias("_more")), "sums"))
    by_ngrams = reduce(DataFrame.unionByName, turns)
    copies = by_words.groupBy(F.col("_text_key").alias("text_key")).agg(F.count(F.lit(1)).alias("_copies"))
    more = copies.join(by_ngrams, "text_key").select("text_key", (F.col("_more") / F.col("_copies")).alias("_more"))
    log_p = F.col("_s.log_p") + F.coalesce("_more", F.lit(0.0))
    perplexity = F.when(F.col("_s.words") > 0, F.exp(-log_p / F.col("_s.words")))
    return (
        by_words.join(more, F.col("_text_key") == F.col("text_key"), "left")
        .withColumns({"perplexity": perplexity, "toxic_ratio": F.col("_s.toxic_ratio")})
        .drop("_s", "_text_key", "text_key", "_more")
    )


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """id and lang of the documents that ``labels`` names, and ``train`` true or false.

    One half is to be trained on, the other to set limits by.  Hashed ids part them, so
    the halves are the same each time.
    """
    ids = labels.select(F.col("doc_id").alias("id")).distinct()
    rows = docs.select("doc_id", "lang").join(ids, F.col("doc_id") == F.col("id")).select("id", "lang").distinct()
    return rows.withColumn("train", F.pmod(F.xxhash64("id", F.lit("part")), F.lit(1_000_000)) < 500_000)


def training_documents(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """text and lang of the documents to be trained on, stored as both kinds of model read them."""
    chosen = labelled.where("train").select(F.col("id").alias("_id")).distinct()
    return stored(docs.join(chosen, F.col("doc_id") == F.col("_id")).select("text", "lang"), "training")


def judge_documents(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE, toxic_quantile: float = TOXIC_QUANTILE) -> DataFrame:
    """``docs`` with ``perplexity``, ``threshold`` of the language and ``kept`` in place of the text.

    A language without trusted documents takes the threshold of all together.  The
    limit for the worst word is the same in every language.
    """
    trusted = stored(labelled_documents(docs, labels.where("quality = 1 and coalesce(toxic, 0) = 0")), "trusted")
    toxic = stored(labelled_documents(docs, labels.where("toxic = 1")), "toxic")
    good, bad = training_documents(docs, trusted), training_documents(docs, toxic)
    scored = stored(add_perplexity(docs, ngram_tables(good), fit_words(good), fit_words(bad)), "perplexities")
    others = trusted.where("not train").select(F.col("id").alias("_id")).distinct()
    held_out = scored.join(others, F.col("doc_id") == F.col("_id"))
    limit_of = lambda column, share: F.percentile_approx(column, share, 10_000)
    overall, toxic_limit = held_out.agg(limit_of("perplexity", quantile), limit_of("toxic_ratio", toxic_quantile)).first()
    by_lang = held_out.groupBy(F.col("lang").alias("_lang")).agg(limit_of("perplexity", quantile).alias("_limit"))
    limit = F.coalesce("_limit", F.lit(overall).cast("double"))
    kept = (F.col("perplexity") <= limit) & (F.col("toxic_ratio") <= F.lit(toxic_limit).cast("double"))
    return (
        scored.join(F.broadcast(by_lang), F.col("lang").eqNullSafe(F.col("_lang")), "left")
        .withColumns({"threshold": limit, "kept": F.coalesce(kept, F.lit(False))})
        .drop("_lang", "_limit", "toxic_ratio")
    )


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, lang, perplexity, threshold and kept for every document.

    A text without words has no perplexity and isn't kept; without any trusted
    document none is; repeated rows are scored each time; an empty table gives
    no rows.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    return judge_documents(docs, read_table(spark, data_dir, "labels"))
