"""Score documents by masked pseudo-likelihood with a small network.

The network sees the two words on either side of a gap and gives probabilities
for the word in it.  A document's score is the sum of the log-probabilities of
all its words, each predicted from its neighbours.

A word's probability is that of its class times its own within the class.  The
most frequent words are classes of their own.  Further frequent words, more of
them the larger the corpus, are grouped by frequency, and the network also tells
the words of a group apart.  The others are classed by length; within a class
they have their share of the whole corpus's counts.

Training covers every document once.  In each round all partitions start from the
same weights, learn from their share of the documents, and the weights are
averaged by the number of words each has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessgap.llm.hashing import Lookup, text_groups, word_hashes
from accessgap.llm.storage import read_table, stored

#: So many words are classes of their own.
SINGLE_WORDS = 47
LENGTH_CLASSES = 16
#: Rarer neighbours of one length share so many embeddings, by hash.
BUCKETS = 16
#: Counts from here on go to all tasks; those of rarer words are joined.
SHARED_COUNT = 20
SIDE = 2
EMBEDDING = 8
HIDDEN = 16
ROUNDS = 2
BATCH = 512
RATE = 0.05

_FIRST_WORD = 1 + LENGTH_CLASSES * BUCKETS


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        hashes, size, _ = word_hashes(b["text"], lower=True)
        words, first, times = np.unique(hashes, return_index=True, return_counts=True)
        yield pd.DataFrame({"word": words.view(np.int64), "length": np.minimum(size[first], LENGTH_CLASSES), "n": times})


def count_words(docs: DataFrame) -> DataFrame:
    """(word, length, n): hash, length class and occurrences of every word of all documents."""
    rows = docs.select("text").mapInPandas(_word_counts, "word long, length int, n long")
    return stored(rows.groupBy("word").agg(F.first("length").alias("length"), F.sum("n").alias("n")), "word-counts")


class Vocabulary:
    """The words whose counts all tasks know, most frequent first, and their classes.

    The first ``predicted`` of them are told apart by the network: those that
    occur at least a tenth of the square root of the corpus's length, so their
    number grows with the corpus and stays far below its length.
    """

    def __init__(self, counts: DataFrame):
        total = counts.agg(F.sum("n")).first()[0] or 0
        least = max(1, isqrt(total) // 10)
        self.shared_from = min(least, SHARED_COUNT)
        known = counts.where(F.col("n") >= self.shared_from).select("word", "n").toArrow()
        words, n = known["word"].to_numpy(), known["n"].to_numpy()
        order = np.lexsort((words, -n))
        self.words, self.counts = words[order].view(np.uint64), n[order]
        self.predicted = int((n >= least).sum())
        self.single = min(SINGLE_WORDS, self.predicted)
        grouped = self.predicted - self.single
        self.members = isqrt(grouped) + 1
        self.groups = -(-grouped // self.members)
        others = counts.where(F.col("n") < least).groupBy("length").agg(F.sum("n").alias("n")).collect()
        self.class_sizes = np.ones(LENGTH_CLASSES)
        for r in others:
            self.class_sizes[r["length"] - 1] = r["n"]

    def member_counts(self) -> np.ndarray:
        """The counts of each group's words; 0 where the last group has none."""
        out = np.zeros(self.groups * self.members)
        out[: self.predicted - self.single] = self.counts[self.single : self.predicted]
        return out.reshape(self.groups, self.members)


class Words:
    """All words of some texts: neighbours, class, group and member, and what the counts say.

    ``around`` has the neighbours' ids, 0 beyond a text's ends.  ``group`` is -1
    for words outside the groups.  ``within`` is the log of a length-classed
    word's share of its class, where ``rare`` words count as seen once.
    """

    def __init__(self, texts, vocabulary: Vocabulary, lookup: Lookup):
        v = vocabulary
        self.hashes, size, self.at = word_hashes(texts, lower=True)
        row = lookup.find(self.hashes)
        length = np.minimum(size, LENGTH_CLASSES) - 1
        own = (row >= 0) & (row < v.predicted)
        ids = np.zeros(len(row) + SIDE * len(self.at), np.int64)
        place = np.arange(len(row)) + SIDE * (1 + np.repeat(np.arange(len(self.at) - 1), np.diff(self.at)))
        bucket = (self.hashes % np.uint64(BUCKETS)).astype(np.int64)
        ids[place] = np.where(own, _FIRST_WORD + row, 1 + length + LENGTH_CLASSES * bucket)
        self.around = np.stack([ids[place + k] for k in range(-SIDE, SIDE + 1) if k], axis=1)
        self.group = np.where(own & (row >= v.single), (row - v.single) // v.members, -1)
        self.member = (row - v.single) % v.members
        self.label = LENGTH_CLASSES + np.where(self.group >= 0, v.single + self.group, row)
        self.label[~own] = length[~own]
        self.rare = row < 0
        self.within = np.zeros(len(row))
        times = np.where(self.rare, 1, v.counts[row] if len(v.counts) else 1)
        self.within[~own] = np.log(times[~own] / v.class_sizes[length[~own]])


def _softmax(p: np.ndarray) -> np.ndarray:
    p -= p.max(axis=1, keepdims=True)
    np.exp(p, out=p)
    p /= p.sum(axis=1, keepdims=True)
    return p


def _by_group(group: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each group from 0 on and the places that have it."""
    order = np.argsort(group, kind="stable")
    order = order[np.searchsorted(group[order], 0) :]
    starts = np.flatnonzero(np.diff(group[order], prepend=-1))
    for places in np.split(order, starts[1:]) if len(order) else []:
        yield int(group[places[0]]), places


class Network:
    """Embeddings of the neighbours, one hidden layer, a softmax over the classes and one over each group's words.

    A group's softmax starts from the corpus's counts.
    """

    def __init__(self, vocabulary: Vocabulary, weights: np.ndarray | None = None):
        v = vocabulary
        classes = LENGTH_CLASSES + v.single + v.groups
        shapes = [(_FIRST_WORD + v.predicted, EMBEDDING), (2 * SIDE * EMBEDDING, HIDDEN), (HIDDEN,), (HIDDEN, classes), (classes,)]
        shapes += [(v.groups, HIDDEN, v.members), (v.groups, v.members)]
        ends = np.cumsum([int(np.prod(s)) for s in shapes])
        self.shared = ends[4]
        if weights is None:
            weights = np.random.default_rng(1).normal(0, 0.2, ends[-1])
            weights[ends[4] : ends[5]] = 0
            weights[ends[5] :] = np.log(np.maximum(v.member_counts(), 1e-30)).ravel()
        self.weights = np.array(weights, np.float32)
        self.squares = np.full(ends[-1], 1e-4, np.float32)
        self.parts, squares = ([w.reshape(s) for w, s in zip(np.split(a, ends[:-1]), shapes)] for a in (self.weights, self.squares))
        self.member_squares = squares[5:]
        # A step touches all shared weights, so it covers more words where there are more of them.
        self.batch = max(BATCH, shapes[0][0] // 4)

    def hidden(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        emb, w1, b1 = self.parts[:3]
        x = emb[around].reshape(len(around), -1)
        return x, np.tanh(x @ w1 + b1)

    def learn(self, around: np.ndarray, label: np.ndarray) -> None:
        """One Adagrad step on a batch, for all but the groups' own weights."""
        emb, w1, _, w2, b2 = self.parts[:5]
        x, h = self.hidden(around)
        p = _softmax(h @ w2 + b2)
        p[np.arange(len(label)), label] -= 1
        p /= len(label)
        dh = (p @ w2.T) * (1 - h * h)
        dx = (dh @ w1.T).reshape(-1, EMBEDDING)
        flat = around.ravel()
        de = np.stack([np.bincount(flat, dx[:, k], len(emb)) for k in range(EMBEDDING)], axis=1)
        step = np.concatenate([g.ravel() for g in (de, x.T @ dh, dh.sum(axis=0), h.T @ p, p.sum(axis=0))]).astype(np.float32)
        self.squares[: self.shared] += step * step
        self.weights[: self.shared] -= RATE * step / np.sqrt(self.squares[: self.shared])

    def learn_members(self, words: Words) -> None:
        """One Adagrad step for each group that occurs."""
        for g, places in _by_group(words.group):
            h = self.hidden(words.around[places])[1]
            p = _softmax(h @ self.parts[5][g] + self.parts[6][g])
            p[np.arange(len(places)), words.member[places]] -= 1
            p /= len(places)
            for part, squares, step in zip(self.parts[5:], self.member_squares, (h.T @ p, p.sum(axis=0))):
                squares[g] += step * step
                part[g] -= RATE * step / np.sqrt(squares[g])

    def log_probabilities(self, words: Words) -> np.ndarray:
        """One for each word."""
        out, h = words.within.copy(), np.empty((len(words.label), HIDDEN), np.float32)
        for i in range(0, len(out), 4 * BATCH):
            part = slice(i, i + 4 * BATCH)
            h[part] = self.hidden(words.around[part])[1]
            p = _softmax(h[part] @ self.parts[3] + self.parts[4])
            out[part] += np.log(p[np.arange(len(p)), words.label[part]] + 1e-30)
        for g, places in _by_group(words.group):
            p = _softmax(h[places] @ self.parts[5][g] + self.parts[6][g])
            out[places] += np.log(p[np.arange(len(p)), words.member[places]] + 1e-30)
        return out


def train(docs: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> np.ndarray:
    """The network's weights after one pass over all documents, a part of them in each round."""
    weights = Network(vocabulary).weights

    def learn(start: np.ndarray):
        def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            network, lookup, seen = Network(vocabulary, start), Lookup(vocabulary.words), 0
            for b in batches:
                texts = b["text"].tolist()
                for group in text_groups(texts):
                    words = Words(texts[group], vocabulary, lookup)
                    order = np.random.default_rng(len(words.label)).permutation(len(words.label))
                    for i in range(0, len(order), network.batch):
                        some = order[i : i + network.batch]
                        network.learn(words.around[some], words.label[some])
                    network.learn_members(words)
                    seen += len(order)
            if seen:
                yield pd.DataFrame({"place": np.arange(len(network.weights)), "total": network.weights.astype(float) * seen, "seen": seen})

        return rows

    for turn in range(rounds):
        part = docs.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == turn).select("text")
        summed = part.mapInPandas(learn(weights), "place int, total double, seen long").groupBy("place")
        mean = summed.agg((F.sum("total") / F.sum("seen")).alias("w")).toArrow()
        if len(mean):
            weights = np.empty(len(mean), np.float32)
            weights[mean["place"].to_numpy()] = mean["w"].to_numpy()
    return weights


def log_likelihoods(texts, network: Network, vocabulary: Vocabulary, lookup: Lookup) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Words, summed log-probability and rare words of each text; the rare ones count as seen once."""
    words = Words(texts, vocabulary, lookup)
    total = np.append(0.0, np.cumsum(network.log_probabilities(words)))
    rare = np.flatnonzero(words.rare)
    hashes = np.split(words.hashes[rare].view(np.int64), np.searchsorted(rare, words.at[1:-1]))
    return np.diff(words.at), total[words.at[1:]] - total[words.at[:-1]], hashes


def add_scores(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, weights: np.ndarray) -> DataFrame:
    """``docs`` with n_words and log_likelihood in place of the text and of columns of those names."""

    @F.pandas_udf("n_words long, log_likelihood double, rare array<long>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        network, lookup = Network(vocabulary, weights), Lookup(vocabulary.words)
        for texts in batches:
            texts = texts.tolist()
            parts = [log_likelihoods(texts[group], network, vocabulary, lookup) for group in text_groups(texts)]
            n, total, rare = zip(*parts) if parts else ([[]], [[]], [[]])
            yield pd.DataFrame({"n_words": np.concatenate(n), "log_likelihood": np.concatenate(total), "rare": [r for part in rare for r in part]})

    scored = docs.withColumn("_lm", score("text")).drop("text", "n_words", "log_likelihood", "rare").withColumn("_row", F.monotonically_increasing_id())
    scored = stored(scored.select("*", "_lm.*").drop("_lm"), "scored")
    # The log of a count of one is 0.
    more = counts.where((F.col("n") > 1) & (F.col("n") < vocabulary.shared_from)).select("word", F.log("n").alias("more"))
    rare = scored.select(F.col("_row").alias("_r"), F.explode("rare").alias("w"))
    added = rare.join(more, F.col("w") == F.col("word")).groupBy("_r").agg(F.sum("more").alias("_more"))
    return (
        scored.join(added, F.col("_row") == F.col("_r"), "left")
        .withColumn("log_likelihood", F.col("log_likelihood") + F.coalesce("_more", F.lit(0.0)))
        .drop("_row", "_r", "_more", "rare")
    )


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, n_words, log_likelihood and its mean per word for every document.

    A text without words has a sum of 0 and no mean; repeated rows are scored
    each time; an empty table gives no rows.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counts = count_words(docs)
    vocabulary = Vocabulary(counts)
    return add_scores(docs, counts, vocabulary, train(docs, vocabulary)).select(
        "doc_id",
        "n_words",
        "log_likelihood",
        F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")).alias("mean_log_likelihood"),
    )
