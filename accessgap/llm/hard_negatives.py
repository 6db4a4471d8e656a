"""Hard negatives for contrastive training: other labels' vectors that score almost like a match.

The search for large inner products works on buckets of vectors of similar length.  A
vector can only reach a score if its direction is close enough to the anchor's, and that
leaves a range of feasible values for each coordinate.  A bucket keeps a sorted list per
coordinate, so the range is a slice of the list.  The slices of the anchor's largest
coordinates, its focus, are intersected, and only what lies in all of them is scored.

The score to reach rises as better vectors are found.  Anchors and buckets are both cut
into blocks of bounded size, and each pair of blocks is one group of a cogrouped join.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accessgap.llm.storage import stored

#: A component x counts as floor(SCALE * x), so that scores are whole numbers.
SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: Negatives score between these percentages of the positive's score.
LEAST_PERCENT, MOST_PERCENT = 30, 90
#: Vectors per group and anchors per group; vectors per sorted bucket within a group.
BLOCK_ROWS, BLOCK_ANCHORS, BUCKET_ROWS = 8192, 1024, 2048
#: Coordinates whose ranges are intersected.
FOCUS = 3

_LOWEST = -(1 << 62)


class Bucket:
    """Vectors of similar length with one sorted list per coordinate of their directions."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        self.longest = float(lengths.max())
        directions = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(directions, axis=0)
        self.sorted = np.take_along_axis(directions, self.order, axis=0)

    def reaching(self, anchor: np.ndarray, score: float) -> np.ndarray | slice:
        """Rows that may have an inner product of ``score`` or more with the anchor.

        For a unit vector with a cosine of at least c to the anchor's direction a, the
        coordinate f lies within a_f * c -+ sqrt((1 - a_f^2)(1 - c^2)), and up to +-1
        where a_f itself is beyond c.
        """
        length = float(np.sqrt((anchor.astype(float) ** 2).sum()))
        if score <= 0:
            return slice(None)
        # Rounding must not cut off a vector that reaches the score exactly.
        cosine = score / max(length * self.longest, 1e-300) - 1e-9
        if cosine > 1:
            return slice(0, 0)
        direction = anchor / length
        hits, asked = np.zeros(len(self.ids), np.int8), 0
        for f in np.argsort(-np.abs(direction))[:FOCUS]:
            a = float(direction[f])
            spread = math.sqrt(max(0.0, (1 - a * a) * (1 - cosine * cosine))) + 1e-9
            low = -1.0 if -a >= cosine else a * cosine - spread
            high = 1.0 if a >= cosine else a * cosine + spread
            first, last = np.searchsorted(self.sorted[:, f], low, "left"), np.searchsorted(self.sorted[:, f], high, "right")
            if last - first < len(self.ids):
                hits[self.order[first:last, f]] += 1
                asked += 1
        return np.flatnonzero(hits == asked) if asked else slice(None)


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    """Whole-number vectors as floats, in which their inner products are exact; missing components are 0."""
    out = np.zeros((len(rows), width))
    for i, v in enumerate(rows):
        out[i, : len(v)] = v
    return out


def _buckets(vectors: pd.DataFrame, width: int) -> list[Bucket]:
    """The block's vectors in buckets, longest first."""
    matrix = _matrix(vectors["vector"], width)
    by_length = np.argsort(-(matrix**2).sum(axis=1), kind="stable")
    ids, labels = vectors["vec_id"].to_numpy(), vectors["label"].to_numpy()
    parts = np.array_split(by_length, max(1, math.ceil(len(ids) / BUCKET_ROWS)))
    return [Bucket(ids[p], labels[p], matrix[p]) for p in parts if len(p)]


def _best(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, equal ones by smaller id."""
    return np.lexsort((ids, -scores))[:n]


class _Top:
    """The best (score, id) pairs so far, and the score that a new one has to reach."""

    def __init__(self, size: int, least: int = _LOWEST):
        self.size, self.least = size, least
        self.scores, self.ids = np.empty(0), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        best = _best(scores, ids, self.size)
        self.scores, self.ids = scores[best], ids[best]
        if len(best) == self.size:
            self.least = max(self.least, int(self.scores[-1]))


def _width(*columns: pd.Series) -> int:
    return max((len(v) for c in columns for v in c), default=0)


def _find_positives(anchors: pd.DataFrame, vectors: pd.DataFrame, size: int) -> pd.DataFrame:
    """Each anchor's best partners of its own label within one block of vectors."""
    width = _width(anchors["vector"], vectors["vector"])
    out = []
    buckets = _buckets(vectors, width) if len(anchors) and len(vectors) else []
    for anchor, label, vector in zip(anchors["vec_id"], anchors["label"], _matrix(anchors["vector"], width)):
        top = _Top(size)
        for b in buckets:
            rows = b.reaching(vector, top.least)
            scores, ids = b.vectors[rows] @ vector, b.ids[rows]
            fit = (b.labels[rows] == label) & (ids != anchor) & (scores >= top.least)
            top.add(scores[fit], ids[fit])
        out += [(anchor, i, s) for s, i in zip(top.scores.tolist(), top.ids.tolist())]
    return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score"])


def _find_negatives(anchors: pd.DataFrame, vectors: pd.DataFrame, size: int, least_percent: int, most_percent: int) -> pd.DataFrame:
    """For each anchor and positive, the best fitting vectors of other labels within one block."""
    width = _width(anchors["vector"], vectors["vector"])
    out = []
    buckets = _buckets(vectors, width) if len(anchors) and len(vectors) else []
    for anchor, label, positives, vector in zip(
        anchors["vec_id"], anchors["label"], anchors["positives"], _matrix(anchors["vector"], width)
    ):
        # Below 0 the percentages exclude each other.
        tops = [(p, _Top(size, -(-least_percent * p["score"] // 100))) for p in positives if p["score"] >= 0]
        for b in buckets if tops else []:
            rows = b.reaching(vector, min(t.least for _, t in tops))
            scores, ids = b.vectors[rows] @ vector, b.ids[rows]
            other = b.labels[rows] != label
            for p, top in tops:
                fit = other & (scores >= top.least) & (100 * scores <= most_percent * p["score"])
                top.add(scores[fit], ids[fit])
        for p, top in tops:
            out += [(anchor, p["id"], p["score"], i, s) for s, i in zip(top.scores.tolist(), top.ids.tolist())]
    return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def _best_rows(found: DataFrame, keys: list[str], score: str, ident: str, size: int) -> DataFrame:
    """The ``size`` best rows per key with their ``rank`` from 1."""
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), F.col(ident))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def usable_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``label`` and the whole-number ``vector`` of the rows that take part.

    Rows with a NULL id, label, vector or component, or with one that is not finite, are
    left out.  Of rows that share an id, the one with the smallest label and vector
    stands for all.
    """
    whole = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", whole.alias("vector"))).alias("row")).select("vec_id", "row.*")


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    most_percent: int = MOST_PERCENT,
) -> DataFrame:
    """The best ``negatives`` for each anchor and each of its best ``positives``.

    Both inputs hold ``vec_id``, ``label`` and ``vector`` as ``usable_vectors`` gives them,
    ``anchors`` being some of the rows.  Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score.  Scores are inner products, higher ones come first
    and equal ones by smaller id.  A positive shares the anchor's label; a negative doesn't,
    and scores between the two percentages of the positive.  Where fewer fit, all of them
    are returned.  Shorter vectors count as filled up with zeros; scores are exact below 2^53.
    """
    rows = vectors.count()
    blocks = max(1, math.ceil(rows / BLOCK_ROWS))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    # The id after the length parts vectors of equal length, too.
    by_length = vectors.withColumn("_length", length).repartitionByRange(blocks, F.desc("_length"), "vec_id")
    by_length = stored(by_length.withColumn("block", F.spark_partition_id()).drop("_length"), "vector-blocks")
    anchor_blocks = max(1, math.ceil(anchors.count() / BLOCK_ANCHORS))
    part = F.pmod(F.xxhash64("vec_id"), F.lit(anchor_blocks)).cast("int")
    all_blocks = by_length.select(F.col("block").alias("each")).distinct()
    many = F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1)))
    repeated = by_length.select("*", many.alias("part")).groupBy("block", "part")

    def meet(some_anchors: DataFrame, search, schema: str) -> DataFrame:
        # Every block of vectors sees every anchor: one row per anchor and block.
        asked = some_anchors.withColumn("part", part).join(F.broadcast(all_blocks)).withColumnRenamed("each", "block")
        return asked.groupBy("block", "part").cogroup(repeated).applyInPandas(search, schema)

    def find_positives(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return _find_positives(left, right, positives)

    def find_negatives(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return _find_negatives(left, right, negatives, least_percent, most_percent)

    pairs = "anchor_id long, positive_id long, positive_score long"
    near = _best_rows(meet(anchors, find_positives, pairs), ["anchor_id"], "positive_score", "positive_id", positives)
    own = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives")
    )
    matched = stored(anchors.join(own, "vec_id"), "anchors-with-positives")
    found = meet(matched, find_negatives, f"{pairs}, negative_id long, negative_score long")
    best = _best_rows(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return best.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")


def hard_negatives(embeddings: DataFrame, anchor_every: int = 100) -> DataFrame:
    """Hard negatives for the rows of ``embeddings`` whose ``vec_id`` is divisible by ``anchor_every``."""
    vectors = stored(usable_vectors(embeddings), "vectors")
    return mine_hard_negatives(vectors, vectors.where(F.col("vec_id") % anchor_every == 0))
