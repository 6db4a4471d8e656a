"""Mix sources to target weights, block by block.

The texts of a source, laid end to end, are cut into blocks of equal length in
words.  Each output shard draws how many blocks it takes from each source from
a multinomial over what the mix still owes the sources, so that the totals meet
the targets.  The k-th block a source gives is found by a pseudorandom
permutation of its block numbers, one permutation per pass: no block comes
twice before all others came once.  Drawn slots and blocks then meet in a join
on source and block number.  The same seed gives the same mix.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accessgap.llm.hashing import mixed
from accessgap.llm.storage import read_table, stored

BLOCK_WORDS = 64
SHARDS = 64
#: Slots are made in runs of so many, and each task makes several runs.
SLOT_RUN, TASK_SLOTS = 10_000, 100_000
SEED = 20_250_101
#: Weights of the sources in the order of their names, repeating; the mix has
#: SHARE times all words and at most MAX_PASSES times those of a source.
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_PASSES = 2.0

SPACES = r"[\x20\x09-\x0D]+"
#: A word with the white space after it; the first one also has what stands before it.
SPACED_WORD = r"(?:^[\x20\x09-\x0D]+)?[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"


def size_in_words(text: Column) -> Column:
    """Words of a text; a NULL text has none."""
    return F.coalesce(F.size(F.array_remove(F.split(text, SPACES), "")), F.lit(0)).cast("long")


def with_targets(sources: DataFrame, weights=WEIGHTS, share: float = SHARE, max_passes: float = MAX_PASSES) -> DataFrame:
    """Add ``target`` to ``sources`` (source, source_size), in words.

    Sources share ``share`` times all words by weight.  A source whose share
    exceeds ``max_passes`` times its size stops there and the excess goes to the
    others by weight.  The sources that stop are those with the least size per
    weight, so one ordered running sum finds them.  The windows run over one row
    per source.
    """
    names = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("per_weight", F.col("source").asc_nulls_last())
    before, everything = by_cap.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    weight = F.get(F.array(*map(F.lit, weights)), (F.row_number().over(names) - 1) % len(weights))
    cap = F.col("source_size") * F.lit(max_passes)
    left = F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        sources.withColumn("weight", weight)
        .withColumn("cap", cap)
        .withColumn("per_weight", F.col("cap") / F.col("weight"))
        .withColumn("level", left / weight_left)
        # Levels rise up to the first source whose cap is above its own, and fall after it.
        .withColumn("level", F.max(F.when(F.col("per_weight") >= F.col("level"), F.col("level"))).over(everything))
        .withColumn("target", F.least("cap", F.col("weight") * F.coalesce("level", F.col("per_weight"))))
        .select("source", "source_size", "target")
    )


def lay_end_to_end(docs: DataFrame) -> DataFrame:
    """Add ``start``: the words of the same source before each document.

    ``docs`` has source, doc_id, size, text_hash.  Documents are dealt into
    parts by hash, as many as a part then has documents; each part sums its own,
    and the parts' totals are summed in turn, so a source of any size is spread
    out.
    """
    parts = max(1, isqrt(docs.count()))
    dealt = docs.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(parts)).cast("int"))
    totals = dealt.groupBy("source", "part").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("source").alias("o_source"),
        F.col("part").alias("o_part"),
        F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"),
    )
    within = (
        Window.partitionBy("source", "part").orderBy("doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        dealt.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(offsets, F.col("source").eqNullSafe(F.col("o_source")) & (F.col("part") == F.col("o_part")))
        .withColumn("start", F.col("offset") + F.col("inside"))
        .drop("part", "inside", "offset", "o_source", "o_part")
    )


def draw_shards(owed: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks per shard and source: multinomial draws whose totals are exactly ``owed``."""
    left, counts = owed.astype(np.int64).copy(), np.zeros((shards, len(owed)), np.int64)
    rng = np.random.Generator(np.random.Philox(seed))
    for shard in range(shards):
        slots = -(-int(left.sum()) // (shards - shard))
        while slots:
            draw = np.minimum(rng.multinomial(slots, left / left.sum()), left)
            counts[shard] += draw
            left -= draw
            slots -= int(draw.sum())
    return counts


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """``index`` under the pseudorandom permutation of 0..size-1 that ``key`` picks.

    A four-round Feistel network permutes the next even power of two; a value
    that lands outside the range goes through it again until it is inside.
    """
    half = (np.ceil(np.log2(np.maximum(size, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.ones(len(index), bool)
    limit, key = size.astype(np.uint64), key.astype(np.uint64)
    while todo.any():
        left, right = out[todo] >> half[todo], out[todo] & mask[todo]
        for turn in range(1, 5):
            left, right = right, left ^ (mixed(right + key[todo] + np.uint64(turn << 56)) & mask[todo])
        out[todo] = (left << half[todo]) | right
        todo = out >= limit
    return out.astype(np.int64)


def draw_slots(sources: DataFrame, block_words: int, shards: int, seed: int) -> DataFrame:
    """The mix as rows (shard, slot, source, block): which block fills which slot.

    ``sources`` has source, source_size, target.  The draw itself sees one row
    per source; the slots are then made in parallel.
    """

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        s = pd.concat(frames).sort_values("source", na_position="last", ignore_index=True)
        blocks = -(-s["source_size"].to_numpy() // block_words)
        # Whole blocks nearest to the target; a last, shorter block counts by its length.
        owed = np.rint(s["target"].to_numpy() * blocks / np.maximum(s["source_size"].to_numpy(), 1)).astype(np.int64)
        counts = draw_shards(owed, shards, seed)
        first = np.cumsum(counts, axis=0) - counts
        slot = np.cumsum(counts, axis=1) - counts
        for i in range(len(s)):
            yield pd.DataFrame(
                {
                    "source": [s["source"][i]] * shards,
                    "source_no": i,
                    "blocks": blocks[i],
                    "shard": np.arange(shards),
                    "first": first[:, i],
                    "first_slot": slot[:, i],
                    "n": counts[:, i],
                }
            )

    drawn = sources.where("source_size > 0").coalesce(1).mapInPandas(
        draw, "source string, source_no int, blocks long, shard int, first long, first_slot long, n long"
    )

    @F.pandas_udf("long")
    def block(k: pd.Series, blocks: pd.Series, source_no: pd.Series) -> pd.Series:
        n = blocks.to_numpy()
        turn = k.to_numpy() // n
        key = mixed((source_no.to_numpy() + 1).astype(np.uint64) * np.uint64(1_000_003) + turn.astype(np.uint64) + np.uint64(seed))
        return pd.Series(permuted(k.to_numpy() % n, n, key))

    draws = stored(drawn.where("n > 0"), "draws")
    tasks = 1 + (draws.agg(F.sum("n")).first()[0] or 0) // TASK_SLOTS
    last = F.least(F.col("run") + SLOT_RUN, "n") - 1
    return (
        draws.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(SLOT_RUN).cast("long"))).alias("run"))
        .repartition(tasks, "shard", "source_no", "run")
        .select("*", F.explode(F.sequence("run", last)).alias("i"))
        .select(
            "shard",
            (F.col("first_slot") + F.col("i")).alias("slot"),
            "source",
            block(F.col("first") + F.col("i"), "blocks", "source_no").alias("block"),
        )
    )


def plan_mix(docs: DataFrame, block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = SEED):
    """Documents' places and the drawn slots, as two stored tables.

    Rows with equal doc_id and text are one document, of the first source by name.

    The first has doc_id, text_hash, source, size, start, source_size, target;
    the second shard, slot, source, block.
    """
    rows = docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), size_in_words(F.col("text")).alias("size"))
    once = rows.groupBy("doc_id", "text_hash").agg(F.min("source").alias("source"), F.max("size").alias("size"))
    sizes = stored(once, "sizes")
    sources = stored(with_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))), "sources")
    targets = sources.withColumnRenamed("source", "t_source")
    laid = lay_end_to_end(sizes).join(targets, F.col("source").eqNullSafe(F.col("t_source"))).drop("t_source")
    return stored(laid, "laid"), stored(draw_slots(sources, block_words, shards, seed), "slots")


def pieces(laid: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per document and block it reaches into: ``at`` is the first word, ``words`` their number, ``place`` the first word's within the source."""
    last = F.greatest(F.col("start") + F.col("size") - 1, F.col("start"))
    block = F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor(last / block_words)))
    begin = F.greatest(F.col("start"), F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    return (
        laid.where("size > 0")
        .select("doc_id", "text_hash", "source", "start", "size", block.alias("block"))
        .select("doc_id", "text_hash", "source", "block", (begin - F.col("start")).alias("at"), (end - begin).alias("words"), begin.alias("place"))
    )


def _same_block(left: DataFrame, right: DataFrame) -> Column:
    return left["source"].eqNullSafe(right["source"]) & (left["block"] == right["block"])


def mix_documents(docs: DataFrame, block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """The mixed corpus, one row per block: shard, slot, source, doc_ids, text.

    The text is made of the stretches of documents in the block, in their order
    in the source and with their own white space; a line feed parts documents.
    ``doc_ids`` has the document of each stretch.  Needs doc_id, source and text.
    """
    laid, slots = plan_mix(docs, block_words, shards, seed)
    cut = pieces(laid, block_words)
    drawn = cut.join(slots, _same_block(cut, slots)).select(
        cut["doc_id"].alias("d"), cut["text_hash"].alias("h"), "shard", "slot", slots["source"].alias("from"), "place", "at", "words"
    )
    per_doc = drawn.groupBy("d", "h").agg(F.collect_list(F.struct("shard", "slot", "from", "place", "at", "words")).alias("takes"))
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    words = F.regexp_extract_all("text", F.lit(SPACED_WORD), F.lit(0))
    stretch = F.array_join(F.slice("all_words", (F.col("t.at") + 1).cast("int"), F.col("t.words").cast("int")), "")
    return (
        rows.join(per_doc, rows["doc_id"].eqNullSafe(F.col("d")) & (rows["text_hash"] == F.col("h")))
        .select("doc_id", words.alias("all_words"), "takes")
        .select("doc_id", "all_words", F.explode("takes").alias("t"))
        .select("t.shard", "t.slot", F.col("t.from").alias("source"), F.struct("t.place", "doc_id", stretch.alias("text")).alias("part"))
        .groupBy("shard", "slot", "source")
        # Repeated rows bring the same stretch more than once.
        .agg(F.array_sort(F.array_distinct(F.collect_list("part"))).alias("parts"))
        .select("shard", "slot", "source", F.col("parts.doc_id").alias("doc_ids"), F.array_join("parts.text", "\n").alias("text"))
    )


def mixture_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document.

    Columns: doc_id, size, source_size, target (both of its source), taken.
    Documents without text or words have size 0 and give nothing; those without
    a source form one source of their own, last in order; a row that stands twice
    counts and is returned once; an empty table gives no rows.
    """
    laid, slots = plan_mix(read_table(spark, data_dir, "documents"))
    times = slots.groupBy("source", "block").agg(F.count(F.lit(1)).alias("times"))
    cut = pieces(laid)
    taken = (
        cut.join(times, _same_block(cut, times))
        .groupBy(cut["doc_id"].alias("d"), cut["text_hash"].alias("h"))
        .agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
    )
    return laid.join(taken, laid["doc_id"].eqNullSafe(F.col("d")) & (laid["text_hash"] == F.col("h")), "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )
