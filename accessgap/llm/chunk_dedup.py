"""Find passages that repeat across documents by content-defined chunks.

Texts are cut where a gear rolling hash over the last 16 bytes has four leading
zero bits, unless such a place came just before.  Cuts depend on nearby bytes of
the same text alone, so an insertion moves only the cuts around it and equal passages are cut
alike wherever they stand.  Chunks are compared by digest; neighbouring chunks
that other documents have too, and the same document first, make up a repeated
passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accessgap.llm.hashing import joined, mixed, stretch_hashes, text_groups
from accessgap.llm.storage import read_table, stored

CUT_BITS = 4
#: A place to cut doesn't count within so many bytes after another one.
MIN_GAP = 8
#: Passages are reported from this length on, together with those right beside them.
MIN_PASSAGE_BYTES = 100

_GEAR = (mixed(np.arange(1000, 1256, dtype=np.uint64)) & np.uint64(0xFFFF)).astype(np.uint16)


def gear_hashes(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The gear hash at every byte: ``h = (h << 1) + gear[byte]`` in 16 bits, from 0 at each text.

    Bits shifted out are gone, so a value covers 16 bytes; doubling the covered
    stretch four times gives the same as rolling along.  ``at`` holds where texts
    start, and the end of the last one.
    """
    h = _GEAR[data]
    for k in (1, 2, 4, 8):
        longer = h.copy()
        longer[k:] += h[:-k] << np.uint16(k)
        h = longer
    # The first bytes of a text again, without those of the text before.
    place, end, rolled = at[:-1], at[1:], np.zeros(len(at) - 1, np.uint16)
    for _ in range(16):
        inside = place < end
        place, end, rolled = place[inside], end[inside], rolled[inside]
        rolled = (rolled << np.uint16(1)) + _GEAR[data[place]]
        h[place] = rolled
        place = place + 1
    return h


def cut_places(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where chunks end within their texts."""
    places = np.flatnonzero(gear_hashes(data, at) >> np.uint16(16 - CUT_BITS) == 0) + 1
    text = np.searchsorted(at, places, "left")
    return places[(np.diff(places, prepend=-MIN_GAP) >= MIN_GAP) | (np.diff(text, prepend=-1) != 0)]


def chunk_texts(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start, end (bytes within the text) and digest of every chunk."""
    data, at = joined(texts)
    edges = np.union1d(cut_places(data, at), at)
    starts, ends = edges[:-1], edges[1:]
    text = np.searchsorted(at, starts, "right") - 1
    # The line feed that parts the texts belongs to none.
    ends = np.minimum(ends, at[text + 1] - 1)
    some = ends > starts
    starts, ends, text = starts[some], ends[some], text[some]
    return text, starts - at[text], ends - at[text], stretch_hashes(data, starts, ends)


def _chunk_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        texts, ids = b["text"].tolist(), b["doc_id"].to_numpy()
        for group in text_groups(texts):
            text, start, end, digest = chunk_texts(texts[group])
            yield pd.DataFrame({"doc_id": ids[group][text], "start": start, "end": end, "digest": digest.view(np.int64)})


def repeated_passages(docs: DataFrame, min_bytes: int = MIN_PASSAGE_BYTES) -> DataFrame:
    """(doc_id, start, end, n_chunks, first_doc_id) for each passage other documents have too.

    ``start`` and ``end`` are byte offsets in the UTF-8 text; ``first_doc_id`` is
    the smallest document that has the passage's chunks, each of them.  Needs ``doc_id`` and
    ``text``.  Rows without a doc_id are left out, rows that share one are one
    document, and NULL or empty texts have no passages.
    """
    chunks = (
        docs.select("doc_id", "text")
        .where("doc_id is not null and text is not null")
        .mapInPandas(_chunk_rows, "doc_id long, start int, end int, digest long")
    )
    shared = stored(
        chunks.groupBy(F.col("digest").alias("same")).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first <> last"),
        "shared-chunks",
    )
    found = chunks.join(shared, F.col("digest") == F.col("same")).select("doc_id", "start", "end", "first").distinct()
    in_order = Window.partitionBy("doc_id").orderBy("start")
    apart = F.col("start") != F.coalesce(F.lag("end").over(in_order), F.lit(-1))
    other = apart | (F.col("first") != F.lag("first").over(in_order))
    run = Window.partitionBy("doc_id", "run")
    return (
        found.withColumns({"apart": apart.cast("int"), "other": other.cast("int")})
        .withColumns({"run": F.sum("apart").over(in_order), "part": F.sum("other").over(in_order)})
        .groupBy("doc_id", "run", "part")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.count(F.lit(1)).alias("n_chunks"), F.min("first").alias("first_doc_id"))
        .withColumn("bytes", F.max("end").over(run) - F.min("start").over(run))
        .where(F.col("bytes") >= min_bytes)
        .drop("run", "part", "bytes")
    )


def cut_out(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the byte spans; a character cut in half goes as well."""
    data, out, at = text.encode("utf-8", "replace"), [], 0
    for start, end in sorted(spans):
        out.append(data[at:start])
        at = max(at, end)
    return b"".join([*out, data[at:]]).decode("utf-8", "ignore")


def remove_repeats(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with each passage left only in the first document that has it."""
    later = passages.where("doc_id <> first_doc_id").groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("start", "end")).alias("_spans"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if t is None or s is None else cut_out(t, [(x["start"], x["end"]) for x in s]) for t, s in zip(texts, spans)])

    rows = docs.select(F.struct("*").alias("row")).join(later, F.col("row.doc_id") == F.col("_id"), "left")
    return rows.select(*[cut("row.text", "_spans").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repeated passages of all documents; see :func:`repeated_passages`."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
