"""Token counts of a sentencepiece vocabulary, mostly without running its merges.

Pieces of such a vocabulary carry the word-start mark only at their front, so a
text can be cut before each run of spaces and the parts encoded on their own.
Many parts are whole vocabulary entries.  Which entries really encode as one
token is proved once, by encoding every entry; those parts are then counted by
a lookup, and only the others go through the merge procedure.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessgap.llm.storage import read_table

MARK = "▁"
MAX_TOKENS = 4096
#: Parts merged once are remembered, up to this many per worker.
MEMORY = 1_000_000

_PARTS = re.compile(r" *[^ ]+| +$")


def load_model(path: str) -> bytes:
    """The model file's bytes, which are sent to the executors."""
    with open(path, "rb") as f:
        return f.read()


def _processor(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


def parts_are_independent(model: bytes) -> bool:
    """True when no piece continues past a word start and spaces are kept as written."""
    sp = _processor(model)
    pieces = (sp.id_to_piece(i) for i in range(sp.get_piece_size()))
    joined = any(MARK in p.lstrip(MARK) for p in pieces)
    return not joined and sp.encode("a  b ", out_type=str)[0].startswith(MARK) and sp.decode(sp.encode("a  b ")) == "a  b "


def whole_tokens(model: bytes) -> frozenset[str]:
    """The word-start entries that encode alone as exactly one token, without their mark."""
    sp = _processor(model)
    candidates = [sp.id_to_piece(i) for i in range(sp.get_piece_size()) if sp.id_to_piece(i).startswith(MARK)]
    words = [p[1:].replace(MARK, " ") for p in candidates]
    words = [w for w in words if w]
    return frozenset(w for w, ids in zip(words, sp.encode(words, num_threads=1)) if len(ids) == 1)


class PartCounts(dict):
    """Tokens of a part, looked up or merged on first sight."""

    def __init__(self, model: bytes, whole: frozenset[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self._sp, self._whole = _processor(model), whole

    def __missing__(self, part: str) -> int:
        if len(self) > len(self._whole) + MEMORY:
            self.clear()
            self.update(dict.fromkeys(self._whole, 1))
        n = self[part] = len(self._sp.encode(part))
        return n


@lru_cache(maxsize=1)
def _part_counts(model: bytes, whole: frozenset[str]) -> PartCounts:
    """One lookup table per worker process, kept from task to task."""
    return PartCounts(model, whole)


def count_tokens(text: str | None, counts: PartCounts) -> int:
    """Tokens of one text; a NULL text counts as empty."""
    if not text:
        return 0
    if "  " not in text and text[0] != " " and text[-1] != " ":
        return sum(map(counts.__getitem__, text.split(" ")))
    # A part keeps its spaces but one, which the encoder adds in front again.
    parts = _PARTS.findall(" " + text)
    return sum(counts[p[1:]] if len(p) > 1 else _space(counts) for p in parts)


def _space(counts: PartCounts) -> int:
    """Tokens of a single space that no word follows."""
    return counts["x "] - counts["x"]


def add_token_counts(docs: DataFrame, model_path: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add the token count of ``text`` as ``name`` (replacing a column of that name)."""
    model = load_model(model_path)
    if not parts_are_independent(model):
        raise ValueError(f"{model_path}: its pieces run across word starts, so texts can't be counted in parts")
    whole = whole_tokens(model)

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = _part_counts(model, whole)
        for texts in batches:
            yield pd.Series([count_tokens(t, counts) for t in texts], dtype="int64")

    return docs.withColumn(name, tokens(F.col(text)))


def document_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None, max_tokens: int = MAX_TOKENS
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``max_tokens``.

    Columns: doc_id, n_bytes, n_tokens, over_limit.  NULL and empty texts have
    0 bytes and 0 tokens; repeated rows are counted and returned each time; an
    empty table gives no rows.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return add_token_counts(docs, model_path).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > max_tokens).alias("over_limit"),
    )
