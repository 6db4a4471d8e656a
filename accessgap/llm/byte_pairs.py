"""Byte-pair encoding and decoding of whole texts, with a segment tree per piece.

A text is cut into pieces (words, numbers, punctuation, white space), and each piece
starts as single bytes.  The encoder keeps joining the neighbouring pair that the
vocabulary learned first, the leftmost of equal ones.  A segment tree over the ranks of
all neighbouring pairs has that pair at its root.  A merge changes three of its leaves,
so each costs a logarithmic number of steps, also in a piece of a million characters.

Almost all pieces are so short that their tree is one row of leaves below a root.  Those
that a worker hasn't met before are merged together, as the rows of one matrix.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessgap.llm.hashing import text_groups
from accessgap.llm.storage import read_table

# How the byte-level vocabularies cut texts into pieces.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Nodes under each node of the segment tree, and so the pairs of a short piece at most.
FAN_OUT = 32
#: Tokens of short pieces are remembered, for up to so many pieces per worker.
MEMORY = 150_000
#: Texts are encoded in groups of about so many characters, and decoded in groups of rows.
GROUP_CHARS, DECODED_ROWS = 1 << 18, 500

_BITS = 32
_POSITION = (1 << _BITS) - 1
_NONE = 1 << 62


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file.

    Visible Latin-1 characters stand for themselves, the other bytes for letters from
    256 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def merge_pairs(tokens: list[int], ranks: dict[int, int], joined: list[int]) -> list[int]:
    """Join neighbouring tokens, lowest rank first and leftmost of equal ones, until none can be.

    ``ranks`` gives the rank of each pair that can be merged, under ``left << _BITS | right``,
    and ``joined`` the token that a merge of that rank makes.
    """
    pairs = len(tokens) - 1
    # A leaf holds the rank above the position, so that the least one is also the leftmost.
    leaves = [_NONE] * pairs
    for at in range(pairs):
        rank = ranks.get(tokens[at] << _BITS | tokens[at + 1])
        if rank is not None:
            leaves[at] = rank << _BITS | at
    levels = [leaves]
    while len(levels[-1]) > FAN_OUT:
        below = levels[-1]
        levels.append([min(below[i : i + FAN_OUT]) for i in range(0, len(below), FAN_OUT)])
    root, steps = levels[-1], list(pairwise(levels))
    before, after = list(range(-1, pairs)), list(range(1, pairs + 2))

    while root and (least := min(root)) != _NONE:
        at = least & _POSITION
        gone = after[at]
        right = after[at] = after[gone]
        tokens[at], tokens[gone] = joined[least >> _BITS], -1
        left = before[at]
        leaves[at] = _NONE
        if right <= pairs:
            before[right] = at
            leaves[gone] = _NONE
            rank = ranks.get(tokens[at] << _BITS | tokens[right])
            if rank is not None:
                leaves[at] = rank << _BITS | at
        if left >= 0:
            rank = ranks.get(tokens[left] << _BITS | tokens[at])
            leaves[left] = _NONE if rank is None else rank << _BITS | left
        if steps:
            for place in {left, at, gone} - {-1, pairs}:
                for below, above in steps:
                    place //= FAN_OUT
                    least = min(below[place * FAN_OUT : (place + 1) * FAN_OUT])
                    if above[place] == least:
                        break
                    above[place] = least
    return [t for t in tokens if t >= 0]


class Vocabulary(dict):
    """A byte-level vocabulary; as a dictionary it holds the tokens of short pieces seen before, as bytes."""

    def __init__(self, definition: str):
        super().__init__()
        parts = json.loads(definition)
        model, added = parts["model"], parts["added_tokens"]
        splitter = parts["pre_tokenizer"] or {}
        if model["type"] != "BPE" or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or parts["normalizer"]:
            raise ValueError("not a byte-level vocabulary that takes texts as they are")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("added tokens that depend on the text beside them are not supported")
        ids, letters = model["vocab"], byte_letters()
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {ids[a] << _BITS | ids[b]: rank for rank, (a, b) in enumerate(merges)}
        self.joined = [ids[a + b] for a, b in merges]
        self.bytes = [ids[letter] for letter, _ in sorted(letters.items(), key=lambda x: x[1])]
        self.special = {t["content"]: t["id"] for t in added}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_text = regex.compile(f"({'|'.join(map(regex.escape, longest_first))})") if added else None
        # Numbers outside the vocabulary stand for nothing.
        self.text_of = defaultdict(bytes, {i: bytes(letters[c] for c in token) for token, i in ids.items()})
        self.text_of |= {i: text.encode() for text, i in self.special.items()}
        # The same tables as arrays: pairs in order with their ranks, an impossible pair last.
        self._pairs = np.array([*sorted(self.ranks), _NONE])
        self._pair_ranks = np.array([self.ranks.get(p, 0) for p in self._pairs.tolist()])
        self._joined, self._bytes = np.array(self.joined), np.array(self.bytes)

    def __missing__(self, piece: str) -> bytes:
        """Special tokens, and long pieces, which are merged each time they are met."""
        if piece in self.special:
            tokens = [self.special[piece]]
        else:
            tokens = merge_pairs([self.bytes[b] for b in piece.encode("utf-8", "replace")], self.ranks, self.joined)
        return np.array(tokens, np.int32).tobytes()

    def _leaves(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        pair = left << _BITS | right
        found = np.searchsorted(self._pairs, pair)
        return np.where(self._pairs[found] == pair, self._pair_ranks[found] << _BITS | at, _NONE)

    def learn(self, pieces: Iterable[str]) -> None:
        """Merge all short ones of these pieces together and remember their tokens."""
        coded = {p: c for p in pieces if len(p) <= FAN_OUT and 0 < len(c := p.encode("utf-8", "replace")) <= FAN_OUT}
        if not coded:
            return
        if len(self) + len(coded) > MEMORY:
            self.clear()
        size = np.array([len(c) for c in coded.values()])
        # Two spare columns: one after the last token, one that position -1 stands for.
        width = int(size.max()) + 2
        place = np.arange(width)
        tokens = np.full((len(size), width), -1, np.int64)
        tokens[place < size[:, None]] = self._bytes[np.frombuffer(b"".join(coded.values()), np.uint8)]
        before, after = np.tile(place - 1, (len(size), 1)), np.tile(place + 1, (len(size), 1))
        leaves = np.full_like(tokens, _NONE)
        row, at = np.nonzero(place < size[:, None] - 1)
        leaves[row, at] = self._leaves(tokens[row, at], tokens[row, at + 1], at)
        row = np.arange(len(size))
        while len(row):
            root = leaves[row].min(axis=1)
            row, root = row[root != _NONE], root[root != _NONE]
            at = root & _POSITION
            gone, left = after[row, at], before[row, at]
            right = after[row, gone]
            tokens[row, at] = made = self._joined[root >> _BITS]
            tokens[row, gone], leaves[row, gone] = -1, _NONE
            after[row, at], before[row, right] = right, at
            leaves[row, at] = self._leaves(made, tokens[row, right], at)
            leaves[row, left] = self._leaves(tokens[row, left], made, left)
        left_over = tokens >= 0
        flat, end = tokens[left_over].astype(np.int32).tobytes(), (4 * np.cumsum(left_over.sum(axis=1))).tolist()
        self.update((piece, flat[a:b]) for piece, a, b in zip(coded, [0, *end], end))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The tokens of each text; a NULL text has none."""
        pieces, ends = [], []
        for text in texts:
            # Every other part is a special token written out.
            for i, part in enumerate(self.special_text.split(text or "") if self.special_text else [text or ""]):
                pieces += [part] if i % 2 else PIECES.findall(part)
            ends.append(len(pieces))
        tokens = list(map(self.get, pieces))
        new = [i for i, known in enumerate(tokens) if known is None]
        self.learn({pieces[i] for i in new} - self.special.keys())
        for i in new:
            tokens[i] = self[pieces[i]]
        return [np.frombuffer(b"".join(tokens[a:b]), np.int32) for a, b in pairwise([0, *ends])]

    def decode(self, tokens: Iterable[int]) -> str:
        """The text of the tokens; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.text_of.__getitem__, tokens)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def vocabulary(definition: str) -> Vocabulary:
    """One vocabulary per worker process, kept from task to task."""
    return Vocabulary(definition)


def load_definition(path: str | None = None) -> str:
    """The vocabulary file's text, which is sent to the executors."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def add_token_ids(docs: DataFrame, definition: str, text: str = "text", name: str = "token_ids") -> DataFrame:
    """Add the tokens of ``text`` as ``name``, an array of int (replacing a column of that name).

    NULL and empty texts have an empty array.  A special token written out in a text is
    taken as that token.
    """

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = vocabulary(definition)
        for texts in batches:
            for group in text_groups(texts, GROUP_CHARS):
                yield pd.Series(words.encode(texts[group].tolist()), dtype=object)

    return docs.withColumn(name, encode(F.col(text)))


def add_decoded_text(docs: DataFrame, definition: str, tokens: str = "token_ids", name: str = "decoded_text") -> DataFrame:
    """Add the text that ``tokens`` stand for as ``name`` (replacing a column of that name).

    NULL and empty arrays give an empty text; numbers outside the vocabulary are left out.
    """

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = vocabulary(definition)
        for ids in batches:
            for first in range(0, len(ids), DECODED_ROWS):
                some = ids[first : first + DECODED_ROWS]
                yield pd.Series(["" if t is None else words.decode(t.tolist()) for t in some], dtype=object)

    return docs.withColumn(name, decode(F.col(tokens)))


def document_round_trip(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return digests of both results.

    Columns: doc_id, n_tokens, ids_sha256 over the decimal tokens joined by commas, and
    decoded_sha256 over the decoded text.  Repeated rows are returned each time; an empty
    table gives no rows.
    """
    definition = load_definition(vocabulary_path)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = add_decoded_text(add_token_ids(docs, definition), definition)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"),
    )
