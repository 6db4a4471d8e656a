"""The byte-pair encoder against the library that its vocabulary file belongs to."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from accessgap.llm.byte_pairs import Vocabulary, add_decoded_text, add_token_ids, document_round_trip, load_definition


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def odd_texts() -> list[str]:
    rng = random.Random(2)
    letters = "ab ehtrn's\n\t1é한-=  "
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 120))) for _ in range(500)]
    special = ["<|endoftext|>", " a <|endoftext|> <|endoftext|>b", "<|endof<|endoftext|>text|>"]
    return [*texts, *special, "", "a" * 20000, "=-" * 9000, "한글" * 3000, " " * 500, "\x00\x7f"]


def test_tokens_equal_the_librarys(library):
    texts = odd_texts()
    vocabulary = Vocabulary(load_definition())
    for _ in range(2):  # the second time from memory
        ours = [ids.tolist() for ids in vocabulary.encode(texts)]
        theirs = library.encode_batch(texts, add_special_tokens=False)
        assert ours == [t.ids for t in theirs]
    assert [vocabulary.decode(ids) for ids in ours] == texts


def test_decoding_any_tokens_equals_the_librarys(library):
    vocabulary, rng = Vocabulary(load_definition()), random.Random(4)
    for _ in range(200):
        ids = [rng.randrange(50257) for _ in range(rng.randint(0, 60))]
        assert vocabulary.decode(ids) == library.decode(ids, skip_special_tokens=False)
    assert vocabulary.decode([10**6]) == ""


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "It's 12", 5), (3, "It's 12", 5)], "id long, text string, token_ids long")
    definition = load_definition()
    out = add_decoded_text(add_token_ids(docs, definition), definition).orderBy("id").collect()
    assert [r.decoded_text for r in out] == ["", "", "It's 12", "It's 12"]
    assert out[0].token_ids == [] and out[2].token_ids == out[3].token_ids


def test_digests_of_a_table(spark, library, tmp_path):
    texts = [None, "", *odd_texts()[:60]]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = document_round_trip(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
