"""Archives are read back as written, and mixes meet their targets."""

from __future__ import annotations

import collections
import hashlib

import numpy as np
from pyspark.sql import functions as F

from accessgap.llm import mixture, warc
from accessgap.llm.storage import new_folder


def test_archives_round_trip(spark):
    long = "<p>é" + "x" * 200
    pages = {1: ("http://www.b.example/x", long), 2: ("https://a.example/", "short"), 3: ("https://a.example/", "short"), 4: (None, None), 5: ("http://b.example/x", long), 6: ("http://c.example", "y\r\n\r\nWARC/1.1\r\n" * 9000)}
    rows = spark.createDataFrame([(i, *p) for i, p in pages.items()], "page_id long, url string, html string").repartition(3)
    folder = new_folder(spark, "test-archives")
    warc.write_archives(rows, folder, F.timestamp_seconds("page_id"))
    history = warc.merge_indexes(warc.read_archives(spark, folder)).collect()
    assert [r.url_key for r in history] == sorted(r.url_key for r in history)
    for r in history:
        payload = (pages[r.page_id][1] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 1) if r.page_id == 5 else ("response", None))
    assert len(history) == 6


def test_loser_tree_merges_any_number_of_runs():
    rng = np.random.default_rng(3)
    for k in [0, 1, 2, 3, 7, 16]:
        runs = [sorted((str(rng.integers(9)), "t", int(rng.integers(5))) for _ in range(rng.integers(0, 20))) for _ in range(k)]
        assert list(warc.LoserTree(runs)) == sorted(e for run in runs for e in run)


def test_mix_meets_targets_and_repeats_evenly(spark):
    sizes = {"a": 60, "b": 500, "c": 300, None: 80}
    rows = [(n * 1000 + i, s, " ".join(["w"] * (i % 90))) for n, (s, k) in enumerate(sizes.items()) for i in range(k)] + [(9999, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    laid, slots = mixture.plan_mix(docs)
    words, target = collections.Counter(), {}
    for r in laid.collect():
        words[r.source] += r.size
        target[r.source] = r.target
    assert abs(sum(target.values()) - 1.5 * sum(words.values())) < 1e-6
    assert all(target[s] <= 2 * words[s] for s in words)
    times = collections.defaultdict(collections.Counter)
    for r in slots.collect():
        times[r.source][r.block] += 1
    for s, blocks in times.items():
        assert max(blocks.values()) <= 2
        assert max(blocks.values()) - min(blocks.get(b, 0) for b in range(-(-words[s] // mixture.BLOCK_WORDS))) <= 1
    mixed = collections.Counter()
    for r in mixture.mix_documents(docs).collect():
        mixed[r.source] += len(r.text.split())
    for s in words:
        assert abs(mixed[s] - target[s]) <= mixture.BLOCK_WORDS
    again = mixture.plan_mix(docs.repartition(5))[1]
    assert sorted(map(str, again.collect())) == sorted(map(str, slots.collect()))


def test_mixed_blocks_are_whole_and_keep_white_space(spark):
    texts = {i: "  " + "".join(f"w{i}x{k}" + ("\n    " if k % 7 == 0 else "\t" if k % 5 == 0 else " ") for k in range(20 + i)) for i in range(30)}
    docs = spark.createDataFrame([(i, "a", t) for i, t in texts.items()], "doc_id long, source string, text string")
    laid = {r.doc_id: r.start for r in mixture.plan_mix(docs)[0].collect()}
    whole = "\n".join(texts[i] for i in sorted(laid, key=laid.get))
    blocks = mixture.mix_documents(docs).collect()
    assert len({(r.shard, r.slot) for r in blocks}) == len(blocks)
    assert all(r.text in whole for r in blocks)
    assert sum(len(r.text.split()) != mixture.BLOCK_WORDS for r in blocks) <= 2
    assert all(r.doc_ids == sorted(r.doc_ids, key=laid.get) for r in blocks)


def test_taken_words_are_those_of_the_mix_and_repeated_rows_count_once(spark, tmp_path):
    rows = [(i, "ab"[i % 2] if i % 5 else None, " ".join(f"w{i}x{k}" for k in range(37 * i))) for i in range(12)]
    schema = "doc_id long, source string, text string"
    results = []
    for name, table in (("once", rows), ("repeated", [*rows, rows[7], rows[7], rows[4]])):
        folder = f"{tmp_path}/{name}"
        docs = spark.createDataFrame(table, schema)
        docs.write.parquet(f"{folder}/documents.parquet")
        mixed = collections.Counter(w[1:].split("x")[0] for r in mixture.mix_documents(docs).collect() for w in r.text.split())
        plan = mixture.mixture_plan(spark, folder).collect()
        assert {r.doc_id: r.taken for r in plan} == {i: mixed[str(i)] for i, _, _ in rows}
        assert all(r.taken <= 2 * r.size and r.size == 37 * r.doc_id for r in plan)
        results.append(sorted(map(str, plan)))
    assert results[0] == results[1]


def test_permutation_is_one():
    for n in [1, 2, 3, 17, 1000]:
        out = mixture.permuted(np.arange(n), np.full(n, n), np.full(n, 7))
        assert sorted(out.tolist()) == list(range(n))


def test_empty_tables_give_no_rows(spark, tmp_path):
    from accessgap.llm import chunk_dedup, kneser_ney, masked_lm, ngram_join, phrase_index, pseudonyms, quality_rules

    schemas = {
        "documents": "doc_id long, text string, lang string, source string, n_chars long",
        "pages": "page_id long, url string, html string",
        "benchmark": "item_id long, text string",
        "labels": "doc_id long, quality int, toxic int",
    }
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    for query in (
        quality_rules.document_quality,
        ngram_join.document_groups,
        warc.capture_history,
        chunk_dedup.document_repeats,
        kneser_ney.document_perplexity,
        pseudonyms.document_pseudonyms,
        phrase_index.document_contamination,
        masked_lm.document_likelihood,
        mixture.mixture_plan,
    ):
        assert query(spark, str(tmp_path)).collect() == [], query.__name__
