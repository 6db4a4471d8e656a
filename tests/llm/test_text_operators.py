"""The corpus operators against plain Python on small made-up rows."""

from __future__ import annotations

import collections
import itertools
import os
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from accessgap.llm import chunk_dedup, kneser_ney, masked_lm, ngram_join, phrase_index, pseudonyms, quality_rules, token_counts
from accessgap.llm.hashing import mixed, word_hashes
from accessgap.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string"


def prose(seed: int, n: int) -> list[str]:
    """Made-up words, the same for the same seed."""
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list("abcdeéñ"), 5)) for _ in range(n)]


BASE, OTHER = prose(1, 120), prose(2, 90)
PASSAGE = prose(3, 60)
TEXTS = {
    1: " ".join(BASE),
    2: " ".join(BASE),
    3: " ".join(BASE[:60] + ["changed"] + BASE[61:]).upper(),
    4: " ".join(BASE[:30] + OTHER[:60] + BASE[90:]),
    5: " ".join(OTHER),
    6: "\n".join([" ".join(OTHER[:20])] * 6),
    7: None,
    8: "",
    9: " \t\n ",
    10: "one",
    11: "one two",
    12: "#* a | b <c> " * 30,
    13: " ".join(prose(4, 40) + PASSAGE + prose(5, 40)),
    14: " ".join(prose(6, 55) + PASSAGE + prose(7, 10)),
    15: " ".join(prose(8, 30_000)),
    16: "ONE",
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, "hub" if i % 3 else None, None, "kept") for i, t in TEXTS.items()]
    # One row stands twice.
    return spark.createDataFrame([*rows, rows[0]], SCHEMA).repartition(3).cache()


def expected_groups() -> dict[int, int]:
    sets = {}
    for i, t in TEXTS.items():
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_near_duplicate_groups(docs):
    rows = ngram_join.near_duplicate_groups(docs).collect()
    assert len(rows) == len(TEXTS) + 1
    assert {r.doc_id: r.component_id for r in rows} == expected_groups()
    kept = ngram_join.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(expected_groups().values())


def test_no_link_is_lost_among_many_near_copies(spark):
    """Copies with one to nine changed words link to some and not to others."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(60):
        words = list(BASE)
        for k in rng.choice(len(words), i % 10, replace=False):
            words[k] = f"new{i}x{k}"
        rows.append((i, " ".join(words)))
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(116)} for i, t in rows}
    group = {i: i for i in sets}
    for _ in range(4):
        for a in sets:
            for b in sets:
                if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = ngram_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == group


def test_texts_are_not_moved_to_find_the_ngrams_of_a_few(spark, monkeypatch):
    rows = [(i, " ".join(prose(i // 2, 40 + i // 2))) for i in range(40)] + [(4, "another text"), (None, "a text without a number")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sets = {i: next(ngram_join.gram_sets([t])) for i, t in rows[:40]}
    chosen = [(ngram_join.set_key(sets[i]), i) for i in (0, 4, 22)] + [(ngram_join.set_key(next(ngram_join.gram_sets([rows[-1][1]]))), None)]
    classes = spark.createDataFrame(chosen, "key long, doc_id long")
    expected = {key: sets[i].view(np.int64).tolist() for key, i in chosen[:3]}

    grams = ngram_join.class_grams(docs, classes)
    assert "Exchange" not in grams._jdf.queryExecution().executedPlan().toString().split("MapInPandas")[1].split("Scan")[0]
    assert sorted((r.key, r.grams) for r in grams.collect()) == sorted(expected.items())
    # Marks that let every document pass don't change the result.
    monkeypatch.setattr(ngram_join, "marked", lambda ids: np.full(4096, 255, np.uint8))
    assert sorted((r.key, r.grams) for r in ngram_join.class_grams(docs, classes).collect()) == sorted(expected.items())


@pytest.mark.parametrize("chars", [1, 700, 1 << 22])
def test_shared_heads_are_counted_alike_in_parts_of_any_size(monkeypatch, chars):
    monkeypatch.setattr(ngram_join, "PART_CHARS", chars)
    monkeypatch.setattr(ngram_join, "COMMON", 3)
    shared = " ".join(f"s{i}" for i in range(30))
    texts = [f"{shared} " + " ".join(f"w{k % 20}x{i}" for i in range(12 + k)) for k in range(40)] + [None, "", "one"]
    batches = [pd.DataFrame({"text": texts[:25]}), pd.DataFrame({"text": texts[25:]})]
    sent = pd.concat(ngram_join._head_rows(3)(iter(batches)))
    found = pd.concat(ngram_join._credits(g) for _, g in sent.groupby("bucket")).groupby("owner")["shared"].sum()

    heads = {}
    for s in ngram_join.gram_sets(texts):
        if len(s):
            n = np.int64(len(s))
            heads[ngram_join.set_key(s) & 0xFFFFFFFF] = set(s[: n - ngram_join._needed(n) + ngram_join._margin(n)].tolist())
    times = collections.Counter(g for head in heads.values() for g in head)
    expected = {k: sum(times[g] > 1 for g in head) for k, head in heads.items()}
    assert found[found > 0].to_dict() == {k: v for k, v in expected.items() if v}


def test_components_of_chains_and_stars(spark):
    key = lambda n: int(mixed(np.array([n], np.uint64)).view(np.int64)[0])
    links = [(key(i), key(i + 1)) for i in range(40)] + [(key(100), key(200 + i)) for i in range(30)] + [(key(7), key(7))]
    labels = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len(labels) == 72
    assert {labels[key(i)] for i in range(41)} == {min(key(i) for i in range(41))}
    assert len({labels[key(i)] for i in [100, *range(200, 230)]}) == 1


def test_rule_measurements(docs):
    def measure(text):
        text = text or ""
        words, covered = WORD.findall(text), set()
        times = collections.Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        for i in range(len(words) - 2):
            if times[tuple(words[i : i + 3])] > 1:
                covered |= {i, i + 1, i + 2}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        return len(words), len("".join(words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)

    for r in docs.select("doc_id", quality_rules.rule_features(docs["text"]).alias("f")).collect():
        f = r.f
        assert (f.n_words, f.word_chars, f.n_symbols, f.n_dup_lines, f.n_repeat_words) == measure(TEXTS[r.doc_id])


def test_bad_host_takes_its_documents_along(spark):
    good, bad = " ".join(BASE), "too short"
    rows = [(f"host{h}", good if i or h < 8 else bad) for h in range(10) for i in range(20)]
    rows += [("bad", bad)] * 40 + [("bad", good)] * 2 + [("small", bad), ("small", good), (None, good)]
    docs = spark.createDataFrame(rows, "source string, text string")
    kept = collections.Counter(r.source for r in quality_rules.keep_good_documents(docs).collect())
    assert kept["bad"] == 0 and kept["host0"] == 20 and kept["host9"] == 19 and kept[None] == 1


def test_each_rule_rejects_and_hosts_are_measured_against_each_other(spark):
    good, marked, lines = " ".join(BASE), " ".join(BASE) + " #" * 40, "\n".join([" ".join(BASE), *["again"] * 4])
    rows = [(f"host{h}", marked if i < 1 + h % 2 else good) for h in range(40) for i in range(50)]
    rows += [("worse", marked if i < 20 else good) for i in range(50)] + [(None, marked), (None, lines), (None, good)]
    features = spark.createDataFrame(rows, "source string, text string").select("source", quality_rules.rule_features(F.col("text")).alias("f"))
    judged = quality_rules.judge(features, quality_rules.host_verdicts(features)).collect()
    assert not any(r.base_failed for r in judged)
    assert {r.source for r in judged if r.host_rejected} == {"worse"}
    kept = collections.Counter(r.source for r in judged if r.kept)
    assert kept[None] == 1 and kept["worse"] == 0 and kept["host0"] == 49 and kept["host1"] == 48


def test_benchmark_passages(spark, docs):
    short = "one two"
    items = spark.createDataFrame(
        [(1, " ".join(BASE[5:30])), (2, short), (3, None), (4, "..."), (None, " ".join(OTHER[:12])), (5, " ".join(PASSAGE[:9]) + " differs")],
        "item_id long, text string",
    )
    found = {r.doc.id: r for r in phrase_index.find_passages(docs, items).where("size(hits) > 0").collect()}
    # Only A to Z are lower-cased, so the upper-case copy with its accents differs.
    assert set(found) == {1, 2, 4, 5, 6, 11}
    assert {i for h in found[1].hits for i in h.item_ids} == {1}
    assert min(h.start for h in found[1].hits) == 5 and max(h.end for h in found[1].hits) == 30
    assert {r.doc_id for r in phrase_index.drop_contaminated(docs, items).collect()} == set(TEXTS) - set(found)


def test_repeated_passages_are_found_and_removed(docs):
    passages = chunk_dedup.repeated_passages(docs)
    found = collections.defaultdict(list)
    for r in passages.collect():
        found[r.doc_id].append((r.start, r.end))
    assert {13, 14, 1, 2} <= set(found) and not {7, 8, 9, 10, 12, 15} & set(found)
    text, passage = TEXTS[14].encode(), " ".join(PASSAGE).encode()
    start, end = found[14][0]
    assert text[start:end] in passage and end - start > len(passage) / 2
    cleaned = {r.doc_id: r.text for r in chunk_dedup.remove_repeats(docs, passages).collect()}
    assert cleaned[13] == TEXTS[13] and len(cleaned[14].encode()) == len(text) - (end - start) and cleaned[7] is None


def test_text_after_a_shared_line_stays_in_one_document(spark):
    # An invented licence line and body.
    line, body = " ".join(prose(20, 40)), " ".join(prose(21, 80))
    rows = [(1, f"{line} {' '.join(prose(22, 50))}"), (2, f"{line} {body}"), (3, f"{line} {body}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    passages = chunk_dedup.repeated_passages(docs)
    assert {(r.doc_id, r.first_doc_id) for r in passages.collect()} == {(1, 1), (2, 1), (2, 2), (3, 1), (3, 2)}
    left = {r.doc_id: r.text for r in chunk_dedup.remove_repeats(docs, passages).collect()}
    assert left[1] == rows[0][1] and body[20:] in left[2] and line not in left[2] and len(left[3]) < 40


def test_gear_hash_rolls():
    data = np.frombuffer(b"a gear hash depends on sixteen bytes", np.uint8)
    h, rolled = 0, []
    for byte in data:
        h = ((h << 1) + int(chunk_dedup._GEAR[byte])) & 0xFFFF
        rolled.append(h)
    assert chunk_dedup.gear_hashes(data, np.array([0, len(data)])).tolist() == rolled


def test_pseudonyms_keep_format_and_links(docs):
    permute = pseudonyms.Permutation(b"a key made up for this test")
    assert sorted(permute(i, 1000, "x") for i in range(1000)) == list(range(1000))
    # All values are made up.
    text = "card 4111 1111 1111 1111, born 2001-02-29 or 2000-02-29, from 10.1.2.3, mail jo.9@mail.example, +1 (555) 010-9999"
    new, n = pseudonyms.pseudonymise(text, permute)
    assert n == 5 and "2001-02-29" in new and "2000-02-29" not in new and new.endswith(new[-18:]) and "@mail.example" in new
    card = re.search(r"card ([\d ]+),", new)[1].replace(" ", "")
    assert len(card) == 16 and pseudonyms.luhn_digit(card[:-1]) == card[-1]
    assert pseudonyms.pseudonymise("again 4111 1111 1111 1111", permute)[0].replace(" ", "").endswith(card)
    same = pseudonyms.pseudonymise_column(docs, b"key", count="n")
    assert same.columns == [*docs.columns, "n"] and {r.doc_id: r.text for r in same.collect()} == TEXTS


def test_token_counts_equal_the_tokenizer(docs):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    sp = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in token_counts.add_token_counts(docs, path).collect():
        assert r.n_tokens == len(sp.encode(r.text or ""))
    counts = token_counts.PartCounts(token_counts.load_model(path), frozenset())
    for text in ["", " ", "  ", "a ", " a", "a   b \n c", "</s> <unk>", "▁x a▁b", "🙂 é", "a\x00b", "ﬁ x"]:
        assert token_counts.count_tokens(text, counts) == len(sp.encode(text))


def test_word_hashes_tell_words_apart():
    texts = [t for t in TEXTS.values()]
    hashes, sizes, at = word_hashes(texts)
    words = [w for t in texts for w in (t or "").encode().split()]
    assert sizes.tolist() == [len(w) for w in words] and at[-1] == len(words)
    assert len(set(zip(words, hashes.tolist()))) == len(set(words)) == len(set(hashes.tolist()))


def chain(seed: int, n: int) -> str:
    """Made-up text in which each word mostly sets the next."""
    rng, word, out = np.random.default_rng(seed), 0, []
    for _ in range(n):
        word = (word * 7 + 3) % 20 if rng.random() < 0.9 else int(rng.integers(20))
        out.append("w" * (word % 5 + 1) + str(word))
    return " ".join(out)


def test_kneser_ney_keeps_text_like_the_trusted(spark):
    rng = np.random.default_rng(9)
    rows = [(i, chain(i, 80), "en") for i in range(80)]
    rows += [(100 + i, " ".join(rng.permutation(chain(i, 80).split())), "en") for i in range(20)] + [(200, None, None), (201, "", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in kneser_ney.judge_documents(docs.withColumn("id", F.lit("own")), labels).collect()}
    assert sum(kept[i] for i in range(60, 80)) >= 18 and sum(kept[i] for i in range(100, 120)) <= 2
    assert not kept[200] and not kept[201]


def test_insults_in_fluent_text_are_rejected(spark):
    # "pfui" stands for an insult; all texts are made up.
    rows = [(i, chain(i, 80) + (" pfui " + chain(i, 20) if i >= 200 else ""), "en") for i in range(280)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, int(i >= 200)) for i in [*range(150), *range(200, 240)]], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in kneser_ney.judge_documents(docs, labels).collect()}
    assert not any(kept[i] for i in range(200, 280)) and sum(kept[i] for i in range(150, 200)) >= 45


def test_insults_are_known_in_every_language_and_spelling(spark):
    # As above, but no document of the second language is labelled toxic.
    en = [(i, chain(i, 80) + (" pfui " + chain(i, 20) if i >= 200 else ""), "en") for i in range(240)]
    other = [(1000 + i, chain(i, 80).replace("w", "v") + (" (PFUI!!) " + chain(i, 20).replace("w", "v") if i >= 150 else ""), "xx") for i in range(170)]
    docs = spark.createDataFrame(en + other, "doc_id long, text string, lang string")
    toxic = spark.createDataFrame([(i, 0, 1) for i in range(200, 240)], "doc_id long, quality int, toxic int")
    good = spark.createDataFrame([(i, 1, 0) for i in [*range(150), *range(1000, 1120)]], toxic.schema)
    kept = {r.doc_id: r.kept for r in kneser_ney.judge_documents(docs, good.union(toxic)).collect()}
    assert not any(kept[1000 + i] for i in range(150, 170)) and sum(kept[1000 + i] for i in range(120, 150)) >= 26


def test_kneser_ney_trains_on_each_language(spark):
    rows = [(i, chain(i, 20), "en") for i in range(5000)] + [(10_000 + i, chain(i, 80).replace("w", "v"), "rare") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.selectExpr("doc_id", "1 as quality", "0 as toxic")
    parts = collections.Counter((r.lang, r.train) for r in kneser_ney.labelled_documents(docs, labels).collect())
    assert sum(parts.values()) == len(rows) and 2300 < parts["en", True] < 2700 and 10 < parts["rare", True] < 30
    judged = [r for r in kneser_ney.judge_documents(docs, labels).collect() if r.lang == "rare"]
    assert sum(r.kept for r in judged) >= 36 and max(r.perplexity for r in judged) < 100


def test_kneser_ney_probabilities_sum_to_one(spark):
    docs = spark.createDataFrame([("a b c a b d a c", "en"), ("b a c b", "en")], "text string, lang string")
    model = kneser_ney.Model(kneser_ney.fit(docs, 2))
    # Words never seen share what is left for one unknown word.
    total = sum(model.perplexities([f"b {w}"], ["en"])[0] ** -2 / model.perplexities(["b"], ["en"])[0] ** -1 for w in ["a", "b", "c", "d", "new"])
    assert total == pytest.approx(1, abs=1e-4)


def test_joined_weights_give_the_perplexities_of_the_whole_model(spark):
    texts = [*(chain(i, 40) for i in range(20)), "w0", "new", "new words w0", "", None]
    langs = ["en", "xx", None]
    trusted = spark.createDataFrame([(chain(100 + i, 60), langs[i % 2]) for i in range(30)], "text string, lang string")
    rows = [(i, t, lang) for i, (t, lang) in enumerate((t, lang) for t in texts for lang in langs)]
    # Some rows stand twice.
    docs = spark.createDataFrame(rows + rows[:9], "doc_id long, text string, lang string")
    words = kneser_ney.fit_words(trusted)
    scored = kneser_ney.add_perplexity(docs, kneser_ney.ngram_tables(trusted), words, words).collect()
    whole = kneser_ney.Model(kneser_ney.fit(trusted)).perplexities([r[1] for r in rows], [r[2] for r in rows])
    assert len(scored) == len(rows) + 9
    for r in scored:
        assert r.perplexity == pytest.approx(whole[r.doc_id], rel=1e-4) if r.perplexity else np.isnan(whole[r.doc_id])


def test_trigrams_are_packed_in_a_few_bytes_a_word(spark):
    docs = spark.createDataFrame([(chain(i, 400), "en") for i in range(50)], "text string, lang string")
    packed = kneser_ney.ngram_tables(docs).packed
    assert packed.selectExpr("sum(length(grams) + length(texts) + length(sizes))").first()[0] < 6 * 50 * 400


def test_masked_network_learns_from_both_sides(spark):
    docs = spark.createDataFrame([(i, chain(i, 400)) for i in range(60)] + [(99, None)], "doc_id long, text string")
    counts = masked_lm.count_words(docs)
    vocabulary = masked_lm.Vocabulary(counts)
    weights = masked_lm.train(docs, vocabulary)
    trained, fresh = (masked_lm.Network(vocabulary, w) for w in (weights, None))
    held_out = [chain(1000 + i, 300) for i in range(5)]
    lookup = masked_lm.Lookup(vocabulary.words)
    score = lambda network: masked_lm.log_likelihoods(held_out, network, vocabulary, lookup)[1].sum() / 1500
    assert score(trained) > score(fresh) + 1
    assert {r.doc_id: r.n_words for r in masked_lm.add_scores(docs.withColumn("n_words", F.lit("own")), counts, vocabulary, weights).collect()}[99] == 0


def test_masked_scores_tell_every_word_from_others_of_its_length(spark):
    rng = np.random.default_rng(4)
    # Made-up words of one length, from very frequent to seen a few times.
    words = np.array([f"{a}{b}{c}" for a in "abcdefghij" for b in "klmnopqrst" for c in "uvwxyzabcd"])
    share = 1 / np.arange(1, 1001)
    rows = [(i, " ".join(rng.choice(words, 300, p=share / share.sum()))) for i in range(100)]
    known = collections.Counter(w for _, t in rows for w in t.split())
    few = [w for w, n in known.items() if 5 <= n < 12][:60]
    new = [f"{w[::-1]}" for w in few]
    rows += [(1000, " ".join(few)), (1001, " ".join(new))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    counts = masked_lm.count_words(docs)
    vocabulary = masked_lm.Vocabulary(counts)
    assert vocabulary.predicted > masked_lm.SINGLE_WORDS and vocabulary.groups > 1
    weights = masked_lm.train(docs, vocabulary)
    score = {r.doc_id: r.log_likelihood / r.n_words for r in masked_lm.add_scores(docs, counts, vocabulary, weights).collect()}
    assert score[1000] > score[1001] + 1
    # The probabilities of all words in one gap sum to one.
    texts, lookup = [f"{words[0]} {w} {words[1]}" for w in known], masked_lm.Lookup(vocabulary.words)
    seen = masked_lm.Words(texts, vocabulary, lookup)
    p = masked_lm.Network(vocabulary, weights).log_probabilities(seen)[1::3]
    times = np.array([n + (w in few) + (w in new) for w, n in known.items()])
    p = np.exp(p) * np.where(seen.rare[1::3], times, 1)
    assert 0.9 < p.sum() < 1.001


def plain_chunks(text: str) -> list[tuple[int, int]]:
    """Chunk bounds of one text by rolling over it byte by byte."""
    data, h, start, last, out = text.encode(), 0, 0, None, []
    for i, byte in enumerate(data, 1):
        h = ((h << 1) + int(chunk_dedup._GEAR[byte])) & 0xFFFF
        if h >> (16 - chunk_dedup.CUT_BITS) == 0:
            if last is None or i - last >= chunk_dedup.MIN_GAP:
                out.append((start, i))
                start = i
            last = i
    return [*out, (start, len(data))] if start < len(data) else out


def test_chunks_depend_on_their_own_text_alone():
    texts = [" ".join(prose(i, i % 40)) for i in range(60)] + [None, "", "a", "é" * 50]
    for some in (texts, texts[::-1], texts[5:6]):
        number, start, end, _ = chunk_dedup.chunk_texts(some)
        for i, t in enumerate(some):
            assert list(zip(start[number == i], end[number == i])) == plain_chunks(t or "")


def test_repeated_passages_equal_a_plain_search(docs):
    owners = collections.defaultdict(set)
    cut = {i: [(a, b, (t or "").encode()[a:b]) for a, b in plain_chunks(t or "")] for i, t in TEXTS.items()}
    for i, chunks in cut.items():
        for *_, piece in chunks:
            owners[piece].add(i)
    expected = set()
    for i, chunks in cut.items():
        shared = [(a, b, min(owners[piece])) for a, b, piece in chunks if len(owners[piece]) > 1]
        runs = []
        for a, b, first in shared:
            if not runs or runs[-1][-1][1] != a:
                runs.append([])
            runs[-1].append((a, b, first))
        for run in runs:
            if run[-1][1] - run[0][0] < chunk_dedup.MIN_PASSAGE_BYTES:
                continue
            for first, part in itertools.groupby(run, key=lambda c: c[2]):
                part = list(part)
                expected.add((i, part[0][0], part[-1][1], len(part), first))
    for partitions in (1, 7):
        found = chunk_dedup.repeated_passages(docs.repartition(partitions))
        assert {(r.doc_id, r.start, r.end, r.n_chunks, r.first_doc_id) for r in found.collect()} == expected
    assert len(expected) > 5
