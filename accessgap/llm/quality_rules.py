"""Quality rules per document and per host.

Each document is measured by simple rules (too few words, repeated phrases,
symbols, repeated lines).  Rule failures are then added up per host, the
``source`` of a document.  A small host's failure rate says little, so each
rate is shrunk towards the rate of all hosts with a beta prior fitted to the
hosts themselves.  Documents of a host whose shrunk rate stands out from that
prior, or passes a fixed limit, for any rule are rejected together with those
that break a rule themselves.

Everything is built-in Spark SQL.  Only one row per host and one row of prior
figures leave the documents' scan; the hosts join back to the documents by
whichever join the planner picks for their size.
"""

from __future__ import annotations

from functools import reduce
from math import sqrt
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accessgap.llm.storage import bind, read_table, stored

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_SYMBOLS_PER_WORD = 0.1
MAX_DUP_LINE_SHARE = 0.3
MAX_HOST_RATE = 0.5
#: A host also stands out when its rate is so many of the prior's standard deviations above the mean.
MAX_HOST_SPREAD = 3.0

#: Up to so many different repeated windows are looked up one by one.
FEW = 40
#: The six ASCII white-space characters.
BLANKS = " \t\n\r\x0b\x0c"

RULES = ("short", "repeats", "symbols", "dup_lines")


def split_words(text: Column) -> Column:
    """The words of a text: runs of anything but the six ASCII white-space characters."""
    return F.array_remove(F.split(text, SPACES), "")


def _covered(starts: Column, width: int) -> Column:
    """How many positions the windows of ``width`` at the sorted ``starts`` cover."""
    overlap = F.transform(
        starts, lambda s, i: F.greatest(F.lit(0), width - (s - F.coalesce(F.get(starts, i - 1), s - width)))
    )
    return F.size(starts) * width - F.aggregate(overlap, F.lit(0), lambda a, x: a + x)


def repeated_words(words: Column, width: int = 3) -> Column:
    """Words inside ``width``-word windows that occur at least twice in the text.

    Windows are compared by a 64-bit hash.  Equal hashes are neighbours once
    sorted, so the work is n log n in the length of a text.  When only a few
    different windows repeat, their places are looked up in that short list.
    """

    def hashes(words: Column) -> Column:
        return F.transform(
            F.slice(words, 1, F.size(words) - (width - 1)),
            lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, width)]),
        )

    def same(neighbour: Column, h: Column) -> Column:
        return F.coalesce(neighbour == h, F.lit(False))

    def places(h: Column, again: Column) -> Column:
        few = F.transform(
            F.filter(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))), lambda p: F.array_contains(again, p["h"])),
            lambda p: p["i"],
        )
        ordered = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        many = bind(
            ordered,
            lambda o: F.array_sort(
                F.transform(
                    F.filter(o, lambda p, i: same(F.get(o, i - 1)["h"], p["h"]) | same(F.get(o, i + 1)["h"], p["h"])),
                    lambda p: p["i"],
                )
            ),
        )
        return F.when(F.size(again) <= FEW, few).otherwise(many)

    def repeats(h: Column) -> Column:
        again = bind(F.sort_array(h), lambda o: F.array_distinct(F.filter(o, lambda x, i: same(F.get(o, i - 1), x))))
        return bind(
            again,
            lambda a: F.when(F.size(a) == 0, 0).otherwise(bind(places(h, a), lambda s: _covered(s, width))),
        )

    return bind(words, lambda w: F.when(F.size(w) <= width, 0).otherwise(bind(hashes(w), repeats)))


def rule_features(text: Column) -> Column:
    """The measurements of one text as a struct; a NULL text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    return bind(
        F.struct(split_words(text).alias("words"), lines.alias("lines")),
        lambda t: F.struct(
            F.size(t["words"]).cast("long").alias("n_words"),
            F.length(F.array_join(t["words"], "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long").alias("n_symbols"),
            F.size(t["lines"]).cast("long").alias("n_lines"),
            (F.size(t["lines"]) - F.size(F.array_distinct(t["lines"]))).cast("long").alias("n_dup_lines"),
            repeated_words(t["words"]).cast("long").alias("n_repeat_words"),
        ),
    )


def rule_failures(f: Column) -> dict[str, Column]:
    """Which rules a document's measurements break."""
    return {
        "short": f["n_words"] < MIN_WORDS,
        "repeats": 100 * f["n_repeat_words"] > MAX_REPEAT_PERCENT * f["n_words"],
        "symbols": f["n_symbols"] > MAX_SYMBOLS_PER_WORD * f["n_words"],
        "dup_lines": f["n_dup_lines"] > MAX_DUP_LINE_SHARE * f["n_lines"],
    }


def base_failed(f: Column) -> Column:
    """True for the two gravest failures: too short, or mostly repeated phrases."""
    failures = rule_failures(f)
    return failures["short"] | failures["repeats"]


def host_verdicts(features: DataFrame, max_rate: float = MAX_HOST_RATE, max_spread: float = MAX_HOST_SPREAD) -> DataFrame:
    """One row per host: documents, shrunk failure rate per rule, and ``host_rejected``.

    ``features`` has ``source`` and the struct ``f``.  The beta prior of a rule
    has the mean failure rate of all documents and a strength taken from how far
    the hosts' rates spread beyond chance; hosts that differ no more than by
    chance are pooled fully.  Documents without a source belong to no host.
    """
    failures = rule_failures(F.col("f"))
    hosts = stored(
        features.where(F.col("source").isNotNull())
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("n"), *[F.sum(failures[r].cast("long")).alias(r) for r in RULES]),
        "hosts",
    )
    # Five totals per rule describe the prior, however many hosts there are.
    totals = hosts.agg(
        F.count(F.lit(1)).alias("hosts"),
        F.sum("n").alias("n"),
        *[F.sum(r).alias(r) for r in RULES],
        *[F.sum(F.col(r) * F.col(r) / F.col("n")).alias(f"{r}_sq") for r in RULES],
    ).first()
    rates, limits = [], {}
    for r in RULES:
        mean, strength = 0.0, 1.0
        if totals["n"]:
            mean, strength = beta_prior(totals["hosts"], totals["n"], totals[r], totals[f"{r}_sq"])
        limits[r] = min(max_rate, mean + max_spread * sqrt(mean * (1 - mean) / (strength + 1)))
        rates.append(((F.col(r) + mean * strength) / (F.col("n") + strength)).alias(f"{r}_rate"))
    return hosts.select("source", "n", *rates).withColumn(
        "host_rejected", reduce(or_, [F.col(f"{r}_rate") > limits[r] for r in RULES])
    )


def beta_prior(hosts: int, n: int, failed: int, squares: float) -> tuple[float, float]:
    """Mean and strength (in documents) of the beta prior, by the method of moments.

    ``squares`` is the sum over hosts of failures² / documents.
    """
    mean = failed / n
    chance = mean * (1 - mean)
    between = (squares - n * mean * mean) / n - chance * hosts / n
    if between <= 0 or chance == 0:
        return mean, float(n)
    return mean, min(float(n), max(1.0, chance / between - 1))


def judge(features: DataFrame, hosts: DataFrame) -> DataFrame:
    """Join the host verdicts back and add ``base_failed``, ``host_rejected`` and ``kept``.

    A document is kept when it breaks no rule itself and its host isn't rejected.
    """
    verdict = hosts.select(F.col("source").alias("_host"), F.col("host_rejected").alias("_rejected"))
    failed = reduce(or_, rule_failures(F.col("f")).values())
    rejected = F.coalesce(F.col("_rejected"), F.lit(False))
    return (
        features.join(verdict, F.col("source") == F.col("_host"), "left")
        .withColumns({"base_failed": base_failed(F.col("f")), "host_rejected": rejected, "kept": ~failed & ~rejected})
        .drop("_host", "_rejected")
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass their own and their host's rules, columns unchanged.

    Needs ``text`` and ``source``.  The measurements are taken twice, once for
    the hosts and once for the verdict, which is cheaper than moving the texts.
    """
    rows = docs.select(F.struct("*").alias("row"))
    features = rows.select("row", F.col("row.source").alias("source"), rule_features(F.col("row.text")).alias("f"))
    hosts = host_verdicts(features.select("source", "f"))
    return judge(features, hosts).where("kept").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measurements, its own verdict and its host's.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, host_rejected.  A NULL text has no
    words and fails; repeated rows are measured and returned each time; an
    empty table gives no rows.
    """
    docs = read_table(spark, data_dir, "documents")
    features = stored(docs.select("doc_id", "source", rule_features(F.col("text")).alias("f")), "features")
    return judge(features, host_verdicts(features)).select(
        "doc_id",
        *[f"f.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "base_failed",
        "kept",
        "host_rejected",
    )
