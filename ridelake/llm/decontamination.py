"""Benchmark passages in training documents, found by spaced seeds.

A seed is a fixed mask over consecutive words that ignores some of them, so a
passage still hits when words at ignored places were changed.  Seeds of the
documents meet those of the benchmark in a join; each hit puts an item beside
a document, and the words around it are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.texts import join_small
from ridelake.sinks.lineage import cut_lineage

WINDOW = 13
AGREEMENT = 0.8
#: Words that count (1) and words that are ignored (0), by the number of words
#: compared.  However the words that may differ are placed, one mask fits between.
MASKS = {
    1: ("1",),
    2: ("11",),
    3: ("111",),
    4: ("1111",),
    5: ("1111", "11101", "11011", "10111"),
    6: ("1111", "11011"),
    7: ("11111", "111101", "110111"),
    8: ("111111", "1111011", "1101111"),
    9: ("1111011", "1101111"),
    10: ("111011", "1101011", "1110011"),
    11: ("1111011", "110001111", "1101100011"),
    12: ("11101011", "11010111", "1110010011"),
    13: ("11101011", "110100111"),
}


def word_hashes(text: Column | str) -> Column:
    """Hashes of a text's words: runs of letters and digits, in lower case."""
    return F.transform(F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), ""), lambda w: F.xxhash64(w))


def seeds(df: DataFrame, key: str, masks: Iterable[str]) -> DataFrame:
    """One row (``key``, ``at``, ``seed``) for each mask and position of a text's ``words``."""

    def under(mask: str) -> Column:
        ones = [k for k, bit in enumerate(mask) if bit == "1"]
        starts = F.sequence(F.lit(0), F.size("words") - len(mask))
        hashed = F.transform(starts, lambda i: F.xxhash64(F.lit(int(mask, 2)), *(F.get("words", i + k) for k in ones)))
        return F.when(F.size("words") >= len(mask), hashed)

    return reduce(DataFrame.unionByName, [df.select(key, F.posexplode(under(m)).alias("at", "seed")) for m in masks])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: ``doc_id``, ``item_id``,
    ``first_word`` (where the item's first word falls in the document, which may
    be before its start), ``agreeing`` (words that agree in the best stretch)
    and ``compared`` (the stretch's length).

    An item counts as found if at least ``AGREEMENT`` of some ``WINDOW``
    consecutive words agree in place (of all its words, if it has fewer).
    Null and empty texts hold nothing and are found nowhere.  The best alignment of a
    document and an item is returned, the first among equals; repeated rows
    don't repeat it.
    """
    items = benchmark.select("item_id", word_hashes("text").alias("words")).where(F.size("words") > 0)
    compared = F.least(F.size("words"), F.lit(WINDOW))
    lengths = [r.n for r in items.select(compared.alias("n")).distinct().collect()] or [WINDOW]
    probes = reduce(DataFrame.unionByName, [seeds(items.where(compared == n), "item_id", MASKS[n]) for n in lengths])
    probes = cut_lineage(probes.withColumnRenamed("at", "item_at").distinct())
    words = docs.select("doc_id", word_hashes("text").alias("words"))
    hits = join_small(seeds(words, "doc_id", sorted({m for n in lengths for m in MASKS[n]})), probes, ["seed"])
    hits = cut_lineage(hits.select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("first_word")).distinct())
    # A document's words are hashed once, for all its hits; each takes along those around it.
    sizes = items.select("item_id", F.size("words").alias("n"))
    hits = hits.join(sizes, "item_id").groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "first_word", "n")).alias("hits"))
    beside = join_small(docs.select("doc_id", "text"), cut_lineage(hits), ["doc_id"])
    beside = beside.select("doc_id", "hits", F.explode(F.array(word_hashes("text"))).alias("words"))
    around = lambda h: F.slice("words", F.greatest(h.first_word, F.lit(0)) + 1, F.greatest(h.n + F.least(h.first_word, F.lit(0)), F.lit(0)))
    beside = beside.select("doc_id", F.inline(F.transform("hits", lambda h: F.struct(h.item_id, h.first_word, around(h).alias("part")))))
    beside = beside.join(items.select("item_id", F.col("words").alias("item")), "item_id")
    before = F.least(F.col("first_word"), F.lit(0))  # places of the item before the document's start
    same = F.transform("item", lambda w, k: F.coalesce((F.get("part", k + before) == w).cast("int"), F.lit(0)))
    compared = beside.select(
        "doc_id", "item_id", "first_word", same.alias("same"), F.least(F.size("item"), F.lit(WINDOW)).alias("compared")
    )
    stretches = F.transform(
        F.sequence(F.lit(1), F.size("same") - F.col("compared") + 1),
        lambda i: F.aggregate(F.slice("same", i, F.col("compared")), F.lit(0), lambda a, b: a + b),
    )
    found = compared.withColumn("agreeing", F.array_max(stretches)).where(F.col("agreeing") >= AGREEMENT * F.col("compared"))
    best = F.max(F.struct("agreeing", -F.col("first_word"), "compared"))
    return found.groupBy("doc_id", "item_id").agg(best.alias("b")).select(
        "doc_id", "item_id", (-F.col("b.col2")).alias("first_word"), "b.agreeing", "b.compared"
    )


def leak_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return find_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
