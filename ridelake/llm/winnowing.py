"""Document fingerprints by winnowing.

Every run of ``GRAM`` words is hashed, and each window of ``WINDOW``
consecutive hashes keeps its smallest one, the rightmost among equals.  Two
texts that share ``GRAM + WINDOW - 1`` words in a row therefore keep at least
one hash in common, at matching positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Both are powers of two: each step below doubles the span that a value covers.
GRAM = 4
WINDOW = 4
#: A kept value has its hash in the high bits and its position, counted down,
#: in the low ones, so the smallest value is the rightmost of the smallest hashes.
POSITION_BITS = 24


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Adds the fingerprint of a text column: an array of kept values in order.

    Words are parted by white space and compared in lower case.  A text with
    fewer than ``GRAM`` words is one gram.  A null text, or one without words,
    has an empty fingerprint.  Positions start again after 16 million words.
    """
    a = f"_{name}"
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), "")
    df = df.withColumn(a, F.transform(words, lambda w: F.xxhash64(w)))
    df = df.withColumn(f"{a}_n", F.greatest(F.size(a) - GRAM + 1, F.least(F.size(a), F.lit(1))))
    span = 1
    while span < GRAM:
        df = df.withColumn(a, F.transform(a, _ahead(a, span, F.xxhash64)))
        span *= 2
    low = (1 << POSITION_BITS) - 1
    df = df.withColumn(
        a,
        F.transform(
            F.slice(a, F.lit(1), F.col(f"{a}_n")),
            lambda h, i: F.shiftleft(h, POSITION_BITS).bitwiseOR((F.lit(low) - i.bitwiseAND(F.lit(low))).cast("long")),
        ),
    )
    span = 1
    while span < WINDOW:
        df = df.withColumn(a, F.transform(a, _ahead(a, span, F.least)))
        span *= 2
    windows = F.greatest(F.col(f"{a}_n") - WINDOW + 1, F.least(F.col(f"{a}_n"), F.lit(1)))
    return df.withColumn(name, F.array_distinct(F.slice(a, F.lit(1), windows))).drop(a, f"{a}_n")


def _ahead(column: str, span: int, merge):
    """Merges each value with the one ``span`` places on."""
    return lambda x, i: merge(x, F.get(column, i + span))


def hashes(fingerprint: str) -> Column:
    """The kept hashes without their positions."""
    return F.transform(fingerprint, lambda v: F.shiftright(v, POSITION_BITS))


def positions(fingerprint: str) -> Column:
    """Where each kept gram starts, in words."""
    low = (1 << POSITION_BITS) - 1
    return F.transform(fingerprint, lambda v: (F.lit(low) - v.bitwiseAND(F.lit(low))).cast("int"))


def likeness(a: str, b: str) -> Column:
    """Share of the distinct hashes of two arrays that both have; 1 for two empty ones."""
    both, either = F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b))
    return F.when(either == 0, 1.0).otherwise(both / either)


def version_report(versions: DataFrame) -> DataFrame:
    """Fingerprints of texts beside an edited version and another text.

    Takes ``doc_id``, ``text``, ``edited`` and ``next_text``; returns the
    fingerprints of the text and its edited version (hashes in hexadecimal, in
    order) and how alike the text is to both others."""
    df = versions.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        "text",
        "edited",
        "next_text",
    )
    for column in ("text", "edited", "next_text"):
        df = with_fingerprint(df, column, "kept").withColumn(column, hashes("kept")).drop("kept")

    def written(column: str) -> Column:
        return F.array_join(F.transform(column, lambda h: F.lower(F.hex(h.bitwiseAND(F.lit((1 << 40) - 1))))), " ")

    return df.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        written("text").alias("fingerprint"),
        written("edited").alias("edited_fingerprint"),
        likeness("text", "edited").alias("near_edited"),
        likeness("text", "next_text").alias("near_next"),
    )
