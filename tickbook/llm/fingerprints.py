"""Fingerprints of texts: one-permutation MinHash, in built-in Spark expressions only.

Each shingle of 5 words is hashed once. The hash's leading bits choose one of 256 bins, and
a bin keeps its smallest hash. An empty bin takes the value of the first filled bin in a
random order of its own (optimal densification), so that two texts agree there as often as
their shingle sets are similar. A fingerprint holds 4 low-order bits of every bin;
texts that differ agree in one bin of 16 by chance, which ``likeness`` corrects for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbook.llm.textmap import without

SHINGLE = 5
BIN_BITS, CODE_BITS = 8, 4
BINS, TAIL_BITS = 1 << BIN_BITS, 64 - BIN_BITS
TAIL = (1 << TAIL_BITS) - 1
PER_NUMBER = 64 // CODE_BITS
PROBES = 8
"""Bins that an empty one tries before it ranks all filled ones, which are few by then."""
SPACES = " \t\n\x0b\f\r"


def fingerprint(df: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``df`` with the fingerprint of ``text`` as 16 whole numbers, in column ``name``.

    Words are compared without case. A text of fewer than 5 words is one shingle, and a null
    or empty text, or one of white space, is the shingle of no words, so such texts are alike.
    A column with the name of the new one is replaced.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in without(df, [name]).columns])
    trimmed = F.btrim(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(SPACES))
    rows = df.select(kept.alias("row"), F.split(trimmed, "[ \t-\r]+").alias("words"))

    shingles = F.transform("words", lambda word, i: F.xxhash64(word, *[F.get("words", i + k) for k in range(1, SHINGLE)]))
    whole = F.slice(shingles, F.lit(1), F.greatest(F.size("words") - (SHINGLE - 1), F.lit(1)))
    # The greatest number of every bin joins the hashes: where it comes first, the bin is empty.
    ends = F.expr("array(" + ",".join(f"{((b - BINS // 2) << TAIL_BITS) + TAIL}L" for b in range(BINS)) + ")")
    rows = rows.select("row", F.sort_array(F.concat(whole, ends)).alias("hashes"))

    def bin_of(value: Column) -> Column:
        return F.shiftright(value, TAIL_BITS)

    least = F.filter("hashes", lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get("hashes", i - 1))))
    rows = rows.select("row", least.alias("least"))

    def is_filled(value: Column) -> Column:
        return value.bitwiseAND(F.lit(TAIL)) != F.lit(TAIL)

    # One column, read more than once: Spark would compute a column that is read once anew for every bin.
    rows = rows.select("row", F.struct(F.transform("least", lambda x: F.when(is_filled(x), x)).alias("all"),
                                       F.filter("least", is_filled).alias("filled")).alias("bins"))

    def code(own: Column, i: Column) -> Column:
        tried = [F.get("bins.all", F.xxhash64(i, F.lit(t)).bitwiseAND(F.lit(BINS - 1)).cast("int")) for t in range(PROBES)]
        ranked = F.array_min(F.transform("bins.filled", lambda x: F.struct(F.xxhash64(i, bin_of(x)).alias("place"), x.alias("value"))))
        # Hashed with the bin's number: two texts whose bins all hold one value each then don't agree in all or none.
        return F.xxhash64(F.coalesce(own, *tried, ranked["value"]), i).bitwiseAND(F.lit((1 << CODE_BITS) - 1))

    rows = rows.select("row", F.transform("bins.all", code).alias("codes"))
    numbers = F.array(*[F.aggregate(F.slice("codes", n * PER_NUMBER + 1, PER_NUMBER), F.lit(0).cast("long"), lambda all_, one: F.shiftleft(
        all_, CODE_BITS).bitwiseOR(one)) for n in range(BINS // PER_NUMBER)])
    return rows.select("row.*", numbers.alias(name))


def likeness(a: str, b: str) -> Column:
    """Estimated Jaccard similarity of the shingles behind two fingerprints, 0 to 1."""
    lowest = F.lit(int("1" * PER_NUMBER, 16))

    def apart(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        return F.bit_count(bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(lowest))

    differing = F.aggregate(F.zip_with(a, b, apart), F.lit(0), lambda all_, one: all_ + one)
    return F.greatest(F.lit(0.0), 1 - differing / BINS / (1 - 2.0 ** -CODE_BITS))


def as_text(fingerprint_: str) -> Column:
    """A fingerprint as hexadecimal digits, one per bin."""
    return F.array_join(F.transform(fingerprint_, lambda n: F.lpad(F.lower(F.hex(n)), 16, "0")), "")
