"""Collocations: phrases whose words occur together more often than apart.

Texts are cut into pieces at punctuation and line ends, and phrases of 2 to 4 words are
counted within pieces, for each language. A first pass turns texts into blocks of word
codes. Words that are frequent enough get an id each, and a block's phrases of such words
are counted in counting quotient filters, which are then merged shard by shard. No other
word can be part of a frequent phrase, so the counts are exact.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbook.functions.ranking import rank_rows
from tickbook.llm import quotient
from tickbook.llm.links import stored
from tickbook.llm.textmap import flat_map_texts

LONGEST = 4
BLOCK_BYTES = 16 << 20
"""Text of a block. Phrases are counted a block at a time before they are shuffled."""
SHARD_PHRASES = 2 << 20
"""About as many counters reach the task that merges a shard, copies of a phrase included."""
_BREAKS = re.compile(rb"[.,;:!?\n-\r]+")
BREAK = b"."
"""Stands for a cut between pieces; no word holds that character."""


def _encode(given):
    """Blocks of one language: distinct words, their counts, and the text as word numbers."""
    task, made = TaskContext.get().partitionId(), 0
    held, size = defaultdict(list), 0

    def blocks():
        nonlocal made
        for lang, parts in held.items():
            joined = pa.chunked_array(parts).unify_dictionaries()
            codes = np.concatenate([part.indices.to_numpy() for part in joined.chunks]).astype("<i4")
            words = joined.chunk(0).dictionary
            made += 1
            yield [[f"{task}-{made}"], [lang], [words.to_pylist()], [np.bincount(codes, minlength=len(words))], [codes.tobytes()]]

    for texts, rows in given:
        by_lang = defaultdict(list)
        for lang, text in zip(rows.column(rows.schema.get_field_index("lang")).to_pylist(), texts):
            if text:
                by_lang[lang].append(text)
        for lang, some in by_lang.items():
            data = b"\n".join([*some, b""])
            size += len(data)
            held[lang].append(pa.array(_BREAKS.sub(b" . ", data.lower()).split(), pa.binary()).dictionary_encode())
        if size >= BLOCK_BYTES:
            yield from blocks()
            held, size = defaultdict(list), 0
    yield from blocks()


def count_phrases(docs: DataFrame, least: int, text: str = "text", lang: str = "lang") -> tuple[DataFrame, DataFrame, DataFrame]:
    """(phrases, words, totals) of the texts.

    phrases (phrase, a) has the ids of every phrase of 2 to 4 words that occurs ``least``
    times or more, and how often; words (lang, word, id, a) the words that do; totals
    (lang, n) how many words each language has in all. A null language is ``und``.
    """
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    blocks = stored(flat_map_texts(rows, _encode, "block string, lang string, words array<binary>, counts array<bigint>, codes binary"), "blocks")
    listed = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("code", "w")).select(
        "block", "lang", "code", F.col("w.words").alias("word"), F.col("w.counts").alias("count")).where(F.col("word") != F.lit(BREAK))
    counts = listed.groupBy("lang", "word").agg(F.sum("count").alias("a"))
    counts = stored(counts, "word-counts")
    totals = counts.groupBy("lang").agg(F.sum("a").alias("n"))
    words = stored(rank_rows(counts.where(F.col("a") >= least), [F.col("lang"), F.col("word")], "id"), "frequent-words")
    n_words, tokens = words.count(), counts.agg(F.sum("a")).first()[0] or 0
    bits, shard_bits = max(1, n_words.bit_length()), (tokens // SHARD_PHRASES).bit_length()
    widths = {size: quotient.layout(size, bits)[1] for size in range(2, LONGEST + 1)}
    split = {size: min(shard_bits, width) for size, width in widths.items()}

    def count_block(block: pa.Table, known: pa.Table) -> pa.Table:
        out = []
        for lists, codes in zip(block.column("n_words").to_pylist(), block.column("codes").to_pylist()):
            ids = np.zeros(lists, np.int64)
            ids[known.column("code").to_numpy()] = known.column("id").to_numpy()
            ids = ids[np.frombuffer(codes, "<i4")]
            for size, width in widths.items():
                spread, second, sums = quotient.counted(*quotient.packed(ids, size, bits))
                names, starts = quotient.shards(spread, width, split[size])
                for shard, i, j in zip(names.tolist(), starts, starts[1:]):
                    out.append((size, shard, *quotient.write(spread[i:j], None if second is None else second[i:j], sums[i:j], width - split[size])))
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 8, [pa.int32(), pa.int64(), pa.int32(), *[pa.binary()] * 5])],
                                    names=["size", "shard", "slot_bits", "marks", "remainders", "seconds", "counts", "large"])

    def merge(shard: pa.Table) -> pa.Table:
        size, number = shard.column("size")[0].as_py(), shard.column("shard")[0].as_py()
        parts = [quotient.read(number, *fields, widths[size] - split[size]) for fields in zip(*[shard.column(i).to_pylist() for i in range(2, 8)])]
        spread, second, sums = zip(*parts)
        spread, second, sums = quotient.counted(np.concatenate(spread), None if second[0] is None else np.concatenate(second), np.concatenate(sums))
        often = sums >= least
        ids = quotient.unpacked(spread[often], None if second is None else second[often], size, bits)
        return pa.table({"phrase": pa.array(list(ids), pa.list_(pa.int64())), "a": sums[often]})

    known = listed.join(words.select("lang", "word", "id"), ["lang", "word"]).select(
        F.col("block").alias("of"), "code", F.col("id").cast("long").alias("id"))
    filters = blocks.select("block", F.size("words").alias("n_words"), "codes").groupBy("block").cogroup(known.groupBy("of")).applyInArrow(
        count_block, "size int, shard long, " + quotient.FIELDS)
    return stored(filters.groupBy("size", "shard").applyInArrow(merge, "phrase array<bigint>, a long"), "phrases"), words, totals


def _exact(count: str | Column) -> Column:
    """A count as a decimal, so that products beyond 64 bits stay exact."""
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(20,0)")


def mine_phrases(docs: DataFrame, least: int = 30, limit: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``limit`` most tightly bound phrases of each language, best first.

    A phrase of 2 to 4 words that occurs ``least`` times or more (``a``) is cut in two where
    its score is lowest: 2,000,000 a / (l + r), rounded down, with l and r the counts of the
    parts. Phrases that mostly occur within a longer one (80 % or more) are left out. Words
    are compared with ASCII capitals as small letters. Returns (lang, rank, phrase, a, l, r,
    n, score), n being the language's number of words; ties go to the more frequent phrase,
    then to the first in byte order. Null and empty texts have no words, a null language is
    ``und``, repeated rows count each time, and other columns are ignored.
    """
    phrases, words, totals = count_phrases(docs, least, text, lang)
    parts = phrases.select("phrase", "a", F.lit(None).cast("string").alias("lang")).unionByName(
        words.select(F.array(F.col("id").cast("long")).alias("phrase"), "a", "lang"))
    size = F.size("phrase")
    cuts = phrases.select("phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"), size.alias("size")).select(
        "phrase", "a", "k", F.slice("phrase", F.lit(1), F.col("k")).alias("left"), F.slice("phrase", F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    cuts = (cuts.join(parts.select(F.col("phrase").alias("left"), F.col("a").alias("l"), "lang"), "left")
            .join(parts.select(F.col("phrase").alias("right"), F.col("a").alias("r")), "right"))
    cuts = cuts.withColumn("whole", _exact("a") * 2_000_000).withColumn("both", _exact("l") + _exact("r"))
    scored = cuts.withColumn("score", F.expr("whole div both")).groupBy("phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"), F.max("lang").alias("lang"))

    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda i: F.slice("phrase", i, n)))))
    longer = phrases.where(size > 2).select(inner.alias("phrase"), "a").groupBy("phrase").agg(F.max("a").alias("longer"))
    free = scored.join(longer, "phrase", "left").where(F.col("longer").isNull() | (_exact("longer") * 100 < _exact("a") * 80))
    order = [F.desc("score"), F.desc("a")]
    best = free.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn(
        "place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("place") <= limit).drop("place")

    spelled = (best.select("phrase", F.posexplode("phrase").alias("at", "id")).join(words.select("id", "word"), "id")
               .groupBy("phrase").agg(F.array_sort(F.collect_list(F.struct("at", F.col("word").cast("string").alias("word")))).alias("spelled")))
    named = best.join(spelled, "phrase").withColumn("phrase", F.array_join(F.col("spelled.word"), " "))
    ranked = named.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")).cast("long"))
    return ranked.where(F.col("rank") <= limit).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
