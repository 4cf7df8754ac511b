"""Ready jobs over a corpus folder: each applies one operator to a whole table.

``root`` holds the tables documents (doc_id, text, lang), labels (doc_id, toxic), embeddings
(vec_id, embedding, label) and benchmark (item_id, text) as Parquet. Jobs that learn leave
out a fixed fraction of the documents, by a checksum of doc_id, and mark them ``held_out``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.llm import bpe, decontaminate, fingerprints, langid, lm, neardup, passages, phrases, secrets, toxicity, vectors
from tickbook.llm.links import stored
from tickbook.llm.rows import id_remainder


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _sha(column: str | Column) -> Column:
    return F.sha2((F.col(column) if isinstance(column, str) else column).cast("binary"), 256)


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's links with others of its label at a cosine of 0.93, and its group."""
    return vectors.link_vectors(_table(spark, root, "embeddings"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model = toxicity.fit(docs, labels.where(id_remainder(F.col("doc_id"), 5) != 0))
    scored = toxicity.score_texts(docs.select("doc_id", "text"), model, drop_text=True)
    return scored.select("doc_id", (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                         toxicity.is_toxic(F.col("score")).cast("int").alias("predicted"))


def token_digests(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count and digests of the token ids and the decoded text of each document."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = bpe.encode_texts(_table(spark, root, "documents").select("doc_id", "text"), path, drop_text=True)
    return coded.select("doc_id", "n_tokens", _sha("token_ids").alias("ids_sha256"), _sha("decoded").alias("decoded_sha256"))


def corpus_perplexity(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of each document under the class bigram model and by single words."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    model = lm.fit(docs.where(id_remainder(F.col("doc_id"), 7) != 2))
    return lm.score_texts(docs, model).select(
        "doc_id", (id_remainder(F.col("doc_id"), 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of each document, plain ones and those under layers of encoding."""
    found = secrets.find_secrets(_table(spark, root, "documents").select("doc_id", "text"), drop_text=True)
    return found.select("doc_id", "n_assign", "n_access", "n_hex", _sha("base_spans").alias("base_sha256"), "spans")


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that come from the benchmark, and whether they contaminate it."""
    found = decontaminate.find_benchmark(_table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "benchmark"), drop_text=True)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        _sha(F.array_join("item_ids", ",")).alias("items_sha256"),
                        decontaminate.is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang")
    model = langid.fit(docs.where(id_remainder(F.col("doc_id"), 5) != 0))
    found = langid.identify(docs.select("doc_id", "text"), model, drop_text=True)
    return found.select("doc_id", (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 20 or more words that came before."""
    kept = passages.remove_repeats(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", _sha("kept_text").alias("kept_sha256"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose 5-word shingles are similar to 0.75 or more."""
    return neardup.link_documents(_table(spark, root, "documents"))


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 most tightly bound phrases of each language that occur 30 times or more."""
    return phrases.mine_phrases(_table(spark, root, "documents").select("text", "lang"))


def compared_fingerprints(rows: DataFrame) -> DataFrame:
    """Fingerprints of texts and of their edited forms, and how alike they are.

    ``rows`` holds doc_id, text, edited and next_id, the document that each is compared with too.
    """
    both = fingerprints.fingerprint(fingerprints.fingerprint(rows), "edited", "edited_fingerprint")
    both = stored(both.select("doc_id", "next_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
                              _sha("edited").alias("edited_sha256"), "fingerprint", "edited_fingerprint"), "fingerprints")
    after = both.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next"))
    return both.join(after, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", fingerprints.as_text("fingerprint").alias("fingerprint"),
        fingerprints.as_text("edited_fingerprint").alias("edited_fingerprint"),
        fingerprints.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        fingerprints.likeness("fingerprint", "next").alias("near_next"))
