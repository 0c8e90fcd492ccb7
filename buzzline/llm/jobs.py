"""Each corpus operator applied to the tables of one folder (``<root>/<table>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzline.llm import (
    decontamination,
    fingerprints,
    licences,
    main_text,
    mixing,
    near_duplicates,
    shards,
    token_counts,
    toxicity,
    url_rules,
)
from buzzline.llm.succession import with_next

N_SHARDS = 24
TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
LANGUAGE_SHARES = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}
# Verdict, host with its subdomains, start of the path.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of them."""
    found = decontamination.contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, and how they hold when half of a text is replaced.

    In the edited text the last half of the characters gives way to the first as many of the
    next document by id, or to all of it if it is shorter.
    """
    documents = _table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = fingerprints.lexicon(documents)
    signed = fingerprints.with_signature(documents, "text", known, "signature")
    n_chars = F.char_length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.left("text", n_chars - half), F.left("next_text", half))
    followed = with_next(signed, "doc_id", ["text", "signature"]).withColumn("edited", edited)
    pairs = fingerprints.with_signature(followed, "edited", known, "edited_signature")
    return pairs.select(
        "doc_id",
        n_chars.cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("signature")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_signature")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("signature"), F.col("edited_signature")).alias("near_edited"),
        fingerprints.likeness(F.col("signature"), F.col("next_signature")).alias("near_next"),
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return url_rules.judge(_table(spark, root, "pages"), rules).drop("url")


def licence_texts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are licence texts or carry licence notices."""
    return licences.licences(_table(spark, root, "documents"), licences.known_licences(spark)).drop("text_hash")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in ``N_SHARDS`` shards of near-equal bytes, for training to read in parallel."""
    placed = shards.assign(_table(spark, root, "documents"), N_SHARDS)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        # Sizes decide, so one more shard would move rows between the others too.
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _chosen(labels: DataFrame, most: int) -> DataFrame:
    """Up to ``most`` rows of ``labels``, by the hash of their id: few enough to broadcast.

    Models learn from no more rows than that, so only the texts of these need to be found.
    """
    return F.broadcast(labels.orderBy(F.xxhash64("doc_id"), *labels.columns).limit(most))


def labelled_languages(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Reviewed documents, whose language tags can be relied on, as ``text`` and ``domain``.

    They are those of up to ``mixing.TRAINING_ROWS`` labels.
    """
    reviewed = _chosen(labels.select("doc_id"), mixing.TRAINING_ROWS)
    return documents.join(reviewed, "doc_id", "left_semi").select("text", F.col("lang").alias("domain"))


def language_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often each document is taken for languages to reach ``LANGUAGE_SHARES`` of all tokens."""
    documents = _table(spark, root, "documents")
    labelled = labelled_languages(documents, _table(spark, root, "labels"))
    return mixing.mixing_rates(documents, labelled, LANGUAGE_SHARES).drop("text_hash")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract(_table(spark, root, "pages"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How many tokens every document has for the tokenizer in ``$TOKENIZER_DIR``, and which exceed a context."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return token_counts.count_tokens(_table(spark, root, "documents"), tokenizer, CONTEXT_TOKENS)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.Model:
    """A model learned from the documents of up to ``toxicity.TRAINING_ROWS`` labels.

    Every fifth document, by the hash of its id, is left out.
    """
    usable = labels.select("doc_id", "toxic").filter(F.col("toxic").isNotNull() & ~_held_out(F.col("doc_id")))
    return toxicity.fit(documents.select("doc_id", "text").join(_chosen(usable, toxicity.TRAINING_ROWS), "doc_id"))


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document; ``held_out`` ones were not learned from and show the accuracy."""
    documents = _table(spark, root, "documents")
    model = toxicity_model(documents, _table(spark, root, "labels"))
    scored = documents.select(
        "doc_id",
        F.coalesce(_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        toxicity.score(F.col("text"), model).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
