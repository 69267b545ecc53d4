"""The corpus operations applied to whole tables of a folder.

Each function takes a session and the folder that holds the tables, one
Parquet file or folder ``<name>.parquet`` each.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admart.llm import contamination, html_text, language, licences, merkle, mixing, multi_index, quality, repeats, sharding, simhash, tokens, whitening
from admart.runtime import shared_dir

#: The tokenizer of the token files, in the folder that TOKENIZER_DIR names, and the id that ends a document.
TOKENIZER, END_ID = "word_bpe_49k.json", 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table, after making sure that the session has a shared folder for checkpoints."""
    shared_dir(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint over four-word shingles and its group at four or fewer differing bits."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), shingle_words=4, max_distance=4)


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot among 16 shards of equal row counts, cut along a Hilbert curve.

    The curve runs through text size, language and source. ``text_crc32`` is
    null for a null text; ``grown_shard`` is always null, because one more
    shard moves the cuts.
    """
    text = F.col("text").cast("string")
    docs = table(spark, data_dir, "documents").select(
        "doc_id", mixing.text_bytes(text).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), "lang", "source"
    )
    axes = {"size": sharding.by_size(F.col("size")), "lang": sharding.by_value(F.col("lang")), "source": sharding.by_value(F.col("source"))}
    return sharding.shards(docs, axes, ["doc_id", "text_crc32"], 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents' token ids and return, from the files, where each document starts, its length and a checksum."""
    return token_index(spark, table(spark, data_dir, "documents"), tokenizer_dir)


def token_index(
    spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None, order: list[str] | None = None, known_words: int = tokens.KNOWN_WORDS
) -> DataFrame:
    """Token files of the given documents in a new folder below the shared one, read back as an index with checksums."""
    path = f"{shared_dir(spark)}/token-files/{uuid.uuid4().hex}"
    tokens.write_tokens(docs, path, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID, order, known_words)
    return tokens.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def mixing_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a mix that gives sources weights by the root of their amount of text."""
    docs = table(spark, data_dir, "documents")
    placed = mixing.schedule(docs.select("doc_id", "text", "source"), mixing.tempered_weights(docs))
    return placed.select("doc_id", "source", "stream", "block", "slot", "start")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's rule statistics and whether rules and isolation forest keep it."""
    return quality.judge(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language; one in five documents is held out from learning."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return language.identify(docs).select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents hold, at a shingle similarity of 0.8 or more."""
    return contamination.contained_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's main text."""
    return html_text.main_text(table(spark, data_dir, "pages"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    return licences.notices(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document goes when repeated strings of 200 bytes are removed, and a digest of what stays."""
    found = repeats.without_repeats(table(spark, data_dir, "documents"), length=200)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's first eight whitened components, with their share of the variance.

    ``deviation`` is null where it does not fit into 64 bits, which takes
    tables of tens of millions of vectors.
    """
    vectors = table(spark, data_dir, "embeddings")
    model = whitening.fit(vectors, most=8)
    rows = whitening.whiten(vectors, model).select("*", F.posexplode("whitened").alias("at", "value"))
    shares = F.array(*[F.lit(float(x)) for x in model.explained]) if model else F.array(F.lit(None).cast("double"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), F.col("value").alias("whitened"),
        F.get(shares, F.col("at")).alias("explained"), F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a Merkle tree over all documents, and whether its proof notices lost line breaks.

    For the documents whose id has an even checksum, the proof is checked
    against the text without its line breaks, so those that had any fail.
    """
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    leaf = lambda text: merkle.digest(*[merkle.field(F.col(c)) for c in fields[:-1]], merkle.field(text))
    changed = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0) & F.col("text").contains("\n")
    docs = table(spark, data_dir, "documents").select(
        "doc_id", "source", leaf(F.col("text")).alias("whole"),
        F.when(changed, leaf(F.replace(F.col("text"), F.lit("\n"), F.lit("")))).alias("found"),
    )
    proven = merkle.manifest(docs, F.col("whole"), F.col("source"), [F.col("doc_id")], ["doc_id", "found"])
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("path")), 256).alias("proof_sha256"),
        merkle.folded(F.coalesce("found", "leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of every embedding whose id is divisible by 20."""
    vectors = table(spark, data_dir, "embeddings")
    return multi_index.search(vectors, vectors.where(F.col("vec_id") % 20 == 0), neighbours=20)
