"""The operators applied to a folder of corpus tables, as jobs of ``(spark, source_dir)``.

``documents`` has texts with ``doc_id``, ``lang`` and ``source``; ``pages`` has URLs; ``embeddings`` has vectors.
Tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.llm import bpe
from paystar.llm.centroids import cluster
from paystar.llm.language_id import identify
from paystar.llm.line_dedup import remove_repeated_lines
from paystar.llm.lm_score import score_texts
from paystar.llm.manifest import fold, leaf_digest, witness_digest, witnessed
from paystar.llm.mixing import mix
from paystar.llm.resharding import reshard
from paystar.llm.secret_scan import find_secrets
from paystar.llm.simhash import near_duplicates
from paystar.llm.text import lower_ascii
from paystar.llm.top_k import top_k
from paystar.llm.url_filter import judge_urls
from paystar.llm.vector_near_dups import near_vectors
from paystar.sources.catalog import read_table
from paystar.sources.scratch import fresh_dir

#: Weights that the sources of a mix take in turn, and the mix's size relative to the corpus.
MIX_WEIGHTS, MIX_SHARE = (5, 2, 1), 1.5

SIMHASH_SHINGLE, SIMHASH_DISTANCE = 4, 4

URL_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)


def held_out(parts: int) -> Column:
    """One in ``parts`` documents by the checksum of the id; models don't learn from them."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == 2, F.lit(False))


def tokenizer_json() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()


def line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without later copies of passages that repeat line by line."""
    cleaned = remove_repeated_lines(read_table(spark, source_dir, "documents"))
    return cleaned.select("row.doc_id", "text", "removed_lines")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from each document."""
    mixed = mix(read_table(spark, source_dir, "documents"), MIX_WEIGHTS, MIX_SHARE)
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def url_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rule that decides on each page's URL, and its verdict."""
    rules = spark.range(1).select(F.explode(F.array(*(F.struct(F.lit(k).alias("key"), F.lit(v).alias("verdict")) for k, v in URL_RULES))).alias("r"))
    judged = judge_urls(read_table(spark, source_dir, "pages").select("page_id", "url"), rules.select("r.*"))
    return judged.select("row.page_id", "host", "path", "rule", "verdict")


def document_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each document, learned from those not held out."""
    docs = read_table(spark, source_dir, "documents")
    found = docs.select("doc_id", held_out(4).alias("held_out"), identify(docs, ~held_out(4)).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def document_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log10 probability of each document under word frequencies and the subword lattice."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", held_out(7).alias("held_out"))
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return score_texts(docs, model, ~F.col("held_out"), keep=["doc_id", "held_out"])


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    docs = read_table(spark, source_dir, "documents")
    coded = docs.select("doc_id", bpe.encode_and_decode(F.col("text"), tokenizer_json()).alias("coded")).select("doc_id", "coded.*")
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def near_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    near = near_vectors(read_table(spark, source_dir, "embeddings"), 0.9).select("row.vec_id", "n_links", "component_id")
    return near.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def near_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in few bits."""
    found = near_duplicates(read_table(spark, source_dir, "documents"), SIMHASH_SHINGLE, SIMHASH_DISTANCE)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten embeddings with the highest inner product for every hundredth one."""
    vectors = read_table(spark, source_dir, "embeddings").select("vec_id", "embedding")
    return top_k(vectors, F.col("vec_id") % 100 == 0, k=10, scale=1024)


def resharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents moved from one shard per source to eight shards of equal bytes."""
    docs = read_table(spark, source_dir, "documents")
    placed = reshard(docs, F.col("source"), [1] * 8, fresh_dir(spark, "shards"))
    return placed.select(
        "row.doc_id", "size", F.crc32(F.coalesce(F.col("row.text"), F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "moved", "rewritten",
    )


def dataset_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of each document in a hash tree of the corpus, and whether the text as it is now
    still leads to the root. One in three documents is checked with its text in lower case,
    as a change that the tree must notice."""
    docs = read_table(spark, source_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, leaf_digest(*fields, lower_ascii(F.col("text"))))
    leaves = docs.select("doc_id", "lang", leaf_digest(*fields, F.col("text")).alias("leaf"), changed.alias("changed"))
    found = witnessed(leaves, "lang", ["doc_id"])
    folded = found.withColumn("folded_root", fold(F.coalesce("row.changed", "digest"), F.col("witness")))
    return folded.select(
        "row.doc_id", F.col("digest").alias("leaf"), "subroot", "root", witness_digest(F.col("witness")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Embeddings grouped around forty centroids, with distances and a digest of each centroid."""
    vectors = read_table(spark, source_dir, "embeddings")
    start = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    found = cluster(vectors, "embedding", size=64, clusters=40, rounds=5, scale=256, start=start, keep=["vec_id"])
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets per document: how many stand there plainly, by kind, and where all of them are."""
    found = find_secrets(read_table(spark, source_dir, "documents"), keep=["doc_id"])
    plain = F.filter("findings", lambda f: f["encoding"] == "")

    def spans(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    def plain_ones(kind: str) -> Column:
        return F.size(F.filter(plain, lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(plain_ones, ("assign", "access", "hex")), F.sha2(spans(plain), 256).alias("base_sha256"), spans(F.col("findings")).alias("spans"))
