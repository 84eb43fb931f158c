"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes the documents its predecessor kept and returns those it keeps, with the
same columns; the last one returns their token ids. Stages are written to the shared
scratch folder, so a failed one starts again from the last written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.llm import bpe, jobs
from paystar.llm.language_id import UNDETERMINED, identify
from paystar.llm.line_dedup import remove_repeated_lines
from paystar.llm.mixing import mix
from paystar.llm.simhash import near_duplicates
from paystar.sources.catalog import read_table
from paystar.sources.scratch import materialize


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in some language; their ``lang`` becomes the one found."""
    found = docs.select(F.struct("*").alias("row"), identify(docs, ~jobs.held_out(4))["lang_pred"].alias("found"))
    kept = found.where(F.col("found") != UNDETERMINED)
    return kept.select(*(F.col("found").alias(c) if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that earlier ones have; none is dropped, some may be empty."""
    new = {"text": F.col("text"), "n_chars": F.coalesce(F.length("text"), F.lit(0)).cast("long")}
    return remove_repeated_lines(docs).select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the least id, and among
    rows that share it the one with the least hash."""
    named = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"), "text")
    groups = near_duplicates(named, jobs.SIMHASH_SHINGLE, jobs.SIMHASH_DISTANCE, key="id", keep=["hash"])
    first = groups.groupBy("root").agg(F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "hash")).alias("kept"))
    kept = first.select(F.col("kept.id").alias("kept_id"), F.col("kept.hash").alias("kept_hash"))
    found = named.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & F.col("hash").eqNullSafe(F.col("kept_hash")), "left_semi")
    copies = found.select("row", F.row_number().over(Window.partitionBy("id", "hash").orderBy("hash")).alias("copy"))
    return copies.where(F.col("copy") == 1).select("row.*")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as a weighted mix of their sources takes them. Texts that are NULL have no
    words, and documents without a source form one of their own."""
    taken = mix(docs, jobs.MIX_WEIGHTS, jobs.MIX_SHARE).where(F.col("copies") > 0)
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document and the text they decode to; a NULL text has none and decodes
    to an empty one."""
    coded = bpe.encode_and_decode(F.col("text"), jobs.tokenizer_json())
    return docs.select("doc_id", "source", "lang", coded.alias("coded")).select(
        "doc_id", "source", "lang", F.col("coded.ids").alias("token_ids"), "coded.text"
    )


STAGES = [
    ("language", identified),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("mix", mixed),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
