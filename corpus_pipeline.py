"""Prepares ``documents`` for training: one pass of every stage, each over all that the one before it kept.

Texts in no recognisable language go, of each group of near-duplicates one
document stays, documents that hold benchmark passages go, secrets are
masked, and the texts that are left are encoded.  Every stage's result is
written as Parquet under the session's checkpoint folder and read again, so
a lost executor never costs more than the stage that was running.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.llm import bpe, decontamination, language, near_duplicates, secrets
from spokes.llm.jobs import is_held_out, read
from spokes.llm.tokenizer_files import tokenizer_path
from spokes.session import work_dir
from spokes.sources.writers import write_and_read


#: Columns that the stages read or change.
USED = ("doc_id", "text", "lang", "n_chars")

#: Characters of text encoded as one block.  Executors still hold memory from the stages before, so blocks are small.
ENCODED_TOGETHER = 8_000_000


def beside_other_columns(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """A stage that keeps all other columns as they are, whatever their names."""

    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        plain = docs.toDF(*[c if c in USED else f"other_{k}" for k, c in enumerate(docs.columns)])
        return stage(spark, plain, data_dir).toDF(*docs.columns)

    return run_stage


@beside_other_columns
def keep_recognised_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without a letter; all others belong to some language."""
    model = language.fit(docs.where(~is_held_out()))
    if not model.members:  # no text has a label to learn from
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, model)
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select(*docs.columns)


@beside_other_columns
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of the rows linked by near-duplicate texts, keep one with the smallest id; texts without words all stay.

    Ids may be null or repeated, so rows are told apart by id and text.
    """
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    linked = near_duplicates.components(keyed.select(F.col("row_key").alias("doc_id"), "text")).where("n_shingles > 0")
    rows = linked.groupBy(F.col("doc_id").alias("row_key")).agg(F.min("component_id").alias("component_id"), F.count("*").alias("n_rows"))
    rows = write_and_read(rows.join(keyed.select("row_key", "doc_id").distinct(), "row_key"), work_dir(spark, "near-duplicate-rows"))
    smallest = F.min_by(F.struct("row_key", "n_rows"), F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))
    kept = rows.groupBy("component_id").agg(smallest.alias("kept")).select("kept.*")
    others = rows.join(kept.where("n_rows = 1"), "row_key", "left_anti").select("row_key")
    single = keyed.join(others, "row_key", "left_anti").select(*docs.columns)
    repeated = kept.where("n_rows > 1").select("row_key")
    if repeated.isEmpty():
        return single
    return single.union(keyed.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"]).select(*docs.columns))


@beside_other_columns
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    marked = decontamination.mark_leaks(docs, read(spark, data_dir, "benchmark"))
    return marked.where(F.size("leaks") == 0).select(*docs.columns)


@beside_other_columns
def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask and update the character count."""
    masked = secrets.redact(secrets.scan(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every text, and the text they decode to."""
    return bpe.encode(docs, tokenizer_path("byte_bpe_50k.json"), ENCODED_TOGETHER, decoded=True)


STAGES = [
    ("language identification", keep_recognised_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret masking", mask_secrets),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``; returns ids and decoded text per document."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, data_dir), work_dir(spark, name.replace(" ", "-")))
    return docs
