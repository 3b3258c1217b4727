"""One ``(spark, data_dir)`` entry per operator, over the whole of its table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.llm import bpe, decontamination, divergence, language, language_model, near_duplicates, quality, repeated_lines, repeats, secrets, token_counts, url_filter, whitening
from spokes.llm.tokenizer_files import tokenizer_path
from spokes.sources.tables import table_path

#: Sites whose pages are blocked, and the parts of them that are allowed again: verdict, host, path.
LISTED_SITES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    file = tokenizer_path("byte_bpe_50k.json")
    return bpe.digests(bpe.encode(read(spark, data_dir, "documents"), file, decoded=True))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    return quality.judge(read(spark, data_dir, "documents"))


def filter_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which listed site."""
    sites = ", ".join(f"('{verdict}', '{host}', '{path}')" for verdict, host, path in LISTED_SITES)
    listed = spark.sql(f"SELECT * FROM VALUES {sites} AS sites(verdict, host, path)")
    return url_filter.filter_urls(read(spark, data_dir, "pages"), listed)


def is_held_out() -> F.Column:
    """A fifth of the documents, by their id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those that aren't held out."""
    docs = read(spark, data_dir, "documents")
    found = language.identify(docs.select("doc_id", "text"), language.fit(docs.where(~is_held_out())))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item's passage, one row per item."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.mark_leaks(docs, read(spark, data_dir, "benchmark")).select("doc_id", F.inline("leaks"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document, as positions in its text."""
    return secrets.digest(secrets.scan(read(spark, data_dir, "documents").select("doc_id", "text")))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    return token_counts.count_tokens(read(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def join_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates.components(read(spark, data_dir, "documents"))


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the corpus's own n-gram counts predict every document."""
    return language_model.score(read(spark, data_dir, "documents"))


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes seen earlier."""
    return repeats.digest(repeats.remove_repeats(read(spark, data_dir, "documents")))


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the words that set each one apart."""
    return divergence.audit_sources(read(spark, data_dir, "documents"))


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines that an earlier one has."""
    return repeated_lines.digest(repeated_lines.drop_repeated_lines(read(spark, data_dir, "documents")))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the eight strongest principal axes, scaled to variance one."""
    return whitening.whiten(read(spark, data_dir, "embeddings"))
