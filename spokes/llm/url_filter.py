"""URL filtering against a list of blocked and allowed sites.

A listed site is a canonical address: host and path, as in
``example.org/news/``.  Every address a URL lies under is looked up in a
blocked Bloom filter -- one 64-bit word per block, so one probe per address
-- and the few possible hits are joined with the list itself, which removes
the filter's false positives.  The filter has a fixed number of blocks, so
it can always be broadcast; a longer list lets more false hits through to
the join but changes no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks of the filter; 16 bytes each when broadcast.
BLOCKS = 1 << 16

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _UPPER.lower()), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def addresses(host: Column, path: Column) -> Column:
    """Every listed address that would cover a URL: its host and the domains above it, with its path and the folders above it."""
    labels, folders = F.split(host, r"\."), F.split(path, "/")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    above = F.when(F.size(folders) > 1, F.transform(F.sequence(F.lit(1), F.size(folders) - 1), lambda i: F.concat(F.array_join(F.slice(folders, 1, i), "/"), F.lit("/"))))
    paths = F.array_distinct(F.array_append(F.coalesce(above, F.array().cast("array<string>")), path))
    return F.flatten(F.transform(domains, lambda d: F.transform(paths, lambda p: F.struct(F.concat(d, p).alias("address"), F.length(d).alias("host_length")))))


def _block(address: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(address), F.lit(blocks)).cast("int")


def _bits(address: Column) -> Column:
    """Four bits of a 64-bit word."""
    h, word = F.xxhash64(address, F.lit("bits")), F.lit(0).cast("long")
    for k in range(4):
        word = word.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(h, 6 * k).bitwiseAND(F.lit(63)).cast("int")))
    return word


def filter_urls(pages: DataFrame, listed: DataFrame, default: str = "allow", blocks: int = BLOCKS) -> DataFrame:
    """``host``, ``path``, the ``rule`` that decides and the ``verdict`` for every row of ``pages``.

    ``listed`` has ``host``, ``path`` and ``verdict``.  A listed path that
    ends in ``/`` covers everything below it, any other covers itself, each
    on its host and all subdomains.  The longest address wins, and of two as
    long the one with the longer host; of repeated addresses, the greatest
    verdict counts.  Unlisted URLs, null ones included, get ``default``.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    rules = listed.select(F.concat("host", "path").alias("rule"), F.col("verdict").alias("rule_verdict")).where("rule IS NOT NULL")
    bloom = rules.groupBy(_block(F.col("rule"), blocks).alias("block")).agg(F.bit_or(_bits(F.col("rule"))).alias("word"))
    probes = pages.select("page_id", "host", "path", F.inline(addresses(F.col("host"), F.col("path")))).select("*", _bits(F.col("address")).alias("bits"))
    possible = probes.join(F.broadcast(bloom), (_block(F.col("address"), blocks) == F.col("block")) & (F.col("word").bitwiseAND(F.col("bits")) == F.col("bits")))
    order = F.struct(F.length("rule"), "host_length", "rule_verdict")
    hits = possible.join(rules, F.col("address") == F.col("rule")).groupBy("page_id", "host", "path").agg(F.max_by(F.struct("rule", "rule_verdict"), order).alias("hit"))
    p, h = pages.alias("p"), hits.alias("h")
    same = F.lit(True)
    for c in ("page_id", "host", "path"):
        same = same & F.col(f"p.{c}").eqNullSafe(F.col(f"h.{c}"))
    return p.join(h, same, "left").select("p.*", F.col("hit.rule").alias("rule"), F.coalesce("hit.rule_verdict", F.lit(default)).alias("verdict"))
