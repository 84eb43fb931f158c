"""URL rules as a cascade of Bloom filters.

A Bloom filter of the listed keys has false positives. As all keys that the corpus can ask
for are known, the second filter holds exactly those false positives, the third the listed
keys that the second one claims by mistake, and so on until a filter makes no mistake. On
the corpus the cascade answers without error, from a few bits per key and without a join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystar.llm.text import lower_ascii
from paystar.sources.scratch import WorkFolder, materialize, work_folder

BITS_PER_KEY = 10
HASHES = 7

#: A filter goes to every task, so its size is checked.
MOST_FILTER_BYTES = 64 << 20


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between ``://`` and the next of ``/?#`` with A-Z in lower case, and from there
    to the next of ``?#``. Both are empty for NULL and for text without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _positions(key: Column, bits: Column, level: int) -> list[Column]:
    first = F.pmod(F.xxhash64(F.lit(2 * level), key), bits)
    step = F.pmod(F.xxhash64(F.lit(2 * level + 1), key), bits)
    return [(first + F.lit(i) * step) % bits for i in range(HASHES)]


def _filter_of(keys: DataFrame, level: int) -> Callable[[Column], Column]:
    """The test of a Bloom filter of ``keys`` (column ``key``), whose words of 64 bits form one
    array in a one-row table; queries read it as a scalar."""
    words = max(1, -(-keys.count() * BITS_PER_KEY // 64))
    if words * 8 > MOST_FILTER_BYTES:
        raise ValueError(f"a filter of {words * 8} bytes is too large for every task; raise MOST_FILTER_BYTES or split the list")
    bits = F.lit(64 * words)
    at = keys.select(F.explode(F.array(*_positions(F.col("key"), bits, level))).alias("at"))
    ones = at.groupBy(F.expr("at div 64").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("bits"))
    zeros = keys.sparkSession.range(words).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    dense = ones.unionByName(zeros).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    table = dense.agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "bits"))), lambda w: w["bits"]).alias("words"))
    array = materialize(table, "bloom-filter").scalar()

    def has(key: Column) -> Column:
        test = F.lit(True)
        for p in _positions(key, bits, level):
            test = test & (F.getbit(F.get(array, (p / 64).cast("int")), (p % 64).cast("int")) == 1)
        return test

    return has


def cascade(listed: DataFrame, universe: DataFrame, work: WorkFolder) -> Callable[[Column], Column]:
    """A test for membership in ``listed`` that is right for every key in ``universe``; both have
    a column ``key``, and ``universe`` may repeat keys or include listed ones."""
    first = _filter_of(listed, 0)
    claimed = universe.where(first(F.col("key"))).distinct().join(listed, "key", "left_anti")
    levels, inside, outside = [first], work.store(claimed), listed
    while inside.limit(1).count():
        levels.append(_filter_of(inside, len(levels)))
        mistaken = work.store(outside.where(levels[-1](F.col("key"))))
        inside, outside = mistaken, inside

    def member(key: Column) -> Column:
        answer = levels[-1](key)
        for has in reversed(levels[:-1]):
            answer = has(key) & ~answer
        return answer

    return member


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """One row per row of ``pages``: ``row`` (its columns), ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has a ``key`` (host, then the beginning of a path, as ``example.org/news/``) and a
    ``verdict`` (``allow`` or ``block``). A rule fits its host and all subdomains; the longest one
    that fits decides. A URL that no rule fits is on no list and allowed, with rule NULL.

    Keys are looked up by hash for each number of host labels and path length among the
    rules, so a list should keep to few different shapes. Equal keys with both verdicts block.
    """
    host, path = host_and_path(F.col(url))
    parsed = pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
    with work_folder(pages.sparkSession, "url-rules") as work:
        rules = work.store(rules.where(F.col("key").isNotNull()).groupBy("key").agg(F.max("verdict").alias("verdict")))
        rule_host = F.regexp_extract("key", r"^[^/]*", 0)
        shapes = rules.select(F.size(F.split(rule_host, r"\.", -1)), F.length("key") - F.length(rule_host)).distinct().collect()
        if not shapes:
            return parsed.select("*", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
        keys = [
            F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length)) for labels, length in sorted(shapes)
        ]
        asked = parsed.select(F.explode(F.array(*keys)).alias("key"))
        is_rule = cascade(rules.select("key"), asked, work)
        blocks = cascade(rules.where(F.col("verdict") == "block").select("key"), rules.select("key"), work)
    fitting = [F.when(is_rule(k), F.struct(F.length(k).alias("length"), k.alias("key"))) for k in keys]
    rule = F.array_max(F.array(*fitting))["key"]
    return parsed.select("row", "host", "path", rule.alias("rule")).select(
        "*", F.when(F.coalesce(blocks(F.col("rule")), F.lit(False)), "block").otherwise("allow").alias("verdict")
    )
