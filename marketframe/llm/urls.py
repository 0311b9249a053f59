"""URL filters: fixed host and path rules, and exact list lookups by a cascade of Bloom filters.

A Bloom filter of the listed keys lets some other keys through. All keys that can be asked for are
known, the corpus's own, so a second filter holds exactly those false positives, a third the
listed keys that the second one catches by mistake, and so on until none is left. Lookups in the
cascade are then exact, and every task carries it as a value instead of joining the list.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.session import stored

#: Words in host names of advertising, adult, gambling, pharmacy and spam sites.
UNWANTED_WORDS = ("ads", "adult", "bets", "betting", "casino", "pills", "poker", "porn", "sex",
                  "spam", "tracker", "viagra")

#: A filter has at least so many hashes, each of which takes 1.5 bits a key.
HASHES, BITS_PER_HASH = 6, 1.5
#: The cascade is sent to every task. With a thousand other keys for each, this many take some 50 MB.
MAX_LISTED = 20_000_000


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r.host, r.path))
    result = F
    for rule in ordered:
        fits = (((host == rule.host) | F.endswith(host, F.lit("." + rule.host)))
                & F.startswith(path, F.lit(rule.path)))
        result = result.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                            F.lit(rule.verdict).alias("verdict")))
    return result


def _bits(key: Column, size: int, hashes: int, level: int) -> list[Column]:
    """The bits of a key in a filter of ``size`` bits."""
    first, step = (F.xxhash64(key, F.lit(2 * level + k)) for k in range(2))
    return [F.pmod(first.bitwiseXOR(F.shiftright(step, i)) + F.lit(i), F.lit(size))
            for i in range(hashes)]


def _mask(bit: Column) -> Column:
    """The value of a bit in its word of 64."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int"))


def _filter(keys: DataFrame, size: int, hashes: int, level: int) -> DataFrame:
    """One row with the filter's ``words`` of 64 bits."""
    bit = F.explode(F.array(*_bits(F.col("key"), size, hashes, level)))
    found = keys.select(bit.alias("bit")).select(
        F.shiftright("bit", 6).alias("at"), _mask(F.col("bit")).alias("word"))
    empty = keys.sparkSession.range(size // 64).select(F.col("id").alias("at"),
                                                       F.lit(0).cast("long").alias("word"))
    words = found.union(empty).groupBy("at").agg(F.bit_or("word").alias("word"))
    return stored(words.agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))),
                                        lambda x: x["word"]).alias("words")), "url_filter")


@dataclass(frozen=True)
class Cascade:
    """Filters of the listed keys and of the other keys, by turns, with their bits and hashes."""

    levels: tuple[tuple[DataFrame, int, int], ...]

    def _in_level(self, key: Column, level: int) -> Column:
        words, size, hashes = self.levels[level]
        found = words.scalar()
        return reduce(Column.__and__, (
            F.get(found, F.shiftright(bit, 6).cast("int")).bitwiseAND(_mask(bit)) != 0
            for bit in _bits(key, size, hashes, level)))

    def has(self, key: Column) -> Column:
        """Whether ``key`` is listed: the first filter without it tells."""
        if not self.levels:
            return F.lit(False)
        result = F
        for level in range(len(self.levels)):
            result = result.when(~self._in_level(key, level), F.lit(level % 2 == 1))
        return result.otherwise(F.lit(len(self.levels) % 2 == 1))


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade that is exact for every key of ``universe``; both have the distinct column ``key``.

    A filter halves the other keys that it lets through with every hash. The first one gets enough of
    them to let through no more than are listed, so the cascade grows with the list, not with the
    universe.
    """
    inside, outside = listed, stored(universe.join(listed, "key", "left_anti"), "url_keys")
    levels: list[tuple[DataFrame, int, int]] = []
    while count := inside.count():
        hashes = max(HASHES, ceil(log2(max(1, outside.count()) / count)))
        size = 64 * ceil(count * hashes * BITS_PER_HASH / 64)
        levels.append((_filter(inside, size, hashes, len(levels)), size, hashes))
        caught = outside.where(Cascade(tuple(levels))._in_level(F.col("key"), len(levels) - 1))
        inside, outside = stored(caught, "url_keys"), inside
    return Cascade(tuple(levels))


def judge_urls(pages: DataFrame, listed: DataFrame, url: str = "url",
               rules: tuple[Rule, ...] = RULES, max_listed: int = MAX_LISTED) -> DataFrame:
    """Each page as the struct ``page``, with ``host``, ``path``, ``rule`` and ``verdict``.

    The longest fitting rule decides. Without one, a url is blocked if ``listed`` (the column
    ``key``) has its host, else allowed. A url that is null or has no ``://`` has an empty host and
    path. Null and repeated keys in ``listed`` change nothing. A list of more
    than ``max_listed`` keys is too large to send to every task and is joined instead.
    """
    address = pages.select(F.struct("*").alias("page")).select(
        "page", host_of(F.col("page")[url]).alias("host"), path_of(F.col("page")[url]).alias("path"))
    keys = stored(listed.select("key").where("key IS NOT NULL").distinct(), "url_keys")
    if keys.count() <= max_listed:
        cascade = build_cascade(keys, address.select(F.col("host").alias("key")).distinct())
        judged = address.withColumn("listed", cascade.has(F.col("host")))
    else:
        judged = (address.withColumn("key", F.col("host"))
                  .join(keys.withColumn("listed", F.lit(True)), "key", "left"))
    fitting = judged.withColumn("fits", longest_rule(F.col("host"), F.col("path"), rules))
    other = F.when(F.col("listed"), "block").otherwise("allow")
    return fitting.select("page", "host", "path", F.col("fits.rule").alias("rule"),
                          F.coalesce("fits.verdict", other).alias("verdict"))


def unwanted_hosts(pages: DataFrame, url: str = "url",
                   words: tuple[str, ...] = UNWANTED_WORDS) -> DataFrame:
    """The distinct hosts, as ``key``, that have one of ``words`` between dots or hyphens."""
    host = host_of(pages[url])
    return pages.select(host.alias("key")).distinct().where(
        F.arrays_overlap(F.split("key", "[.-]"), F.array(*map(F.lit, words))))
