"""Judge urls by rules, then by exact membership in a list of hosts, without a join.

A Bloom filter answers "listed" for some hosts that aren't. But all hosts that
will ever be asked about are known: those of the pages. So a cascade of filters
can be exact. The first encodes the listed hosts, the second the unlisted ones
that the first lets through, the third the listed ones that the second lets
through, and so on until none is left. Each level is a small fraction of the one
before. A host is listed if the first level that turns it away is an even one.

The filters are one array of 64-bit words, built by Spark and read through a
scalar subquery, so pages are neither joined nor shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import materialize

#: Verdict, host and path of each rule; a rule holds for subdomains and for longer paths too.
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
#: Hosts with one of these anywhere in their name are listed.
LISTED_TERMS = ["spam", "casino", "porn", "phish", "malware", "warez"]
#: So are hosts with one of these as a whole word, by the kind of site they stand for.
LISTED_WORDS = {
    "adult": ["adult", "adults", "sex", "xxx"],
    "gambling": ["bet", "bets", "betting", "gambling", "jackpot", "poker", "slots"],
    "medicines": ["pharmacy", "pill", "pills", "viagra"],
    "advertising": ["ads", "adserver", "popads", "track", "tracker", "trackers", "tracking"],
}

BITS_A_KEY = 10
HASHES = 5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _bits(key: Column, level: int, words: int) -> list[Column]:
    """The filter bits of a key on one level."""
    return [F.pmod(F.xxhash64(key, F.lit(level * HASHES + i)), F.lit(words * 64)) for i in range(HASHES)]


def _passes(key: Column, level: int, start: int, words: int, filters: Column) -> Column:
    tests = (
        F.getbit(F.get(filters, (F.shiftright(bit, 6) + start).cast("int")), bit.bitwiseAND(F.lit(63)).cast("int")) == 1
        for bit in _bits(key, level, words)
    )
    return reduce(Column.__and__, tests)


def _filter(keys: DataFrame, level: int, words: int) -> DataFrame:
    """One row with the filter of all ``keys`` as an array of longs."""
    bits = keys.select(F.explode(F.array(*_bits(F.col("key"), level, words))).alias("bit"))
    one = F.expr("shiftleft(1L, cast(bit & 63 as int))")
    filled = bits.groupBy(F.shiftright("bit", 6).alias("id")).agg(F.bit_or(one).alias("word"))
    row = keys.sparkSession.range(words).join(filled, "id", "left").select("id", F.coalesce("word", F.lit(0)).alias("word"))
    return row.agg(F.transform(F.sort_array(F.collect_list(F.struct("id", "word"))), lambda x: x["word"]).alias("filter"))


class Cascade:
    """Exact membership of keys from a known universe."""

    def __init__(self, universe: DataFrame, listed: DataFrame):
        """Both tables have one column ``key``; listed keys outside the universe are left out."""
        keys = universe.dropna().distinct().join(listed.dropna().distinct().withColumn("listed", F.lit(True)), "key", "left")
        keys = materialize(keys.select("key", F.coalesce("listed", F.lit(False)).alias("listed")))
        self.levels: list[tuple[int, int]] = []
        self.filters: DataFrame | None = None
        inside, outside = keys.filter("listed").select("key"), keys.filter("not listed").select("key")
        while (size := inside.count()) > 0:
            words = max(1, -(-size * BITS_A_KEY // 64))
            start, level = sum(w for _, w in self.levels), len(self.levels)
            own = materialize(_filter(inside, level, words))
            self.levels.append((start, words))
            wrong = outside.filter(_passes(F.col("key"), level, 0, words, own.scalar()))
            inside, outside = materialize(wrong), inside
            if self.filters is None:
                self.filters = own
            else:
                both = self.filters.select(F.concat("filter", own.scalar()).alias("filter"))
                self.filters = materialize(both)

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed; null is not."""
        if self.filters is None:
            return F.lit(False)
        filters, answer = self.filters.scalar(), F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            start, words = self.levels[level]
            answer = F.when(_passes(key, level, start, words, filters), answer).otherwise(F.lit(level % 2 == 1))
        return F.coalesce(answer, F.lit(False))


def judge_urls(pages: DataFrame, listed: DataFrame, id_col: str = "page_id", rules: list = RULES) -> DataFrame:
    """Host, path, rule and verdict of every page's ``url``.

    ``listed`` has the hosts to block, in a column ``key``. The longest fitting
    rule decides; where none fits, listed hosts are blocked and others allowed.
    A null url, or one without ``://``, has an empty host and path. Repeated rows
    and null ids are judged like others, an empty table gives an empty result,
    and other columns are ignored.
    """
    urls = pages.select(F.col(id_col), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    cascade = Cascade(urls.select(F.col("host").alias("key")), listed)
    rule = verdict = None
    for says, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        own = F.col("host") == host
        fits = (own | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        rule = F.when(fits, F.lit(host + path)).otherwise(F.lit(None) if rule is None else rule)
        verdict = F.when(fits, F.lit(says)).otherwise(F.lit(None) if verdict is None else verdict)
    method = F.when(cascade.contains(F.col("host")), "block").otherwise("allow")
    return urls.select(
        id_col, "host", "path", rule.cast("string").alias("rule"), F.coalesce(verdict, method).alias("verdict")
    )


def listed_hosts(pages: DataFrame) -> DataFrame:
    """Hosts of the pages' urls whose names tell of unwanted sites, in a column ``key``."""
    words = "|".join(word for kind in LISTED_WORDS.values() for word in kind)
    pattern = "|".join([*LISTED_TERMS, f"(?<![a-z])(?:{words})(?![a-z])"])
    return pages.select(url_host(F.col("url")).alias("key")).filter(F.col("key").rlike(pattern)).distinct()


def filter_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict on all pages; hosts whose names tell of unwanted sites are blocked."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    return judge_urls(pages, listed_hosts(pages))
