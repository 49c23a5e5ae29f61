"""Allow and block rules for page urls, looked up in Bloom filter cascades.

A rule is a host and the start of a path, such as ``example.com/en/``; it fits
the host and its subdomains, and the longest rule that fits decides. Every url
therefore has a few candidate keys (its host's suffixes with the leading
folders of its path), and judging it means asking which of them are listed.

All candidate keys of the corpus are known beforehand, so the rule list can be
stored as a cascade of Bloom filters that answers exactly for them: the first
level holds the listed keys, the second the unlisted keys that the first lets
through by mistake, the third the listed keys that the second lets through, and
so on until no mistake is left. The cascade takes a few bits for each rule and
travels to every task, so pages are judged in one pass without a join. A second
cascade over the listed keys tells block rules from allow rules.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from access_audit.llm.storage import store

HASHES = 2
MAX_FILTER_BYTES = 256 << 20
_MAX_LEVELS = 100


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def candidate_keys(host: Column, path: Column, max_labels: int, max_folders: int) -> Column:
    """Keys of all rules that could fit, the longest first: host suffixes with leading folders of the path."""
    labels, parts = F.split(host, r"\."), F.split(path, "/")
    first = F.greatest(F.size(labels) - max_labels + 1, F.lit(1))
    hosts = F.transform(F.sequence(first, F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    depth = F.least(F.size(parts) - 1, F.lit(max_folders))
    folders = F.when(depth > 0, F.transform(F.sequence(F.lit(1), F.greatest(depth, F.lit(1))), lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/"))))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(folders, lambda f: F.struct((-F.length(h) - F.length(f)).alias("n"), F.concat(h, f).alias("key")))))
    return F.coalesce(F.array_sort(keys)["key"], F.array().cast("array<string>"))


@dataclass
class Cascade:
    """Bit arrays of the levels, each with its number of bits."""

    levels: list[tuple[np.ndarray, int]]

    def holds(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether each key (two 64-bit hashes) is in the list; exact for the keys the cascade was built over."""
        answer = np.zeros(len(first), bool)
        open_ = np.arange(len(first))
        for depth, (bits, size) in enumerate(self.levels):
            inside = _passes(bits, size, depth, first[open_], second[open_])
            answer[open_[~inside]] = depth % 2 == 1
            open_ = open_[inside]
        answer[open_] = len(self.levels) % 2 == 1
        return answer


def _places(first: np.ndarray, second: np.ndarray, depth: int, size: int) -> list[np.ndarray]:
    first, second = first.astype(np.int64).view(np.uint64), second.astype(np.int64).view(np.uint64)
    return [((first + second * np.uint64(2 * (depth * HASHES + i) + 1)) >> np.uint64(17)) % np.uint64(size) for i in range(HASHES)]


def _passes(bits: np.ndarray, size: int, depth: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    inside = np.ones(len(first), bool)
    for place in _places(first, second, depth, size):
        inside &= (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
    return inside


def _bit_places(depth: int, size: int) -> Column:
    @F.pandas_udf("array<long>")
    def places(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(_places(first.to_numpy(), second.to_numpy(), depth, size), axis=1).astype(np.int64)))

    return places("first", "second")


def _let_through(bits: np.ndarray, size: int, depth: int) -> Column:
    @F.pandas_udf("boolean")
    def passes(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(_passes(bits, size, depth, first.to_numpy(), second.to_numpy()))

    return passes("first", "second")


def build_cascade(keys: DataFrame) -> Cascade:
    """A cascade over ``keys`` (first, second, member), which must hold every key that will be asked for, once.

    Each level is an OR of bits gathered by Spark; only the filter itself reaches the driver.
    """
    counts = {row.member: row.n for row in keys.groupBy("member").agg(F.count(F.lit(1)).alias("n")).collect()}
    wanted, others = counts.get(True, 0), counts.get(False, 0)
    levels: list[tuple[np.ndarray, int]] = []
    remaining = keys
    side = True
    while wanted:
        if len(levels) == _MAX_LEVELS:
            raise ValueError("keys with equal hashes are both listed and unlisted")
        mistakes = min(0.5, max(wanted / (others or 1), 1e-9) / math.sqrt(2)) if not levels else 0.5
        size = 64 * math.ceil(-HASHES * wanted / math.log(1 - mistakes ** (1 / HASHES)) / 64)
        if size > 8 * MAX_FILTER_BYTES:
            raise ValueError(f"a filter for {wanted} keys needs more than {MAX_FILTER_BYTES} bytes")
        depth = len(levels)

        words = (
            remaining.where(F.col("member") == side).select(F.explode(_bit_places(depth, size)).alias("place"))
            .groupBy(F.shiftright("place", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits"))
            .toPandas()
        )
        bits = np.zeros(size // 64, np.uint64)
        bits[words["word"].to_numpy()] = words["bits"].to_numpy().astype(np.int64).view(np.uint64)
        levels.append((bits, size))
        # The keys just stored all pass; of the other side only the mistakes stay in play.
        remaining = store(remaining.where((F.col("member") == side) | _let_through(bits, size, depth)), "cascade-keys")
        wanted = remaining.where(F.col("member") != side).count()
        side = not side
    return Cascade(levels)


def _hashed(key: Column) -> list[Column]:
    return [F.xxhash64(F.lit(1), key).alias("first"), F.xxhash64(F.lit(2), key).alias("second")]


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    ``rules`` has the columns host, path (starting and ending with ``/``) and
    verdict (``allow`` or ``block``). The longest fitting rule decides; a url that no
    rule fits is not on the block list, so it is allowed and its ``rule`` is null.
    A null url, or one without ``://``, has an empty host and path and fits no
    rule. Rules stated twice count once; if their verdicts differ, block wins.
    """
    listed = rules.select(F.concat("host", "path").alias("key"), "host", "path", (F.col("verdict") == "block").alias("blocks"))
    shape = listed.agg(
        F.max(F.size(F.split("host", r"\."))).alias("labels"),
        F.max(F.size(F.split("path", "/")) - 1).alias("folders"),
        F.count_if(F.coalesce(~F.col("path").rlike("^/(.*/)?$") | F.col("host").contains("/"), F.lit(True))).alias("wrong"),
    ).first()
    if shape.wrong:
        raise ValueError("a rule needs a host, and a path that starts and ends with '/'")
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    if shape.labels is None:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
    urls = urls.withColumn("keys", candidate_keys(F.col("host"), F.col("path"), shape.labels, shape.folders))

    known = listed.groupBy("key").agg(F.max("blocks").alias("blocks"))
    universe = (
        urls.select(F.explode("keys").alias("key"), F.lit(False).alias("member"))
        .unionByName(known.select("key", F.lit(True).alias("member")))
        .groupBy("key").agg(F.max("member").alias("member"))
    )
    is_listed = build_cascade(store(universe.select(*_hashed(F.col("key")), "member"), "url-keys"))
    is_blocking = build_cascade(known.select(*_hashed(F.col("key")), F.col("blocks").alias("member")))
    shared = pages.sparkSession.sparkContext.broadcast((is_listed, is_blocking))

    @F.pandas_udf("struct<place: int, blocked: boolean>")
    def decide(first: pd.Series, second: pd.Series) -> pd.DataFrame:
        listed, blocking = shared.value
        counts = first.map(len).to_numpy()
        place, blocked = np.full(len(counts), -1), np.zeros(len(counts), bool)
        if counts.sum():
            a, b = np.concatenate(first.to_numpy()), np.concatenate(second.to_numpy())
            hits = np.flatnonzero(listed.holds(a, b))
            start = np.cumsum(counts) - counts
            owner, at = np.unique(np.searchsorted(start + counts, hits, "right"), return_index=True)
            place[owner] = hits[at] - start[owner]
            blocked[owner] = blocking.holds(a[hits[at]], b[hits[at]])
        return pd.DataFrame({"place": place.astype(np.int32), "blocked": blocked})

    decided = urls.withColumn("found", decide(F.transform("keys", lambda k: _hashed(k)[0]), F.transform("keys", lambda k: _hashed(k)[1])))
    return decided.select(
        "page_id",
        "host",
        "path",
        F.when(F.col("found.place") >= 0, F.get("keys", F.col("found.place"))).alias("rule"),
        F.when(F.col("found.blocked"), "block").otherwise("allow").alias("verdict"),
    )
