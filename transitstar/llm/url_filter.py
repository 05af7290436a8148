"""URL rules looked up in a sorted array of digests.

The rules' 64-bit xxhash digests are written, sorted, to a file that Spark hands
to every executor and that all its workers map into memory together. Urls are probed
by binary search, a batch at a time; a hit counts only if the stored rule
equals the probed text, so colliding digests do no harm.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)
JUDGED = "page_id bigint, host string, path string, rule string, verdict string"


class RuleTable:
    """A rule file: a header, then sorted digests, offsets, verdicts and texts."""

    def __init__(self, path: str):
        raw = np.memmap(path, np.uint8, "r")
        count, depths = raw[:16].view("<i8")
        self.path_lengths = raw[16 : 16 + 8 * depths].view("<i8")
        at = 16 + 8 * int(depths)
        self.digests = raw[at : at + 8 * count].view("<u8")
        self.offsets = raw[at + 8 * count : at + 16 * count + 8].view("<i8")
        self.blocks = raw[at + 16 * count + 8 : at + 17 * count + 8]
        self.texts = raw[at + 17 * count + 8 :]

    @staticmethod
    def write(rules: Iterable[tuple[str, str]], path: str) -> None:
        """Write rules like ``("example.net/en/", "block")``; the last of equal rules counts."""
        found = {rule.encode(): verdict == "block" for rule, verdict in rules}
        order = sorted(found, key=lambda rule: (xxhash.xxh64_intdigest(rule), rule))
        depths = sorted({len(rule.decode().partition("/")[2]) + 1 for rule in order})
        with open(path, "wb") as file:
            file.write(np.array([len(order), len(depths), *depths], "<i8").tobytes())
            file.write(np.array([xxhash.xxh64_intdigest(r) for r in order], "<u8").tobytes())
            file.write(np.cumsum([0, *map(len, order)], dtype="<i8").tobytes())
            file.write(np.array([found[r] for r in order], np.uint8).tobytes())
            file.write(b"".join(order))

    def find(self, probes: Sequence[bytes]) -> np.ndarray:
        """Position of each probe's rule, or -1."""
        keys = np.array([xxhash.xxh64_intdigest(p) for p in probes], np.uint64)
        at = np.searchsorted(self.digests, keys)
        found = np.full(len(keys), -1)
        for k in np.flatnonzero(self.digests[np.minimum(at, len(self.digests) - 1)] == keys) if len(self.digests) else ():
            rule = int(at[k])
            while rule < len(self.digests) and self.digests[rule] == keys[k] and found[k] < 0:
                if self.texts[self.offsets[rule] : self.offsets[rule + 1]].tobytes() == probes[k]:
                    found[k] = rule
                rule += 1
        return found


@lru_cache(maxsize=2)
def _table(path: str) -> RuleTable:
    return RuleTable(path)


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = min((k for k in map(rest.find, "?#") if k >= 0), default=len(rest))
    host, slash, path = rest[:end].partition("/")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), slash + path


def _probes(host: str, path: str, depths: Iterable[int]) -> Iterator[str]:
    """All rules that could fit: the host and its parents, with every prefix length that rules have."""
    while host:
        for depth in depths:
            if depth <= len(path):
                yield host + path[:depth]
        host = host.partition(".")[2]


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, the longest fitting ``rule`` and its ``verdict`` for every row.

    A rule is a host and the start of a path; it fits that host and its subdomains. Urls
    without a rule get ``default``. Null urls and urls without ``://`` have an
    empty host and path and fit no rule. Repeated rows stay; other columns are ignored.
    The rules must fit on each executor's disk; they are read from there as needed.
    """
    context = pages.sparkSession.sparkContext
    handle, local = tempfile.mkstemp(prefix="url-rules-", suffix=".bin")
    os.close(handle)
    RuleTable.write(rules, local)
    context.addFile(local)
    name = os.path.basename(local)

    def judged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(SparkFiles.get(name))
        depths = table.path_lengths.tolist()
        for batch in batches:
            parts = [split_url(url) for url in batch["url"].to_pylist()]
            probes = [(k, p) for k, (host, path) in enumerate(parts) for p in _probes(host, path, depths)]
            hits = table.find([p.encode() for _, p in probes])
            best: dict[int, tuple[str, str]] = {}
            for (k, probe), rule in zip(probes, hits.tolist(), strict=True):
                if rule >= 0 and len(probe) > len(best.get(k, ("", ""))[0]):
                    best[k] = probe, "block" if table.blocks[rule] else "allow"
            found = [best.get(k, (None, default)) for k in range(len(parts))]
            columns = [*zip(*parts, strict=True), *zip(*found, strict=True)] if parts else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], *(pa.array(c, pa.string()) for c in columns)],
                ["page_id", "host", "path", "rule", "verdict"],
            )

    return pages.selectExpr("cast(page_id as bigint) page_id", "url").mapInArrow(judged, JUDGED)


def page_verdicts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Judge the url of every page by the standing rules."""
    return judge_urls(spark.read.parquet(f"{landing_dir}/pages.parquet"), RULES)
