"""Allow and block verdicts for URLs, from a sorted array of rule digests.

Rules are (host, path prefix) pairs.  Their 64-bit xxHash digests lie sorted
in one file that every task memory-maps, so all workers of a machine share one
copy.  A URL's host suffixes and path prefixes are probed by vectorised binary
search, and each hit is confirmed against the stored rule text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reelcast.llm.storage import new_file, with_text_columns
from reelcast.session import scratch_path

_PARTS = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
_ASCII_LOWER = {c: c + 32 for c in range(65, 91)}
_HEAD = 8


def host_and_path(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    found = _PARTS.search(url or "")
    return (found[1].translate(_ASCII_LOWER), found[2]) if found else ("", "")


def write_rules(rules: DataFrame, most_bytes: int = 1 << 30) -> str:
    """Write the index of a table of rules (host, path, verdict) and hand it to all executors.

    Returns the file's name for `judge_urls`.  The rule texts may take up to
    ``most_bytes``, as every machine holds a copy of the file.  Of equal rules
    the blocking one counts; rules with a null are ignored.
    """
    spark = rules.sparkSession
    table: dict[bytes, bool] = {}
    size = 0
    for r in rules.select("host", "path", "verdict").dropna().toLocalIterator():
        text = f"{r['host'].translate(_ASCII_LOWER)}{r['path']}".encode()
        size += len(text)
        if size > most_bytes:
            raise ValueError(f"the rules take more than {most_bytes} bytes")
        table[text] = table.get(text, True) and r["verdict"] == "allow"
    order = sorted(table, key=xxhash.xxh64_intdigest)
    digests = np.array([xxhash.xxh64_intdigest(t) for t in order], np.uint64)
    ends = np.cumsum([len(t) for t in order], dtype=np.int64)
    # path lengths tell which prefixes of a URL's path can be a rule's
    lengths = sorted({len(t) - (t.index(b"/") if b"/" in t else len(t)) for t in order})
    head = json.dumps({"rules": len(order), "path_lengths": lengths}).encode()
    folder = scratch_path(spark, "url-rules")
    stream, name = new_file(folder)
    with stream:
        stream.write(np.int64(len(head)).tobytes() + head.ljust(-(-len(head) // _HEAD) * _HEAD))
        for part in (digests, ends, np.array([table[t] for t in order], np.uint8)):
            stream.write(part.tobytes())
        stream.write(b"".join(order))
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


class Rules:
    """The memory-mapped index."""

    def __init__(self, path: str) -> None:
        raw = np.memmap(path, np.uint8, "r")
        size = int(raw[:_HEAD].view(np.int64)[0])
        head = json.loads(raw[_HEAD : _HEAD + size].tobytes())
        n, at = head["rules"], _HEAD + -(-size // _HEAD) * _HEAD
        self.path_lengths = head["path_lengths"]
        self.digests = raw[at : at + 8 * n].view(np.uint64)
        self.ends = raw[at + 8 * n : at + 16 * n].view(np.int64)
        self.allows = raw[at + 16 * n : at + 17 * n]
        self.texts = raw[at + 17 * n :]

    def find(self, candidates: list[bytes]) -> np.ndarray:
        """Position of each candidate among the rules, or -1."""
        out = np.full(len(candidates), -1)
        if not len(self.digests) or not candidates:
            return out
        wanted = np.array([xxhash.xxh64_intdigest(c) for c in candidates], np.uint64)
        at = np.searchsorted(self.digests, wanted)
        for k in np.flatnonzero(self.digests[np.minimum(at, len(self.digests) - 1)] == wanted):
            for i in range(at[k], len(self.digests)):  # rules that share a digest lie side by side
                if self.digests[i] != wanted[k]:
                    break
                if self.texts[self.ends[i - 1] if i else 0 : self.ends[i]].tobytes() == candidates[k]:
                    out[k] = i
                    break
        return out


def _candidates(host: str, path: str, lengths: list[int]) -> Iterator[bytes]:
    """Texts of all rules that would fit, the longest first; equally long ones by the longer host."""
    labels = [m.end() for m in re.finditer(r"\.", host)]
    hosts = [host[k:].encode() for k in [0, *labels]]
    tail = path.encode()
    fits = [(len(h) + n, len(h), h + tail[:n]) for h in hosts if h for n in lengths if n <= len(tail)]
    return (text for _, _, text in sorted(fits, key=lambda x: (-x[0], -x[1])))


def judge(urls: pa.Array, rules: Rules, otherwise: str) -> list[pa.Array]:
    parts = [host_and_path(u) for u in urls.to_pylist()]
    owner, texts = [], []
    for k, (host, path) in enumerate(parts):
        for text in _candidates(host, path, rules.path_lengths):
            owner.append(k)
            texts.append(text)
    hit = rules.find(texts)
    rule, verdict = [None] * len(parts), [otherwise] * len(parts)
    for k in np.flatnonzero(hit >= 0)[::-1]:  # backwards, so that a URL's longest rule is set last
        rule[owner[k]] = texts[k].decode("utf-8", "replace")
        verdict[owner[k]] = "allow" if rules.allows[hit[k]] else "block"
    return [pa.array([h for h, _ in parts], pa.string()), pa.array([p for _, p in parts], pa.string()),
            pa.array(rule, pa.string()), pa.array(verdict, pa.string())]


def judge_urls(pages: DataFrame, rules_file: str, url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    A rule fits its host and all subdomains where the URL's path starts with
    the rule's path; the longest rule wins.  A URL without a fitting rule, a
    null one among them, gets the verdict ``otherwise`` and a null rule.
    Existing columns of the four names are replaced.
    """
    fields = [T.StructField(n, T.StringType()) for n in ("host", "path", "rule", "verdict")]
    opened: list[Rules] = []

    def compute(urls: pa.Array) -> list[pa.Array]:
        if not opened:
            opened.append(Rules(SparkFiles.get(rules_file)))
        return judge(urls, opened[0], otherwise)

    return with_text_columns(pages, url_col, fields, compute)
