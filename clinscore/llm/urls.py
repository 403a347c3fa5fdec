"""URL filtering with a bit-parallel wildcard automaton.

Every glob rule is a row of states, one bit each, packed into 64-bit words. Reading one
character moves the states of all rules at once: a state advances if its rule expects that
character, and stays if its rule has a ``*`` there. NumPy does so for all urls of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

HOST_END = "\x01"
"""Stands between host and path in a canonical url; a ``*`` before it does not cross it."""

RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
"""Verdict, host (with its subdomains) and path beginning; of several that fit, the longest wins."""

PATTERNS = [f"*{HOST_END}*{end}" for end in (".exe", ".zip", ".iso", "/login", "/wp-login.php")]
"""Globs that block a url to which no rule applies: downloads and login pages."""


@dataclass(frozen=True)
class Automaton:
    moves: np.ndarray
    stays: np.ndarray
    first: np.ndarray
    last: list[tuple[int, int]]

    @staticmethod
    def of(globs: list[str]) -> Automaton:
        steps, loops, first, last = [], [], [], []
        for glob in globs:
            first.append(len(steps))
            before_host_end = HOST_END in glob
            steps.append(None)
            loops.append(None)
            for char in glob.encode():
                if char == ord("*"):
                    loops[-1] = "host" if before_host_end else "any"
                    continue
                before_host_end = before_host_end and char != ord(HOST_END)
                steps[-1] = char
                steps.append(None)
                loops.append(None)
            last.append(divmod(len(steps) - 1, 64))
        words = -(-len(steps) // 64)
        moves, stays, begin = np.zeros((256, words), np.uint64), np.zeros((256, words), np.uint64), np.zeros(words, np.uint64)
        for k, (step, loop) in enumerate(zip(steps, loops, strict=True)):
            word, bit = k // 64, np.uint64(1 << k % 64)
            if step is not None:
                moves[step, word] |= bit
            if loop:
                stays[:, word] |= bit
            if loop == "host":
                stays[ord(HOST_END), word] &= ~bit
            if k in first:
                begin[word] |= bit
        return Automaton(moves, stays, begin, last)

    def match(self, texts: list[bytes]) -> np.ndarray:
        """Whether each text (row) matches each glob (column) as a whole."""
        sizes = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-sizes, kind="stable")
        begins = np.cumsum(sizes) - sizes
        data, states = np.frombuffer(b"".join(texts), np.uint8), np.tile(self.first, (len(texts), 1))
        sorted_sizes = -sizes[order]
        for k in range(int(sizes.max(initial=0))):
            rows = order[: np.searchsorted(sorted_sizes, -k, "left")]
            chars = data[begins[rows] + k]
            had = states[rows]
            moved = had & self.moves[chars]
            after = moved << np.uint64(1)
            after[:, 1:] |= moved[:, :-1] >> np.uint64(63)
            states[rows] = after | (had & self.stays[chars])
        return np.stack([(states[:, w] >> np.uint64(b)) & np.uint64(1) for w, b in self.last], axis=1).astype(bool)


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty for a null url or one without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host), slash + path


def _judge(batches: Iterator[pa.RecordBatch], rules: list[tuple[str, str, str]], patterns: list[str]) -> Iterator[pa.RecordBatch]:
    rules = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    automaton = Automaton.of([f"*.{host}{HOST_END}{path}*" for _, host, path in rules] + patterns)
    names = [host + path for _, host, path in rules]
    for batch in batches:
        parts = [split_url(u) for u in batch.column(1).to_pylist()]
        matched = automaton.match([f".{host}{HOST_END}{path}".encode() for host, path in parts])
        fits, blocked = matched[:, : len(rules)], matched[:, len(rules) :].any(axis=1)
        best = np.where(fits.any(axis=1), fits.argmax(axis=1), -1) if rules else np.full(len(parts), -1)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([p[0] for p in parts], pa.string()),
                pa.array([p[1] for p in parts], pa.string()),
                pa.array([names[k] if k >= 0 else None for k in best], pa.string()),
                pa.array([rules[k][0] if k >= 0 else "block" if b else "allow" for k, b in zip(best, blocked, strict=True)], pa.string()),
            ],
            names=["page_id", "host", "path", "rule", "verdict"],
        )


def judge_urls(
    pages: DataFrame, rules: list[tuple[str, str, str]] | None = None, patterns: list[str] | None = None
) -> DataFrame:
    """page_id, host, path, the rule that decides (null if none does) and the verdict."""
    work = partial(_judge, rules=RULES if rules is None else rules, patterns=PATTERNS if patterns is None else patterns)
    return pages.select("page_id", "url").mapInArrow(work, "page_id long, host string, path string, rule string, verdict string")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's url."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
