"""URL filters: host and path rules, and wildcard patterns matched all at once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metriclake.llm.batches import Batches, map_batches, utf8

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A host and a path prefix, written together (``example.org/news``), with what to do."""

    text: str
    verdict: str

    def pattern(self) -> str:
        """The rule as a wildcard pattern over a canonical URL: the host or a subdomain, then the path."""
        host, slash, path = self.text.partition("/")
        return f"*.{host}{slash}{path}**"


#: Words in host names of advertising, gambling and link-selling sites.
BLOCKED_HOSTS = ("*casino*/**", "*pills*/**", "*free-bets*/**", "*spam*/**", "*.ads-*/**", "*.ads.*/**")


class WildcardAutomaton:
    """Shift-And simulation of many wildcard patterns over many strings at once.

    ``*`` stands for any run of bytes without ``/``, ``**`` for any run at all;
    every other byte stands for itself.  A pattern must cover the whole string.
    Each byte of a pattern is one bit of a multiword mask; a wildcard is a loop
    on the bit before it.  One step reads the next byte of all strings.
    """

    def __init__(self, patterns: Sequence[str]):
        cells: list[int] = []  # the byte that leads to each state; -1 starts a pattern
        loops: dict[int, bool] = {}  # state -> whether its loop also takes "/"
        self.finals = []
        for pattern in patterns:
            cells.append(-1)
            raw = pattern.encode()
            at = 0
            while at < len(raw):
                if raw[at] == ord("*"):
                    deep = raw[at : at + 2] == b"**"
                    loops[len(cells) - 1] = loops.get(len(cells) - 1, False) or deep
                    at += 2 if deep else 1
                else:
                    cells.append(raw[at])
                    at += 1
            self.finals.append(len(cells) - 1)
        words = max(1, -(-len(cells) // 64))
        self.start = np.zeros(words, np.uint64)
        self.moves = np.zeros((256, words), np.uint64)
        self.stays = np.zeros((256, words), np.uint64)
        for state, byte in enumerate(cells):
            word, bit = state // 64, np.uint64(1 << state % 64)
            if byte < 0:
                self.start[word] |= bit
            else:
                self.moves[byte, word] |= bit
            if state in loops:
                self.stays[:, word] |= bit
                if not loops[state]:
                    self.stays[ord("/"), word] &= ~bit

    def matches(self, strings: Sequence[bytes]) -> np.ndarray:
        """Which pattern (column) covers which string (row)."""
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        order = np.argsort(-lengths, kind="stable")  # the strings that still run are always the first ones
        text = np.frombuffer(b"".join(strings) or b"\0", np.uint8)
        begins = (np.cumsum(lengths) - lengths)[order]
        states = np.tile(self.start, (len(strings), 1))
        running = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), side="right")
        one, top = np.uint64(1), np.uint64(63)
        for at, alive in enumerate(running.tolist()):
            byte, now = text[begins[:alive] + at], states[:alive]
            moved = now << one
            moved[:, 1:] |= now[:, :-1] >> top
            states[:alive] = (moved & self.moves[byte]) | (now & self.stays[byte])
        found = np.empty((len(strings), len(self.finals)), bool)
        for column, state in enumerate(self.finals):
            found[order, column] = (states[:, state // 64] >> np.uint64(state % 64) & one).astype(bool)
        return found


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    blocked: Sequence[str] = BLOCKED_HOSTS,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Judge every URL.

    The longest rule that fits decides (ties: the first given).  Where none
    fits, a URL that matches a pattern of ``blocked`` is blocked and any other
    allowed.  Patterns cover ``.host/path``; ``/`` stands in for an empty path
    there, but a rule needs a path that begins with its own.  Returns one row
    per row of ``pages``: ``id_col``, ``host``, ``path``, ``rule`` (null if
    none fits) and ``verdict``.  A null URL or one without ``://`` has an empty
    host and path and is allowed.  Other columns are ignored.
    """
    ranked = sorted(rules, key=lambda rule: -len(rule.text))
    automaton = WildcardAutomaton([rule.pattern() for rule in ranked] + list(blocked))
    schema = T.StructType([
        pages.schema[id_col],
        *(T.StructField(name, T.StringType()) for name in ("host", "path", "rule", "verdict")),
    ])

    def run(batches: Batches) -> Batches:
        texts = np.array([rule.text for rule in ranked] + [None], object)
        verdicts = np.array([rule.verdict for rule in ranked] + [None], object)
        for batch in batches:
            hosts, paths = utf8(batch, "host"), utf8(batch, "path")
            found = automaton.matches([b"." + h + (p or b"/") for h, p in zip(hosts, paths, strict=True)])
            by_rule = found[:, : len(ranked)] & np.fromiter(map(bool, paths), bool, len(paths))[:, None]
            best = np.where(by_rule.any(axis=1), by_rule.argmax(axis=1) if ranked else 0, len(ranked))
            method = np.where(found[:, len(ranked) :].any(axis=1), "block", "allow")
            verdict = np.where(best < len(ranked), verdicts[best], method)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(2),
                 pa.array(texts[best].tolist(), pa.string()), pa.array(verdict.tolist(), pa.string())],
                schema.names,
            )

    url = F.col(url_col)
    parts = pages.select(id_col, url_host(url).alias("host"), url_path(url).alias("path"))
    return map_batches(parts, run, schema)
