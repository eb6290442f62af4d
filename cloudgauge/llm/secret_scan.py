"""Secrets in texts: rules as regular expressions, found through a trigram index."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from .common import blocks
from .trigrams import TrigramIndex, condition, trigrams_of


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of one group (0: the whole match)."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


# Rules that count in n_assign, n_access, n_hex and the digest, in the order of their listing.
# A match that is too short still uses up its text. For the two rules of one repeated class
# the least length stands in the pattern, which finds the same spans.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Further kinds: private key headers, signed web tokens, and tokens of code hosts and chat services.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("code_host", r"(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)

_SCHEMA = ("doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, "
           "spans string")


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Secrets of every document of ``docs`` (``doc_id, text``); one row per row of ``docs``.

    Each rule matches from the left without overlaps. Its pattern is turned into a condition
    over trigrams; an inverted index of each block of texts gives the rows that meet it, and
    only those are searched. A rule without such trigrams (``hex``) searches every row.

    Returns ``doc_id``, counts of the base rules, ``base_sha256`` (hex digest of the base
    spans) and ``spans``: ``kind:start:end`` in code points, end exclusive, by start, joined
    by commas. Null and empty texts have no secrets. Only the two columns are read.
    """
    order = {rule.kind: n for n, rule in enumerate(rules)}
    base = {rule.kind for rule in BASE_RULES}

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [(rule, re.compile(rule.pattern, re.ASCII), condition(rule.pattern))
                    for rule in rules]
        index = TrigramIndex(set().union(*(trigrams_of(needed) for _, _, needed in compiled)))
        for block in blocks(batches, "text"):
            texts = block["text"].to_pylist()
            index.fill(block["text"])
            found: list[list[tuple[int, int, str, int]]] = [[] for _ in texts]
            for rule, pattern, needed in compiled:
                for row in index.candidates(needed):
                    for m in pattern.finditer(texts[row] or ""):
                        if m.end(rule.group) - m.start(rule.group) >= rule.least:
                            found[row].append((m.start(), order[rule.kind], rule.kind, m.end()))
            out: dict[str, list] = {name: [] for name in
                                    ("n_assign", "n_access", "n_hex", "base_sha256", "spans")}
            for spans in found:
                spans.sort()
                kinds = [kind for _, _, kind, _ in spans]
                written = [f"{kind}:{start}:{end}" for start, _, kind, end in spans]
                for kind in ("assign", "access", "hex"):
                    out[f"n_{kind}"].append(kinds.count(kind))
                told = ",".join(w for w, kind in zip(written, kinds) if kind in base)
                out["base_sha256"].append(hashlib.sha256(told.encode()).hexdigest())
                out["spans"].append(",".join(written))
            yield pa.RecordBatch.from_pydict({"doc_id": block["doc_id"].cast(pa.int64()), **out})

    return docs.select("doc_id", "text").mapInArrow(scan, _SCHEMA)
