"""Secrets in whole texts, found through a trigram index.

Every rule's pattern is turned into the three-letter strings that a match must contain.  Each block of texts
gets an inverted index of just these trigrams; the rows that have a rule's trigrams are searched with the
pattern itself.  Rules whose pattern forces no trigram search every text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from re import _constants as kinds
from re import _parser as patterns

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.workspace import ship_package


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and how long a group of the match (0: all of it) must be at least."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1

    @cached_property
    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern)

    @cached_property
    def trigrams(self) -> frozenset[frozenset[str]] | None:
        return trigram_query(self.pattern)

    def spans(self, text: str) -> list[tuple[int, int]]:
        return [m.span() for m in self.compiled.finditer(text) if len(m[self.group]) >= self.shortest]


#: The basic rules.  A run of hexadecimal digits is matched from 32 on, since matches are whole runs.
BASIC_RULES = (
    Rule("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)
#: Keys and tokens with a fixed public prefix.
PREFIX_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("forge_token", r"\b(?:ghp|gho|ghs|ghu|ghr)_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def trigram_query(pattern: str, most: int = 64) -> frozenset[frozenset[str]] | None:
    """Lower-case trigrams of which every match has at least one whole set; None if it may have none.

    Literal characters in a row are kept as runs; a choice or an optional part continues the runs in several
    versions, and anything else ends them.
    """

    def ended(versions):
        return [(*(run for run in version if len(run) >= 3), "") for version in versions]

    def follow(nodes, versions):
        for kind, value in nodes:
            if kind is kinds.LITERAL:
                versions = [(*runs, last + chr(value).lower()) for *runs, last in versions]
            elif kind is kinds.IN and len(value) <= 8 and all(item is kinds.LITERAL for item, _ in value):
                versions = [(*runs, last + chr(letter).lower()) for *runs, last in versions for _, letter in value]
            elif kind is kinds.SUBPATTERN:
                versions = follow(value[3], versions)
            elif kind is kinds.BRANCH:
                versions = [version for branch in value[1] for version in follow(branch, versions)]
            elif kind is kinds.MAX_REPEAT and value[:2] == (0, 1):
                versions = [*versions, *follow(value[2], versions)]
            elif kind is kinds.MAX_REPEAT and value[0] >= 1:
                versions = ended(follow(value[2], versions))
            elif kind is not kinds.AT:
                versions = ended(versions)
            versions = list(dict.fromkeys(versions))
            if len(versions) > most:
                return [("",)]
        return versions

    sets = {frozenset(run[i : i + 3] for run in runs for i in range(len(run) - 2)) for runs in follow(patterns.parse(pattern), [("",)])}
    return None if frozenset() in sets else frozenset(sets)


def block_spans(texts: list[str], rules: tuple[Rule, ...]) -> list[list[tuple[int, int, int]]]:
    """Per text, (start, place of the rule, end) of all secrets, sorted."""
    wanted = {gram for rule in rules for grams in rule.trigrams or () for gram in grams}
    lowered = [text.lower() for text in texts]
    postings = {gram: {row for row, text in enumerate(lowered) if gram in text} for gram in wanted}
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for place, rule in enumerate(rules):
        rows = range(len(texts)) if rule.trigrams is None else set().union(*(set.intersection(*(postings[gram] for gram in grams)) for grams in rule.trigrams))
        for row in rows:
            found[row].extend((start, place, end) for start, end in rule.spans(texts[row]))
    return [sorted(spans) for spans in found]


def find_secrets(docs: DataFrame, more_rules: tuple[Rule, ...] = PREFIX_RULES) -> DataFrame:
    """One row per document: doc_id, n_assign, n_access, n_hex, base_sha256, spans.

    spans lists all secrets as kind:start:end, joined by commas, by start and then in the order of the rules;
    offsets count characters and ends are exclusive.  base_sha256 is the SHA-256 of that list for the basic
    rules alone.  ``more_rules`` only add spans.  A null text has no secrets; ids, nulls and repeated rows
    pass through, other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rules = (*BASIC_RULES, *more_rules)

    def listed(spans) -> str:
        return ",".join(f"{rules[place].kind}:{start}:{end}" for start, place, end in spans)

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for first in range(0, len(frame), 500):
                part = frame.iloc[first : first + 500]
                found = block_spans([text or "" for text in part["text"]], rules)
                basic = [[span for span in spans if span[1] < len(BASIC_RULES)] for spans in found]
                counts = {f"n_{rule.kind}": [sum(span[1] == place for span in spans) for spans in basic] for place, rule in enumerate(BASIC_RULES)}
                sums = [hashlib.sha256(listed(spans).encode()).hexdigest() for spans in basic]
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), **counts, "base_sha256": sums, "spans": list(map(listed, found))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return docs.select("doc_id", F.col("text").cast("string")).mapInPandas(run, schema)
