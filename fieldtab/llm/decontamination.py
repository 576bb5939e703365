"""Finding and removing benchmark passages in training documents.

All benchmark items are put into one suffix automaton over words. A document's words are streamed
through it, which keeps the length of the longest passage that ends at each word and occurs in
some item. Wherever a whole window of an item is matched (13 words, or a shorter item), its words
count as hit. A document is contaminated if hits make up a twentieth of its words or more.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtab.llm.tables import table

WINDOW_WORDS = 13
#: A document is contaminated from one hit word in so many.
HIT_ONE_IN = 20
#: Benchmark text per automaton. Larger benchmarks take several passes, so that workers' memory is bounded.
BLOCK_BYTES = 1_000_000

#: Words are runs of digits, letters a-z and all characters beyond ASCII; A-Z is lower-cased first.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                  for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The normalised words of a text, as UTF-8; none for a null text."""
    return (text or "").encode("utf-8").translate(_TO_WORDS).split()


class PassageAutomaton:
    """Suffix automaton over the words of many items, with the items' windows marked on its states."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int = WINDOW_WORDS):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = [(name, words) for name, text in items if (words := words_of(text))]
        for _, words in texts:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.words = set(self.next[0])
        self.shortest = min((min(window, len(words)) for _, words in texts), default=1)
        own: list[dict[int, set[str]]] = [{} for _ in self.next]
        for name, words in texts:
            size, state = min(window, len(words)), 0
            for k, word in enumerate(words, 1):
                state = self.next[state][word]
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
                if k >= size:
                    own[state].setdefault(size, set()).update([name] if name is not None else [])
        # Each state also has the windows of the shorter passages that end like its own.
        self.windows: list[list[tuple[int, set[str]]]] = [[] for _ in self.next]
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.windows[state] = self.windows[self.link[state]] + sorted(own[state].items())

    def _new_state(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of ``state``'s longest passage plus ``word``, split off a longer one if need be."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new_state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        state = self._new_state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._split(last, word)
        return state

    def matches(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Maximal runs [start, end) of hit words, and the items with a window among them.

        Only stretches of words that all occur in the benchmark can hold a window, so the others
        are passed over.
        """
        spans: list[list[int]] = []
        items: set[str] = set()
        known = bytes(map(self.words.__contains__, words))
        for run in re.finditer(b"\x01{%d,}" % self.shortest, known):
            state = matched = 0
            for k in range(*run.span()):
                word = words[k]
                while state and word not in self.next[state]:
                    state = self.link[state]
                    matched = self.length[state]
                state = self.next[state][word]
                matched += 1
                for size, names in self.windows[state]:
                    if size > matched:
                        break
                    items |= names
                    start = k + 1 - size
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append([start, k + 1])
        return spans, items


def merge_spans(spans: Iterable[Iterable[int]]) -> list[list[int]]:
    """Overlapping and touching spans joined, in order."""
    merged: list[list[int]] = []
    for start, end in sorted(map(tuple, spans)):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    return merged


def mark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with a column ``passages``: ``n_words``, hit ``spans`` in words, ``items`` matched.

    Null texts and items have no words. Items without an id count as hits but are not named. The
    benchmark is read in blocks of bounded size, one pass over the documents for each.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    found = F.lit(None).cast("struct<n_words: long, spans: array<array<int>>, items: array<string>>")
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        found = _marker(docs.sparkSession, [tuple(r) for r in part.collect()], window)(F.col(text), found)
    return docs.withColumn("passages", found)


def _marker(spark: SparkSession, items: list[tuple[str, str]], window: int):
    automaton = spark.sparkContext.broadcast(PassageAutomaton(items, window))

    @F.pandas_udf("n_words long, spans array<array<int>>, items array<string>")
    def mark(texts: pd.Series, earlier: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for text, spans_before, items_before in zip(texts, earlier["spans"], earlier["items"]):
            words = words_of(text)
            spans, names = automaton.value.matches(words)
            if spans_before is not None:
                spans, names = merge_spans([*spans, *spans_before]), names.union(items_before)
            rows.append((len(words), spans, sorted(names)))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return mark


def is_contaminated(passages: str = "passages"):
    """Whether hit words make up a twentieth of a marked document's words or more."""
    hit = hit_words(passages)
    return (hit > 0) & (hit * HIT_ONE_IN >= F.col(f"{passages}.n_words"))


def hit_words(passages: str = "passages"):
    return F.aggregate(f"{passages}.spans", F.lit(0).cast("long"), lambda n, span: n + span[1] - span[0])


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated documents; the others stay untouched."""
    return mark_passages(docs, benchmark).where(~is_contaminated()).select(*docs.columns)


def cut_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every benchmark passage cut out of the texts and all else left as it is."""
    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_cut(t, s) for t, s in zip(texts, spans)], dtype=object)

    return mark_passages(docs, benchmark, text).withColumn(text, cut(text, "passages.spans")).select(*docs.columns)


def _cut(text: str | None, spans) -> str | None:
    if text is None or not len(spans):
        return text
    at = [m.span() for m in WORD.finditer(text)]
    edges = [0, *(x for a, b in spans for x in (at[a][0], at[b - 1][1])), len(text)]
    return "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words, the words hit by benchmark windows, and which items were met."""
    found = mark_passages(table(spark, sf_dir, "documents").select("doc_id", "text"), table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", "passages.n_words", hit_words().alias("n_hit"), F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "passages.items"), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
