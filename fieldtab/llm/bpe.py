"""Byte-level BPE encoding and decoding with forced boundaries.

A text is first split into the words, numbers, symbol runs and spaces that the tokenizer
keeps apart. Inside such a piece, two neighbouring bytes that stand side by side in no
vocabulary token can never end up in one token, so a token boundary between them is certain.
Pieces are cut there, every fragment is merged on its own, and the fragments' ids are
concatenated: the result is that of merging the whole piece.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtab.llm.tables import table

TOKENIZER_FILE = "byte_bpe_50k.json"
#: White space, and letters and numbers that the tokenizer's Unicode version (16) does not have yet.
SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
NOT_YET_ASSIGNED = (
    "558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF "
    "10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F "
    "12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 "
    "18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF "
    "1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E "
    "2CEA2-2CEAD 323B0-33479 3D000-3FC3F")


def piece_pattern(letter: str, number: str, other: str, space: str, not_space: str) -> str:
    """Contractions, then runs of letters, numbers and symbols with one space before, then space.

    The last space before a word belongs to the word, so a longer run of space ends before it.
    """
    return (rf"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{number}+| ?{other}+"
            rf"|{space}+(?!{not_space})|{space}+")


def piece_splitters():
    """Two splitters with equal results: a quick one for Latin-1 texts, and one for any text."""
    letters, numbers = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", "0-9\xb2\xb3\xb9\xbc-\xbe"
    space = r"\t-\r \x85\xa0"
    latin = re.compile(piece_pattern(f"[{letters}]", f"[{numbers}]", f"[^{space}{letters}{numbers}]",
                                     f"[{space}]", f"[^{space}]"))
    newer = "".join("-".join(rf"\U{int(end, 16):08x}" for end in part.split("-"))
                    for part in NOT_YET_ASSIGNED.split())
    letter, number = rf"[\p{{L}}--[{newer}]]", rf"[\p{{N}}--[{newer}]]"
    other = rf"[^{SPACE}{letter}{number}]"
    full = regex.compile(piece_pattern(letter, number, other, f"[{SPACE}]", f"[^{SPACE}]"), regex.V1)
    return latin.findall, full.findall


#: Pieces whose ids a worker remembers: those it met last, so that frequent words stay.
REMEMBERED = 250_000
#: Stands for the rank of a pair that does not merge.
NO_MERGE = 1 << 60


def _byte_of_symbol() -> dict[str, int]:
    """Vocabulary files write printable bytes as themselves and the others as U+0100 onwards."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class BytePairCodec:
    """Encodes texts to ids and back with one vocabulary file's tokens and merges.

    The strings of added tokens (such as an end-of-text mark) are recognised inside a text
    and become their own id. Encoding then decoding gives any valid text back.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        code = _byte_of_symbol()
        in_bytes = lambda token: bytes(code[c] for c in token)
        ids = {in_bytes(t): i for t, i in spec["model"]["vocab"].items()}
        self.byte_ids = [ids.get(bytes([b])) for b in range(256)]
        self.merges, self.made = {}, []  # the rank of a pair, and the token that the merge of a rank makes
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = map(in_bytes, merge.split(" ") if isinstance(merge, str) else merge)
            self.merges[ids[left], ids[right]] = rank
            self.made.append(ids[left + right])
        self.joined = {pair for token in ids for pair in zip(token, token[1:])}
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes_of = {i: t for t, i in ids.items()}
        self.bytes_of |= {i: t.encode() for t, i in self.added.items()}
        self.digits_of = {i: str(i) for i in self.bytes_of}
        self.split_latin, self.split_any = piece_splitters()
        self.split_added = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")"
        ).split if self.added else lambda text: [text]
        self.piece_ids = lru_cache(REMEMBERED)(self.encode_piece)

    def fragments(self, piece: bytes) -> list[bytes]:
        """``piece`` cut wherever a token boundary is certain."""
        if self.joined.issuperset(zip(piece, piece[1:])):
            return [piece]
        cuts = [k for k, pair in enumerate(zip(piece, piece[1:]), 1) if pair not in self.joined]
        return [piece[a:b] for a, b in zip([0, *cuts], [*cuts, len(piece)])]

    def merge(self, fragment: bytes) -> list[int]:
        """Merge neighbouring tokens, the earliest-learnt pair first and from the left."""
        ids = [self.byte_ids[b] for b in fragment]
        if len(ids) > 200:
            return self._merge_long(ids)
        merge_of = self.merges.get
        found = [merge_of(pair, NO_MERGE) for pair in zip(ids, ids[1:])]
        while found and (best := min(found)) != NO_MERGE:
            at = found.index(best)
            ids[at:at + 2] = [self.made[best]]
            del found[at]
            if at:
                found[at - 1] = merge_of((ids[at - 1], ids[at]), NO_MERGE)
            if at < len(found):
                found[at] = merge_of((ids[at], ids[at + 1]), NO_MERGE)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same merges from a heap, so that time stays near linear in the length."""
        after, before = [*range(1, len(ids) + 1)], [*range(-1, len(ids) - 1)]
        heap = []

        def offer(left: int) -> None:
            right = after[left]
            if right < len(ids) and (found := self.merges.get((ids[left], ids[right]))) is not None:
                heapq.heappush(heap, (found, left, ids[left], ids[right]))

        for k in range(len(ids) - 1):
            offer(k)
        while heap:
            merge, left, a, b = heapq.heappop(heap)
            right = after[left]
            if ids[left] != a or right >= len(ids) or ids[right] != b:
                continue
            ids[left], ids[right] = self.made[merge], None
            after[left] = after[right]
            if after[right] < len(ids):
                before[after[right]] = left
            if before[left] >= 0:
                offer(before[left])
            offer(left)
        return [i for i in ids if i is not None]

    def split_pieces(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self.split_any(text)
        return self.split_latin(text)

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        return tuple(chain.from_iterable(map(self.merge, self.fragments(piece.encode("utf-8")))))

    def encode(self, text: str) -> list[int]:
        out: list[int] = []
        for part in self.split_added(text):
            if part in self.added:
                out.append(self.added[part])
            else:
                out.extend(chain.from_iterable(map(self.piece_ids, self.split_pieces(part))))
        return out

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def codec_of(vocabulary: str) -> BytePairCodec:
    """The codec of a vocabulary, kept with its memory for the later tasks of a worker."""
    return BytePairCodec(vocabulary)


def read_vocabulary(path: str | None = None) -> str:
    """The text of a vocabulary file; by default the 50k one in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, text: str = "text", ids: str = "token_ids",
                 vocabulary_path: str | None = None) -> DataFrame:
    """``docs`` with an array of token ids in column ``ids``; a null text counts as empty.

    An existing column named ``ids`` is replaced; every other column stays as it is.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = codec_of(vocabulary.value)
        for texts in batches:
            yield pd.Series([np.array(codec.encode(t or ""), np.int32) for t in texts], dtype=object)

    return docs.withColumn(ids, encode(F.col(text)))


def token_digests(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Per document: the number of tokens, and digests of its ids and of the text decoded from them.

    The digests prove that an encoded corpus equals another encoder's output, and that nothing
    is lost on the way back, without storing either. Null and empty texts have no tokens;
    repeated rows each keep their row; an empty table gives an empty result.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = codec_of(vocabulary.value)
        sha = lambda data: hashlib.sha256(data.encode("utf-8")).hexdigest()
        for texts in batches:
            rows = []
            for text in texts:
                ids = codec.encode(text or "")
                rows.append((len(ids), sha(",".join(map(codec.digits_of.__getitem__, ids))),
                             sha(codec.decode(ids))))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digest("text").alias("d")).select("doc_id", "d.*")


def document_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document."""
    return token_digests(table(spark, sf_dir, "documents"))
