"""Removing long passages that an earlier document already has, with suffix arrays.

Two texts that share a string of 50 bytes also share the smallest hash of its 20-byte strings. That value
deals out the work: a text is cut into pieces whose 50-byte strings have the same smallest hash,
pieces that no other document can share are left out early, and equal pieces are counted as one. The
remaining pieces are gathered in shards. Each shard sorts the suffixes of its pieces by Larsson-Sadakane
refinement, takes common prefixes by Kasai's rule, and so finds which 50-byte strings are equal and the
smallest document that has each. Other occurrences are removed. Pieces of documents in other shards
are matched to a shard's results by a sorted search on the piece.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fieldtab.llm.tables import table

LENGTH = 50
GRAM = 8
#: Length of the strings whose smallest hash deals out the work: long enough to be rare by chance.
KEY_BYTES = 20


def grams(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one number each, zeros after the end."""
    x = np.zeros(len(data) + GRAM - 1, np.uint64)
    x[:len(data)] = data
    for width in (1, 2, 4):
        x = (x[:-width] << np.uint64(8 * width)) | x[width:]
    return x


def mixed(x: np.ndarray) -> np.ndarray:
    """A hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def pieces_of(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of a text's pieces, with the first and the last position where a 50-byte string starts."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    n, x = len(data) - KEY_BYTES + 1, grams(data)
    parts = [x[at:at + n] for at in (*range(0, KEY_BYTES - GRAM, GRAM), KEY_BYTES - GRAM)]
    x = reduce(lambda key, part: mixed(key * np.uint64(0x9E3779B97F4A7C15) + part), parts)
    width, window = 1, LENGTH - KEY_BYTES + 1
    while 2 * width <= window:
        x, width = np.minimum(x[:-width], x[width:]), 2 * width
    if width < window:
        x = np.minimum(x[:width - window], x[window - width:])
    first = np.flatnonzero(np.concatenate([[True], x[1:] != x[:-1]]))
    return x[first].view(np.int64), first, np.append(first[1:], len(x)) - 1


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order. Groups that are already told apart are not sorted again."""
    n = len(data)
    first = grams(data)
    order = n - 1 - np.argsort(first[::-1], kind="stable")
    rank = np.zeros(n + 1, np.int64)
    # Equal grams are in order of length so far. Suffixes shorter than a gram are thereby in place.
    short = order > n - GRAM
    head = np.concatenate([[True], (first[order][1:] != first[order][:-1]) | short[1:] | short[:-1]])
    rank[order] = np.maximum.accumulate(np.where(head, np.arange(n), 0)) + 1
    step = GRAM
    open_ = np.flatnonzero(~(head & np.append(head[1:], True)))
    while len(open_):
        suffixes = order[open_]
        key = rank[suffixes] * (n + 2) + rank[suffixes + step]
        by_key = np.argsort(key, kind="stable")
        order[open_] = suffixes = suffixes[by_key]
        key = key[by_key]
        head = np.concatenate([[True], key[1:] != key[:-1]])
        rank[suffixes] = open_[np.maximum.accumulate(np.where(head, np.arange(len(key)), 0))] + 1
        open_ = open_[~(head & np.append(head[1:], True))]
        step *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For every suffix in order, the length it shares with the suffix before it.

    By Kasai's rule the length falls by one from a text position to the next while both neighbours
    are preceded by the same byte; only the other positions are compared.
    """
    n = len(data)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    position = np.arange(n)
    compared = (before <= 0) | (position == 0)
    compared |= data[position - 1] != data[np.maximum(before, 1) - 1]
    starts = np.flatnonzero(compared)
    shared = np.zeros(len(starts), np.int64)
    word = np.append(grams(data), np.zeros(1, np.uint64))
    active = np.flatnonzero(before[starts] >= 0)
    while len(active):
        a, b = starts[active] + shared[active], before[starts[active]] + shared[active]
        differ = word[np.minimum(a, n)] ^ word[np.minimum(b, n)]
        same = np.full(len(active), GRAM)
        for k in range(GRAM):  # leading equal bytes
            same[(differ >> np.uint64(8 * k)) & np.uint64(255) != 0] = GRAM - 1 - k
        same = np.minimum(same, n - np.maximum(a, b))
        shared[active] += same
        active = active[same == GRAM]
    last = np.maximum.accumulate(np.where(compared, position, 0))
    by_position = np.zeros(n, np.int64)
    by_position[starts] = shared
    return np.maximum(by_position[last] - (position - last), 0)[order]


def earliest_owner(pieces: list[bytes], owners: np.ndarray) -> list[np.ndarray]:
    """For each 50-byte string of each piece, the smallest owner of an equal string in any piece."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.fromiter(map(len, pieces), np.int64)
    ends = np.cumsum(sizes)
    owner = np.repeat(owners, sizes)
    whole = np.repeat(ends, sizes) - np.arange(len(data)) >= LENGTH
    order = suffix_array(data)
    prefixes = common_prefixes(data, order)
    groups = np.flatnonzero(np.concatenate([[True], prefixes[1:] < LENGTH]))
    least = np.minimum.reduceat(np.where(whole, owner, np.iinfo(np.int64).max)[order], groups)
    out = np.empty(len(data), np.int64)
    out[order] = np.repeat(least, np.diff(np.append(groups, len(data))))
    return [out[end - size:end - LENGTH + 1] for end, size in zip(ends, sizes)]


def runs(covered: np.ndarray) -> list[list[int]]:
    """Byte runs [start, end) of the 50-byte strings whose starts are marked."""
    if not covered.any():
        return []
    at = np.flatnonzero(covered)
    cut = np.flatnonzero(np.diff(at) > LENGTH)
    return np.stack([at[np.append(0, cut + 1)], at[np.append(cut, len(at) - 1)] + LENGTH], axis=1).tolist()


def as_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8"), np.uint8)


def batch_keys(doc_ids: np.ndarray, texts: pd.Series) -> pd.DataFrame:
    """The keys of a batch of documents, each with how it is to be compared with other batches.

    If several documents of the batch have a key, it is known to be shared. Only its smallest and its greatest document
    (``part`` 0) then tell other batches; the rest have parts of their own. So even the most frequent
    line sends two rows per batch to the task that compares it.
    """
    found = [np.unique(pieces_of(as_bytes(t))[0]) for t in texts]
    keys = np.concatenate([*found, np.zeros(0, np.int64)]).astype(np.int64)
    ids = np.repeat(doc_ids, [len(f) for f in found])
    order = np.lexsort((ids, keys))
    changes = keys[order][1:] != keys[order][:-1]
    between = ~(np.append(True, changes) | np.append(changes, True))[:len(keys)]
    part = np.zeros(len(keys), np.int64)
    part[order[between]] = 1 + np.flatnonzero(between)
    return pd.DataFrame({"key": keys, "doc_id": ids, "part": part})


def strings_of(pieces: list[bytes], least: list[np.ndarray]) -> tuple[list[bytes], list[int]]:
    """The 50-byte strings of some pieces in order, with the smallest document that has each."""
    owners: dict[bytes, int] = {}
    for piece, own in zip(pieces, least):
        for at, owner in enumerate(own.tolist()):
            string = piece[at:at + LENGTH]
            owners[string] = min(owner, owners.get(string, owner))
    strings = sorted(owners)
    return strings, [owners[s] for s in strings]


def merge_shard(pieces: list[bytes], least: list[np.ndarray], shard: tuple[list[bytes], list[int]]) -> None:
    """Lower ``least`` to the owners that an earlier shard knows, found by binary search."""
    strings, owners = shard
    for piece, own in zip(pieces, least):
        for at in range(len(own)):
            string = piece[at:at + LENGTH]
            place = bisect_left(strings, string)
            if place < len(strings) and strings[place] == string:
                own[at] = min(own[at], owners[place])


def earliest_owners(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per piece that loses something, the byte runs that a smaller document has; pieces come sorted by ``key`` and ``first``.

    Every batch is a shard with a suffix array of its own. Where a key goes on from one shard to the next, the later
    shard searches the earlier ones; these need nothing in return, as their documents are smaller.
    """
    key, shards = None, []
    for batch in batches:
        keys, pieces, owners = batch["key"].to_numpy(), list(batch["piece"]), batch["first"].to_numpy()
        if not len(keys):
            continue
        least = earliest_owner(pieces, owners)
        if keys[0] != key:
            shards = []
        own = int(np.searchsorted(keys, keys[0], "right"))
        for shard in shards:
            merge_shard(pieces[:own], least[:own], shard)
        found = batch[["same", "check", "first"]].assign(runs=[runs(m < own) for m, own in zip(least, owners)])
        yield found[(batch["last"] > owners) | (found["runs"].str.len() > 0)]
        if keys[-1] != keys[0]:
            shards = []
        key, last = keys[-1], int(np.searchsorted(keys, keys[-1]))
        shards.append(strings_of(pieces[last:], least[last:]))


def removed_runs(docs: DataFrame) -> DataFrame:
    """Per document id: ``removed``, a list of text numbers with the byte runs that a smaller id already has.

    ``docs`` has ``doc_id``, ``text`` and ``nth``, which tells the texts of a repeated id apart.

    The pieces are cut twice, once to be compared and once to be matched to the result. Both times Spark
    reads the same shuffled texts, which takes less disk than storing the overlapping pieces.
    """

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch_keys(batch["doc_id"].to_numpy(np.int64), batch["text"])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {"key": [], "row": [], "start": [], "piece": []}
            for row, (text, shared) in enumerate(zip(batch["text"], batch["shared"])):
                data = as_bytes(text)
                key, first, last = pieces_of(data)
                chosen = np.flatnonzero(np.isin(key.astype(np.int32), np.asarray(shared, np.int32)))
                raw = data.tobytes()
                found["key"].append(key[chosen])
                found["row"].append(np.full(len(chosen), row))
                found["start"].append(first[chosen])
                found["piece"].extend(raw[a:b + LENGTH] for a, b in zip(first[chosen].tolist(), last[chosen].tolist()))
                if len(found["piece"]) > 50_000 or row == len(batch) - 1:
                    rows = np.concatenate(found["row"])
                    yield pd.DataFrame({
                        "key": np.concatenate(found["key"]), "doc_id": batch["doc_id"].to_numpy()[rows],
                        "nth": batch["nth"].to_numpy()[rows], "start": np.concatenate(found["start"]),
                        "piece": found["piece"]})
                    found = {name: [] for name in found}

    def cut_once(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in cut(batches):
            yield part.groupby(["key", "piece"], sort=False)["doc_id"].agg(first="min", last="max").reset_index()

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in cut(batches):
            # With the key, 48 bits tell the few different pieces of a key apart.
            same = np.array([xxh3_64_intdigest(piece) >> 16 for piece in part["piece"]], np.int64)
            smallest = part.groupby([part["key"], same], sort=False)["doc_id"].transform("min")
            yield part[["key", "doc_id", "nth", "start"]].assign(
                same=same, size=part["piece"].str.len(), part=np.where(part["doc_id"] > smallest, 1 + np.arange(len(part)), 0))

    same_key = Window.partitionBy("key", "part")
    # Half a key is enough to find a document's pieces again; a piece chosen by mistake shares nothing and stays.
    half_key = F.shiftright(F.shiftleft("key", 32), 32).cast("int")
    shared = (docs.select("doc_id", "text").mapInPandas(keys, "key long, doc_id long, part long")
              .withColumns({"low": F.min("doc_id").over(same_key), "high": F.max("doc_id").over(same_key)})
              .where("part > 0 OR low < high").groupBy("doc_id").agg(F.collect_list(half_key).alias("shared")))
    chosen = lambda keys: docs.join(keys, "doc_id").select("doc_id", "nth", "text", "shared")

    # Most pieces with a key are equal, so their hashes settle them. Only the others are compared as texts.
    settled = (chosen(shared).mapInPandas(hashed, "key long, doc_id long, nth long, start long, same long, size long, part long")
               .withColumns({"low": F.min("same").over(same_key), "high": F.max("same").over(same_key), "first": F.min("doc_id").over(same_key)})
               .withColumn("open", F.expr("part = 0 AND low < high")).where("open OR part > 0 OR doc_id > first")
               .groupBy("doc_id").agg(F.collect_list(F.struct(
                   F.when(F.col("open"), half_key).alias("key"), "nth",
                   F.when(~F.col("open"), F.array(F.array(F.col("start"), F.col("start") + F.col("size")))).alias("runs"))).alias("found"))
               .select("doc_id", F.array_distinct(F.filter("found.key", lambda key: key.isNotNull())).alias("shared"),
                       F.transform(F.filter("found", lambda f: f["runs"].isNotNull()), lambda f: F.struct(f["nth"].alias("nth"), f["runs"].alias("runs"))
                                   ).alias("removed")))
    texts = chosen(settled.where("size(shared) > 0").select("doc_id", "shared"))
    same = [F.xxhash64("piece").alias("same"), F.hash("piece").alias("check")]  # 96 bits tell pieces apart
    distinct = (texts.mapInPandas(cut_once, "key long, piece binary, first long, last long").repartition("key")
                .groupBy("key", "piece").agg(F.min("first").alias("first"), F.max("last").alias("last")))
    matched = distinct.sortWithinPartitions("key", "first").select("*", *same).mapInPandas(
        earliest_owners, "same long, check int, first long, runs array<array<long>>")
    whole = F.array(F.array(F.col("start"), F.col("start") + F.col("size")))
    inner = F.transform("runs", lambda r: F.transform(r, lambda x: x + F.col("start")))
    pieces = texts.mapInPandas(cut, "key long, doc_id long, nth long, start long, piece binary")
    compared = (pieces.select(*same, "doc_id", "nth", "start", F.octet_length("piece").cast("long").alias("size"))
                .join(matched, ["same", "check"])
                .withColumn("runs", F.when(F.col("doc_id") > F.col("first"), whole).otherwise(inner)).where(F.size("runs") > 0)
                .groupBy("doc_id").agg(F.collect_list(F.struct("nth", "runs")).alias("removed")))
    return (settled.select("doc_id", "removed").unionByName(compared)
            .groupBy("doc_id").agg(F.flatten(F.collect_list("removed")).alias("removed")))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``kept`` (remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    A text of 50 bytes or more that a smaller id has in full goes entirely, so only the first of equal texts is
    compared. Null texts count as empty. Rows without an id keep their text and take none from others. Rows that
    repeat an id take nothing from each other.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def remove(texts: pd.Series, removed: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(texts, removed):
            raw, at, out, n = (text or "").encode("utf-8"), 0, [], 0
            for start, end in sorted(map(tuple, spans if spans is not None else [])):
                if start > at or not n:
                    out.append(raw[at:start])
                    n += 1
                at = max(at, end)
            kept = b"".join([*out, raw[at:]])
            rows.append((kept, len(raw), len(raw) - len(kept), n))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    known, unknown = docs.where("doc_id IS NOT NULL"), docs.where("doc_id IS NULL")
    no_runs = F.lit(None).cast("array<array<long>>").alias("runs")
    # Equal texts are told by two hashes and their length.
    same_text = F.struct("text_key", F.xxhash64(F.lit(1), "text"), F.octet_length("text")).alias("same_text")
    first_texts = (known.groupBy(same_text).agg(F.min("doc_id").alias("doc_id"))
                   .groupBy("doc_id").agg(F.sort_array(F.collect_list("same_text.text_key")).alias("first_texts")))
    # Which of its id's texts a row has; 0 if a smaller id has the whole text.
    marked = known.join(first_texts, "doc_id", "left").withColumn(
        "nth", F.coalesce(F.array_position("first_texts", F.col("text_key")), F.lit(0).cast("long")))
    own = F.filter("removed", lambda r: r["nth"] == F.col("nth"))
    size = F.octet_length("text").cast("long")
    runs_of = F.when(F.col("nth") > 0, F.flatten(F.transform(own, lambda r: r["runs"]))).when(
        size >= LENGTH, F.array(F.array(F.lit(0).cast("long"), size)))
    found = marked.join(removed_runs(marked.where("nth > 0").select("doc_id", "text", "nth")), "doc_id", "left").select(
        "doc_id", "text", runs_of.alias("runs"))
    return found.unionByName(unknown.select("doc_id", "text", no_runs)).select(
        "doc_id", remove("text", "runs").alias("r")).select("doc_id", "r.*")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sizes and digest of every document after removing what smaller ids already have."""
    return without_repeats(table(spark, sf_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
