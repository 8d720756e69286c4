"""Exact Jaccard join of documents on word shingles, with adaptive multi-match prefixes.

Two documents link when their shingle sets overlap by a share `threshold` of
their union.  Each link has to show early in any common order of the
shingles: if x has |x| shingles, then x and y share at least `need` of their
first |x| - ceil(threshold |x|) + need and |y| - ceil(threshold |y|) + need
shingles.  The join uses this twice.

1. In hash order, over the whole corpus: a document of which fewer than `need`
   early shingles occur in any other document has no link and leaves.  Shingles
   travel packed in arrays, a few rows for each batch of documents.
2. In order of rising frequency, among what is left: each document lengthens
   its prefix while that lowers the estimated cost of its candidates, and asks
   for correspondingly more shared prefix shingles before a pair is verified.

Documents that share a rare prefix shingle are compared in blocks of bounded
size, and each block passes on just enough links to connect what it found, so
no pair of a large group is ever a row.  Equal sets are compared once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitscope.operators.lineage import connected_labels
from commitscope.session import checkpoint_root

WORDS = 5
THRESHOLD = 80  # percent
EARLY = 25      # percent of a document's least overlap that must show among its early shingles
BUCKET_BYTES = 1 << 22
LEAST_BUCKETS = 1024
CHUNK = 10_000
BLOCK = 1000
# Documents of the largest family that is compared as a whole, in pairs of blocks.
FAMILY = 4000
NEEDS = (1, 2, 4, 8, 16)
BROADCAST_ROWS = 1_000_000
KNOWN_WORDS = 500_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str | None, words: dict[bytes, int], size: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles of `size` words.

    Words are cut at ASCII white space, with A-Z in lower case.  A shorter
    text is one shingle; a text without words has none.
    """
    split = (text or "").encode("utf-8", "replace").lower().split()
    h = np.fromiter(map(words.__getitem__, split), np.uint64, len(split))
    size = min(size, len(h))
    if not size:
        return h
    n = len(h) - size + 1
    made = np.full(n, size, np.uint64)
    for k in range(size):
        made = (made ^ (made >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + h[k:k + n]
    return np.unique(made)


def _least(size, percent: int):
    """The smallest whole number that is at least `percent` of `size`."""
    return -(-size * percent // 100)


def _table(schema: dict, rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows)) or [[]] * len(schema)
    return pa.table([pa.array(c, t) for c, t in zip(columns, schema.values())], names=list(schema))


PACKED = {"bucket": pa.int64(), "chunk": pa.int64(), "shingles": pa.binary(), "owners": pa.binary(),
          "keys": pa.binary(), "sizes": pa.binary()}
COUNTED = {"chunk": pa.int64(), "shingles": pa.binary(), "owners": pa.binary(), "counts": pa.binary(),
           "keys": pa.binary(), "sizes": pa.binary()}


def _ddl(schema: dict) -> str:
    return ", ".join(f"{name} {'bigint' if kind == pa.int64() else 'binary'}" for name, kind in schema.items())


def _pack(keys: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray], buckets: int) -> pa.Table:
    """The sets of a chunk of documents as one row per bucket of shingles, and one row with keys and sizes.

    An owner is a document's place in its chunk; the first key names the chunk.
    """
    if not len(keys):
        return _table(PACKED, [])
    made, chunk = np.concatenate(sets), int(keys[0])
    owner = np.repeat(np.arange(len(keys), dtype=np.uint16), [len(s) for s in sets])
    bucket = (made % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    made, owner, bucket = made[order], owner[order], bucket[order]
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    rows = [(int(b[0]), chunk, s.tobytes(), o.tobytes(), None, None) for b, s, o in zip(
        np.split(bucket, cuts), np.split(made, cuts), np.split(owner, cuts)) if len(b)]
    return _table(PACKED, [*rows, (chunk % buckets, chunk, None, None, keys.tobytes(), sizes.tobytes())])


def _shared_shingles(packed: DataFrame, listed: bool) -> DataFrame:
    """The packed shingles that several documents have: their owners and, if `listed`, themselves and how many have them."""
    def count(bucket: pa.Table) -> pa.Table:
        rows = bucket.to_pylist()
        held = [r for r in rows if r["shingles"] is not None]
        out = [(r["chunk"], None, None, None, r["keys"], r["sizes"]) for r in rows if r["keys"] is not None]
        if held:
            parts = [np.frombuffer(r["shingles"], np.uint64) for r in held]
            _, inverse, counts = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
            for row, part, n in zip(held, parts, np.split(counts[inverse], np.cumsum([len(p) for p in parts])[:-1])):
                if (often := n > 1).any():
                    out.append((row["chunk"], part[often].tobytes() if listed else None,
                                np.frombuffer(row["owners"], np.uint16)[often].tobytes(),
                                n[often].astype(np.uint32).tobytes() if listed else None, None, None))
        return _table(COUNTED, out)

    return packed.groupBy("bucket").applyInArrow(count, _ddl(COUNTED))


def _gathered(chunk: pa.Table, column: str, kind) -> np.ndarray:
    parts = [np.frombuffer(x, kind) for x in chunk.column(column).to_pylist() if x is not None]
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def sizes_and_candidates(docs: DataFrame, key: str, text: str, threshold: int = THRESHOLD, size: int = WORDS) -> DataFrame:
    """Per document its `n_shingles`, and whether it `may_link` by its early shingles in hash order."""
    total = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    buckets = max(LEAST_BUCKETS, total // BUCKET_BYTES)

    def pack(batches):
        words = _WordHashes()
        for whole in batches:
            for at in range(0, whole.num_rows, CHUNK):
                batch = whole.slice(at, CHUNK)
                early, sizes = [], []
                for t in batch.column(1):
                    own = shingles(t.as_py(), words, size)
                    least = _least(len(own), threshold)
                    early.append(own[:len(own) - least + _least(least, EARLY)])
                    sizes.append(len(own))
                yield from _pack(np.array(batch.column(0)), np.array(sizes, np.int64), early, buckets).to_batches()

    def decide(chunk: pa.Table) -> pa.Table:
        keys, sizes = _gathered(chunk, "keys", np.int64), _gathered(chunk, "sizes", np.int64)
        found = np.bincount(_gathered(chunk, "owners", np.uint16), minlength=len(keys))
        # a partner may be smaller, and then fewer of its early shingles are sure to be shared
        need = _least(_least(_least(sizes, threshold), threshold), EARLY)
        return pa.table([keys, sizes, (sizes > 0) & (found >= need)], names=["key", "n_shingles", "may_link"])

    plain = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text")).where("key is not null")
    return _shared_shingles(plain.mapInArrow(pack, _ddl(PACKED)), listed=False) \
        .groupBy("chunk").applyInArrow(decide, "key bigint, n_shingles bigint, may_link boolean")


def _prefixes(sets: DataFrame, threshold: int) -> DataFrame:
    """Per set its `need` and `prefix`, the early shingles in order of frequency that other sets have too.

    A document pays for the postings of its prefix and for verifying its
    candidates, of which there are at most the postings divided by `need`.
    Sets that share too few shingles for any link are left out.
    """
    total = sets.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    buckets = max(LEAST_BUCKETS, 8 * total // BUCKET_BYTES)

    def pack(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, CHUNK // 5):
                batch = whole.slice(at, CHUNK // 5)
                yield from _pack(np.array(batch.column(0)), np.array(batch.column(1)),
                                 [np.array(x.values).view(np.uint64) for x in batch.column(2)], buckets).to_batches()

    def choose(chunk: pa.Table) -> pa.Table:
        keys, sizes = _gathered(chunk, "keys", np.int64), _gathered(chunk, "sizes", np.int64)
        owner, made = _gathered(chunk, "owners", np.uint16), _gathered(chunk, "shingles", np.uint64)
        often = _gathered(chunk, "counts", np.uint32).astype(np.int64)
        order = np.lexsort((made, often, owner))
        cuts = np.searchsorted(owner[order], np.arange(len(keys) + 1))
        rows = []
        for i, (key, n) in enumerate(zip(keys.tolist(), sizes.tolist())):
            own = order[cuts[i]:cuts[i + 1]]
            least = _least(n, threshold)
            if len(own) < least:
                continue
            # rarest come the shingles that no other set has, which need no postings
            start = len(own) - least
            reach = np.append(0, np.cumsum(often[own] - 1))
            _, need = min((int(reach[start + need]) * (1 + n / need / 8), need) for need in NEEDS if need <= least)
            rows.append((key, n, need, made[own[:start + need]].view(np.int64)))
        return _table({"key": pa.int64(), "n": pa.int64(), "need": pa.int64(), "prefix": pa.list_(pa.int64())}, rows)

    return _shared_shingles(sets.select("key", "n", "shingles").mapInArrow(pack, _ddl(PACKED)), listed=True) \
        .groupBy("chunk").applyInArrow(choose, "key bigint, n bigint, need bigint, prefix array<bigint>")


def _having(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows whose `key` is in `keys`; broadcasts the keys only if they are few."""
    return rows.join(F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys, "key", "left_semi")


def _overlaps(left: list[np.ndarray], right: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """Sizes of the intersections of all sets in `left` with all in `right`, some shingles at a time."""
    known = np.intersect1d(np.concatenate(left), np.concatenate(right))
    out = np.zeros((len(left), len(right)), np.float32)
    sides = []
    for sets in (left, right):
        every = np.concatenate(sets)
        at = np.searchsorted(known, every)
        at[at == len(known)] = 0
        hit = known[at] == every if len(known) else np.zeros(len(every), bool)
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[hit]
        order = np.argsort(at[hit], kind="stable")
        sides.append((len(sets), at[hit][order], owner[order]))
    for low in range(0, len(known), width):
        ones = []
        for n, at, owner in sides:
            a, b = np.searchsorted(at, (low, low + width))
            one = np.zeros((n, min(width, len(known) - low)), np.float32)
            one[owner[a:b], at[a:b] - low] = 1
            ones.append(one)
        out += ones[0] @ ones[1].T
    return out


def _connected(links: np.ndarray) -> np.ndarray:
    """Per row of a symmetric boolean matrix the first row that it is connected with."""
    label = np.arange(len(links))
    while True:
        lower = np.minimum(label, np.where(links, label, len(label)).min(axis=1))
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def linked_pairs(sets: DataFrame, threshold: int = THRESHOLD, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect all sets (key, n, shingles) whose overlap reaches the threshold."""
    prefixes = _prefixes(sets, threshold).checkpoint()
    postings = prefixes.select("key", F.explode("prefix").alias("s"))
    # neighbouring shingles mostly occur in the same documents: one of such equal lists is enough
    lists = postings.groupBy("s").agg(F.count(F.lit(1)).alias("m"), F.sum(F.xxhash64("key").cast("decimal(20,0)")).alias("who"),
                                      F.bit_xor(F.xxhash64("key")).alias("mix")).where("m > 1") \
        .groupBy("m", "who", "mix").agg(F.min("s").alias("s"))
    listed = postings.join(lists.select("s", "m"), "s").checkpoint()
    # Documents that lists connect, directly or not, form a family.  A small one is compared
    # as a whole, which moves each set once; in a large one each list is compared.
    hubs = listed.groupBy("s").agg(F.min("key").alias("a"))
    families = connected_labels(listed.join(hubs, "s").select("a", F.col("key").alias("b"))).checkpoint()
    sizes = families.groupBy("label").agg(F.count(F.lit(1)).alias("of"))
    small = families.join(sizes, "label").withColumn("whole", F.col("of") <= FAMILY)
    groups = small.where("whole").select(F.col("v").alias("key"), "whole", F.col("label").alias("s"), F.col("of").alias("m")) \
        .unionByName(listed.join(small.where("not whole").select(F.col("v").alias("key"), "whole"), "key"))
    parts = F.ceil(F.col("m") / block).cast("int")
    dealt = groups.withColumn("own", F.pmod(F.xxhash64("key"), parts).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1))) \
        .select("key", "whole", "s", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")) \
        .checkpoint()
    compared = _having(sets.select("key", "shingles"), dealt.select("key").distinct())

    def link(group: pa.Table) -> pa.Table:
        group = group.sort_by("key")
        own = group.column("own").to_numpy()
        i, j = group.column("i")[0].as_py(), group.column("j")[0].as_py()
        keys, need, n = (group.column(c).to_numpy() for c in ("key", "need", "n"))
        prefix = [np.array(x, np.int64) for x in group.column("prefix").to_pylist()]
        rows, cols = (np.flatnonzero(own == i), np.flatnonzero(own == j))
        out = []
        if len(rows) and len(cols):
            ask = _overlaps([prefix[r] for r in rows], [prefix[c] for c in cols]) \
                >= np.minimum(need[rows][:, None], need[cols][None, :])
            ask &= rows[:, None] != cols[None, :]
            rows, cols, ask = rows[ask.any(axis=1)], cols[ask.any(axis=0)], ask[ask.any(axis=1)][:, ask.any(axis=0)]
            if ask.any():
                sets = {int(k): np.array(group.column("shingles")[int(k)].values) for k in np.union1d(rows, cols)}
                both = _overlaps([sets[r] for r in rows.tolist()], [sets[c] for c in cols.tolist()]).astype(np.int64)
                ask &= 100 * both >= threshold * (n[rows][:, None] + n[cols][None, :] - both)
                links = np.zeros((len(keys),) * 2, bool)
                links[np.ix_(rows, cols)] = ask
                first = _connected(links | links.T)
                out = [(int(keys[f]), int(keys[k])) for k, f in enumerate(first) if f != k]
        return _table({"a": pa.int64(), "b": pa.int64()}, out)

    return dealt.join(prefixes.join(compared, "key"), "key").select("whole", "s", "i", "j", "own", "key", "need", "n", "prefix", "shingles") \
        .groupBy("whole", "s", "i", "j").applyInArrow(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: int = THRESHOLD,
                    size: int = WORDS) -> DataFrame:
    """Per document its `n_shingles` and `component_id`, the smallest key that links lead to.

    Keys are distinct integers; rows with a null key are left out.  Null and
    empty texts have no shingles and no links.
    """
    checkpoint_root(docs.sparkSession)
    found = sizes_and_candidates(docs, key, text, threshold, size).checkpoint()
    left = _having(docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text")),
                   found.where("may_link").select("key"))

    def hashed(batches):
        words = _WordHashes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = [shingles(t, words, size) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_hexdigest(s.tobytes()) for s in sets], pa.string()),
                    pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["key", "n", "digest", "shingles"])

    sets = left.mapInArrow(hashed, "key bigint, n bigint, digest string, shingles array<bigint>").checkpoint()
    equal = sets.groupBy("digest").agg(F.min("key").alias("first"))
    members = sets.select("key", "digest").join(equal, "digest").select("key", "first")
    links = linked_pairs(_having(sets.drop("digest"), equal.select(F.col("first").alias("key"))), threshold)
    labels = connected_labels(links).select(F.col("v").alias("first"), "label")
    classes = members.join(labels, "first", "left").select("key", F.coalesce("label", "first").alias("class"))
    return found.join(classes, "key", "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("class", "key").alias("component_id"))
