"""Near duplicates by consistent weighted sampling of TF-IDF shingles."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import ROW, blocks, numbered, saved
from .components import connected_components
from .shingles import mixed, shingles

# Shingles are counted in 2**18 hashed terms. Terms found in fewer than one text in a hundred
# all get full weight, so many near copies of a text do not change how alike they are.
TERM_BITS = 18
RARE_SHARE = 0.01

# Texts are shingled in blocks whose arrays fit a processor's cache.
SHINGLE_BYTES = 1 << 18

# Texts of a bucket are dealt into blocks of this many.
BLOCK_ROWS = 1000


def _gamma(bits: int) -> np.ndarray:
    """Equally likely values of a Gamma(2, 1) variate, one for each number of ``bits`` bits."""
    x = np.linspace(0, 40, 1 << 20)
    return np.interp((np.arange(1 << bits) + 0.5) / (1 << bits), 1 - (1 + x) * np.exp(-x), x).astype(np.float32)


@dataclass(frozen=True)
class Weights:
    """Shingle size and the weights of the frequent terms; every other term weighs 1."""

    size: int
    terms: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    values: np.ndarray = field(default_factory=lambda: np.empty(0, np.float32))

    def table(self) -> np.ndarray:
        """The weight of each hashed term."""
        table = np.ones(1 << TERM_BITS, np.float32)
        table[self.terms] = self.values
        return table


def _term(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64)


def corpus_weights(docs: DataFrame, size: int) -> Weights:
    """Inverse document frequencies over all rows of ``docs``.

    Only terms found in more than ``RARE_SHARE`` of the texts come to the driver, at most
    one row for each of the 2**18 terms.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << TERM_BITS, np.int64)
        for block in blocks(batches, "text", SHINGLE_BYTES):
            hashes, begin = shingles(block["text"], size)
            row = np.repeat(np.arange(len(block)), np.diff(begin))
            seen += np.bincount(np.unique(row << TERM_BITS | _term(hashes)) & ((1 << TERM_BITS) - 1),
                                minlength=1 << TERM_BITS)
        terms = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"term": terms, "n": seen[terms]})

    total = max(1, docs.count())
    least = max(2, total * RARE_SHARE)
    frequent = (docs.select("text").mapInArrow(count, "term long, n long")
                .groupBy("term").agg(F.sum("n").alias("n")).where(F.col("n") > least).toPandas())
    share = np.log1p(total / frequent["n"].to_numpy(np.float64)) / np.log1p(total / least)
    return Weights(size, frequent["term"].to_numpy(np.int64), np.minimum(share, 1).astype(np.float32))


class Sampler:
    """Improved consistent weighted sampling: equal samples are as likely as texts are alike.

    A lane draws r, c ~ Gamma(2, 1) and beta ~ U(0, 1) for each shingle from its hash: 16 bits
    for c, 8 each for r and beta. It picks the shingle with the least ``ln c - r * (level -
    beta + 1)``, where ``level = floor(ln weight / r + beta)``.
    """

    def __init__(self, bands: int, rows: int):
        self.bands, self.rows = bands, rows
        self.seeds = np.random.default_rng(7).integers(1, 2**63, (bands * rows, 1), dtype=np.uint64) | np.uint64(1)
        self.log_c = np.log(_gamma(16))
        self.r = np.repeat(_gamma(8), 256)
        self.beta = np.tile((np.arange(256, dtype=np.float32) + 0.5) / 256, 256)
        self.drop = self.r * (1 - self.beta)  # for weight 1, whose level is 0

    def samples(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One sampled (shingle, level) for each lane, as a hash."""
        lanes = np.arange(len(self.seeds))
        best = np.full(len(lanes), np.inf, np.float32)
        chosen = np.zeros(len(lanes), np.uint64)
        for first in range(0, len(hashes), 512):
            part, weight = hashes[first:first + 512], weights[first:first + 512]
            bits = (part * self.seeds).view(np.uint16).reshape(len(lanes), len(part), 4)
            draw = bits[..., 2]
            score = self.log_c.take(bits[..., 3]) - self.drop.take(draw)
            other = np.flatnonzero(weight != 1)
            level = np.zeros(score.shape, np.int64) if len(other) else None
            if len(other):
                r, beta = self.r.take(draw[:, other]), self.beta.take(draw[:, other])
                steps = np.floor(np.log(weight[other]) / r + beta)
                score[:, other] = self.log_c.take(bits[:, other, 3]) - r * (steps - beta + 1)
                level[:, other] = steps
            at = score.argmin(axis=1)
            least = score[lanes, at]
            better = least < best
            best[better] = least[better]
            picked = part[at] if level is None else part[at] ^ mixed(level[lanes, at].view(np.uint64))
            chosen[better] = picked[better]
        return chosen

    def keys(self, samples: np.ndarray) -> np.ndarray:
        """One key for each band of samples."""
        lanes = samples.reshape(self.bands, self.rows)
        key = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows):
            key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + lanes[:, row])
        return key.view(np.int64)


def _features(block: pa.RecordBatch, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct shingles of each text, sorted, and how often each occurs."""
    hashes, begin = shingles(block["text"], size)
    for first, last in zip(begin[:-1], begin[1:]):
        yield np.unique(hashes[first:last], return_counts=True)


def _signatures(docs: DataFrame, weights: Weights, bands: int, rows: int) -> DataFrame:
    """``id``, a digest of the shingles, band keys and samples (16 bits each) of every text.

    Keys and samples by weight come first. Those of the plain set of shingles follow if any
    shingle has a weight other than 1; else they are the same.
    """
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler, table = Sampler(bands, rows), weights.table()
        for block in blocks(batches, "text", SHINGLE_BYTES):
            digests, keys, samples = [], [], []
            for hashes, counts in _features(block, weights.size):
                digests.append(hashlib.blake2b(hashes.tobytes() + counts.tobytes(), digest_size=16).digest())
                weight = counts * table[_term(hashes)]
                drawn = [sampler.samples(hashes, weight)]
                if (weight != 1).any():
                    drawn.append(sampler.samples(hashes, np.ones_like(weight)))
                keys.append(np.concatenate([sampler.keys(lanes) for lanes in drawn]) if len(hashes) else [])
                samples.append(np.concatenate(drawn).astype(np.uint16).tobytes())
            yield pa.RecordBatch.from_pydict({
                "id": block["id"], "digest": pa.array(digests, pa.binary()),
                "keys": pa.array(keys, pa.list_(pa.int64())), "samples": samples})

    return docs.mapInArrow(sign, "id long, digest binary, keys array<long>, samples binary")


def _both(values: Iterable[np.ndarray], size: int) -> np.ndarray:
    """Keys or samples as rows of ``2 * size``: by weight, then plain."""
    return np.stack([v if len(v) == 2 * size else np.tile(v, 2) for v in values])


def _packed(hashes: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    """The upper halves of a text's distinct hashes, and their counts unless all are 1."""
    halves = (hashes >> np.uint64(32)).astype(np.uint32)
    first = np.flatnonzero(np.append(True, halves[1:] != halves[:-1])[:len(halves)])
    counts = np.add.reduceat(counts, first) if len(first) else counts
    return halves[first].tobytes(), b"" if (counts == 1).all() else counts.astype(np.int32).tobytes()


def _unpacked(hashes: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    halves = np.frombuffer(hashes, np.uint32)
    return halves, np.frombuffer(counts, np.int32) if len(counts) else np.ones(len(halves), np.int32)


def _similarity(a: np.ndarray, a_counts: np.ndarray, b: np.ndarray, b_counts: np.ndarray, table: np.ndarray) -> float:
    """Jaccard similarity of two texts' shingles, weighted or plain, whichever is larger.

    In a large group the shared shingles are frequent and weigh little, while each copy's own
    edits keep their full weight. The plain similarity does not depend on the group's size.
    """
    shift = np.uint32(32 - TERM_BITS)
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shared = np.minimum(a_counts[in_a], b_counts[in_b]) @ table[a[in_a] >> shift]
    weighted = shared / (a_counts @ table[a >> shift] + b_counts @ table[b >> shift] - shared)
    return max(weighted, len(in_a) / (len(a) + len(b) - len(in_a)))


def _alike(pairs: DataFrame, texts: DataFrame, weights: Weights, similarity: float) -> DataFrame:
    """The rows of ``pairs`` (``a, b``) whose texts are that similar."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = weights.table()
        for batch in batches:
            same = []
            for columns in zip(*(batch[name] for name in ("a_hashes", "a_counts", "b_hashes", "b_counts"))):
                a, a_counts, b, b_counts = (c.as_buffer() for c in columns)
                same.append(_similarity(*_unpacked(a, a_counts), *_unpacked(b, b_counts), table) >= similarity)
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(same, pa.bool_()))

    one, other = (texts.select(F.col("id").alias(side), F.col("hashes").alias(f"{side}_hashes"),
                               F.col("counts").alias(f"{side}_counts")) for side in "ab")
    return pairs.join(one, "a").join(other, "b").mapInArrow(compare, "a long, b long")


def _links_in_blocks(members: DataFrame, texts: DataFrame, weights: Weights, similarity: float,
                     bands: int, rows_per_band: int) -> DataFrame:
    """Links between different parts of the same bucket (``key, id, part``), enough to join them.

    Buckets are dealt into blocks, and every two blocks of a bucket meet in one group of at
    most about ``2 * BLOCK_ROWS`` rows. Texts are compared in the first bucket they share, if
    their samples, by weight or plain, agree so often that a link is possible (four standard
    deviations below ``similarity``) and nothing found in the group joins them yet.
    """
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        table, found = weights.table(), []
        size = bands * rows_per_band
        lanes = _both((np.frombuffer(s, np.uint16) for s in rows["samples"]), size).reshape(-1, 2, size)
        least = similarity - 4 * np.sqrt(similarity * (1 - similarity) / size)
        keys, bucket = _both(rows["keys"], bands), rows["key"].iloc[0]
        part = pd.factorize(rows["part"])[0]
        ids = rows["id"].to_numpy()
        features = [_unpacked(h, c) for h, c in zip(rows["hashes"], rows["counts"])]
        own = rows["own"].to_numpy()
        alone = own.min() == own.max()  # pairs within a block meet where that is the only block
        for n in range(1, len(rows)):
            apart = np.flatnonzero((part[:n] != part[n]) & (alone | (own[:n] != own[n])))
            first = (keys[apart] == keys[n]).argmax(axis=1)
            apart = apart[keys[n, first] == bucket]
            for other in apart[(lanes[apart] == lanes[n]).mean(axis=2).max(axis=1) >= least]:
                if part[other] != part[n] and _similarity(*features[n], *features[other], table) >= similarity:
                    found.append((ids[n], ids[other]))
                    part[part == part[other]] = part[n]
        return pd.DataFrame(found, columns=["a", "b"]).astype("int64")

    sizes = members.groupBy("key").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    dealt = (members.join(sizes, "key").withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return (dealt.join(texts, "id")
            .groupBy("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
            .applyInPandas(link, "a long, b long"))


def near_duplicates(docs: DataFrame, size: int = 5, similarity: float = 0.8,
                    bands: int = 16, rows: int = 4) -> DataFrame:
    """One row per document of ``docs`` (``doc_id, text``) with its class of near duplicates.

    Two texts are linked if the Jaccard similarity of their shingles of ``size`` words is at
    least ``similarity``, either plain or weighted; a shingle weighs its count times its
    inverse document frequency. Classes are the connected components. A pair just at 0.8 is missed with a
    chance of about 1 in 5,000 at 16 bands of 4 samples.

    Texts with equal shingles are one node from the start. Texts that share a band are first
    compared with the leader of their bucket, which joins large groups without looking at their
    pairs. A bucket is done if its other texts are then all in one component. What is left,
    mostly texts that share little more than a frequent passage, is compared in blocks by the
    samples and, where those allow a link, by the shingles.

    Returns ``doc_id, class_id`` (smallest ``doc_id`` of the class) and ``class_size``. Texts
    without words (null, empty) are equal to one another. Rows without an id form no class
    of their own: they carry the class of their equals, if any. Only the two columns are read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    weights = corpus_weights(docs, size)
    signed = saved(_signatures(docs, weights, bands, rows))
    nodes = saved(signed.groupBy("digest").agg(
        F.min(F.when(F.col("id").isNotNull(), F.struct("id", "keys", "samples"))).alias("n"))
        .select("digest", F.col("n.id").alias("node"), "n.keys", "n.samples"))
    in_bands = nodes.where("node is not null").select(F.explode(F.array_distinct("keys")).alias("key"), F.col("node").alias("id"))
    shared = in_bands.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("leader")).where("n > 1")
    members = saved(in_bands.join(shared, "key").select("key", "id", "leader"))
    texts = saved(docs.join(members.select("id").distinct(), "id", "left_semi")
                  .dropDuplicates(["id"]).mapInArrow(_shingled(size), "id long, hashes binary, counts binary")
                  .join(nodes.select(F.col("node").alias("id"), "keys", "samples"), "id"))

    followers = members.where("id <> leader")
    parts = _led(followers, texts, weights, similarity)
    left = saved(_open_buckets(followers.select("key", "id"), parts))
    links = _links_in_blocks(left, texts, weights, similarity, bands, rows)
    parts = saved(connected_components(links.union(parts)))

    classes = (nodes.join(parts, "node", "left")
               .select("digest", F.coalesce("component", "node").alias("class_id")))
    labelled = saved(signed.select("id", "digest").join(classes, "digest"))
    sizes = labelled.groupBy(F.col("class_id").alias("of")).agg(F.count("*").alias("class_size"))
    return (labelled.join(sizes, F.col("class_id").eqNullSafe(F.col("of")))
            .select(F.col("id").alias("doc_id"), "class_id", "class_size"))


def _led(followers: DataFrame, texts: DataFrame, weights: Weights, similarity: float) -> DataFrame:
    """Components after comparing ``followers`` (``key, id, leader``) with the leaders of their buckets.

    Each text first meets the leader it shares most buckets with. Most others of its leaders are
    then in the same component; only those that are not are compared as well.
    """
    shared = saved(followers.groupBy("id", "leader").agg(F.count("*").alias("n")))
    closest = shared.groupBy("id").agg(F.min(F.struct(F.negative("n"), "leader"))["leader"].alias("leader"))
    links = saved(_alike(closest.toDF("a", "b"), texts, weights, similarity))
    parts = saved(connected_components(links))
    own, other = (parts.select(F.col("node").alias(name), F.col("component").alias(f"{name}_part")) for name in ("id", "leader"))
    apart = (shared.join(closest, ["id", "leader"], "left_anti").join(own, "id", "left").join(other, "leader", "left")
             .where(F.coalesce("id_part", "id") != F.coalesce("leader_part", "leader")))
    more = _alike(apart.select(F.col("id").alias("a"), F.col("leader").alias("b")), texts, weights, similarity)
    return saved(connected_components(links.union(more)))


def _open_buckets(members: DataFrame, parts: DataFrame) -> DataFrame:
    """Rows of ``members`` (``key, id``) in buckets that hold several components, with each row's ``part``."""
    state = (members.join(parts.withColumnRenamed("node", "id"), "id", "left")
             .select("key", "id", F.coalesce("component", "id").alias("part")))
    still_open = state.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    return state.join(still_open.select("key"), "key")


def _shingled(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", SHINGLE_BYTES):
            pairs = [_packed(h, c) for h, c in _features(block, size)]
            yield pa.RecordBatch.from_pydict({
                "id": block["id"], "hashes": pa.array([h for h, _ in pairs], pa.binary()),
                "counts": pa.array([c for _, c in pairs], pa.binary())})

    return run


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each class of near duplicates: one with the smallest ``doc_id``.

    Ids may be null (which counts as largest) or repeated. Columns are unchanged, except that
    ``ROW`` is left out.
    """
    rows = numbered(docs)
    classes = near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text"))
    kept = (classes.select(F.col("doc_id").alias(ROW), "class_id").join(rows.select(ROW, "doc_id"), ROW)
            .groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW].alias(ROW)))
    return rows.join(kept.select(ROW), ROW, "left_semi").drop(ROW)
