"""Near-duplicate documents: MinHash candidates verified sequentially.

Every document gets a MinHash signature of its word shingles. Documents that agree on a whole
band of the signature are candidates. A candidate pair is compared one batch of signature
positions at a time and given up as soon as the posterior chance that its similarity reaches the
threshold falls below ``MISS`` (Satuluri and Parthasarathy's BayesLSH); pairs that stay are
decided exactly on their full shingle sets.

Exact copies are compared once, through one representative. Within a band's bucket no list of all
pairs is made. First each member is compared with the next one in a fixed order, which joins nearly
all members of a large group of copies. Only members that are still outside their bucket's
largest component are then held against the whole bucket, in blocks, each of which gives only the
links that connect its components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainledger.llm import blocks
from rainledger.llm.components import connected_components
from rainledger.llm.tables import bitmap, written

# 48 bands of 8: a pair at similarity 0.8 misses every band with a chance of 0.00015, one at 0.85
# with 0.0000002, and unrelated texts that share a passage rarely meet.
BANDS, ROWS = 48, 8
# Chance at which a pair that reaches the threshold may be given up before the exact comparison.
MISS = 1e-6
BATCH = 32
# Members of a bucket that are ordered, or held against others, in one piece, about.
STRETCH = 1000
# The set of candidates as a bitmap: 4 MB however many there are. A fuller one lets others pass too.
BITMAP_BITS = 25

_MULTIPLIERS = np.random.default_rng(77).integers(1, 2**31, BANDS * ROWS, dtype=np.uint32) * 2 + 1

_SKETCH = ("doc_id long, n_shingles long, digest binary, signature binary, bands array<long>")


def shingles_of(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the word shingles of every text, repeats included, and their bounds.

    A text with fewer words gives its whole sequence as one shingle; without words it has none.
    """
    text = blocks.words_of(column, lower=True)
    codes = blocks.fingerprints(text.data, text.starts, text.ends)
    counts = np.diff(text.firsts)
    many = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(many)])
    shingles = np.zeros(bounds[-1], dtype=np.uint64)
    long = counts >= words
    at = blocks.ranges(bounds[:-1][long], many[long])
    shingles[at] = blocks.sequence_codes(codes, words)[
        blocks.ranges(text.firsts[:-1][long], many[long])]
    for i in np.flatnonzero((counts > 0) & ~long):
        own = codes[text.firsts[i]:text.firsts[i + 1]]
        shingles[bounds[i]] = blocks.sequence_codes(own, len(own))[0]
    return shingles, bounds


def _minima(shingles: np.ndarray) -> np.ndarray:
    low = np.full(BANDS * ROWS, np.iinfo(np.uint32).max, dtype=np.uint32)
    narrow = shingles.astype(np.uint32)[:, None]
    for start in range(0, len(narrow), 256):
        np.minimum(low, (narrow[start:start + 256] * _MULTIPLIERS).min(axis=0), out=low)
    return low


def _sketches(words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks.blocks(batches):
            shingles, bounds = shingles_of(block.column("text"), words)
            sizes = np.zeros(len(block), dtype=np.int64)
            minima = np.zeros((len(block), BANDS * ROWS), dtype=np.uint32)
            digests = []
            for i in range(len(block)):
                own = np.unique(shingles[bounds[i]:bounds[i + 1]])
                sizes[i] = len(own)
                digests.append(np.array([own.sum(), blocks.mix(own).sum()], dtype=np.uint64).tobytes())
                if len(own):
                    minima[i] = _minima(own)
            signatures = blocks.mix(minima.astype(np.uint64)).astype(np.uint8)
            keys = blocks.mix(blocks.mix(signatures.view(np.uint64)) + np.arange(BANDS, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays([
                block.column("doc_id").cast(pa.int64()), pa.array(sizes), pa.array(digests, pa.binary()),
                pa.array([s.tobytes() for s in signatures], pa.binary()),
                blocks.lists(keys.view(np.int64).ravel(), np.arange(len(block) + 1) * BANDS),
            ], names=["doc_id", "n_shingles", "digest", "signature", "bands"])
    return run


def _shingle_sets(words: int, chosen):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(chosen.value, dtype="<u4")
        for block in blocks.blocks(batches):
            slots = block.column("slot").to_numpy()
            block = block.filter(pa.array((bits[slots >> 5] >> (slots & 31).astype(np.uint32)) & 1 > 0))
            shingles, bounds = shingles_of(block.column("text"), words)
            sets = [np.unique(shingles[a:b]).view(np.int64) for a, b in zip(bounds, bounds[1:])]
            if sets:
                ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id").cast(pa.int64()), blocks.lists(np.concatenate(sets), ends)],
                    names=["doc_id", "shingles"])
    return run


def fewest_matches(similarity: float, miss: float = MISS) -> np.ndarray:
    """Fewest equal positions, after each batch, that leave a pair a chance to reach ``similarity``.

    The prior of the similarity is uniform; two unequal minima agree in the one byte kept of each
    with a chance of 1/256.
    """
    grid = (np.arange(2000) + 0.5) / 2000
    match = grid + (1 - grid) / 256
    fewest = []
    for seen in range(BATCH, BANDS * ROWS + 1, BATCH):
        equal = np.arange(seen + 1)[:, None]
        logs = equal * np.log(match) + (seen - equal) * np.log1p(-match)
        posterior = np.exp(logs - logs.max(axis=1, keepdims=True))
        reach = posterior[:, grid >= similarity].sum(axis=1) / posterior.sum(axis=1)
        fewest.append(int(np.argmax(reach >= miss)))
    return np.array(fewest)


def _matrix(column: pa.Array) -> np.ndarray:
    """Signatures, one to a row."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(len(column), BANDS * ROWS)


def _survivors(left: np.ndarray, right: np.ndarray, fewest: np.ndarray) -> np.ndarray:
    """Rows whose two signatures stay plausible to the last batch."""
    alive, equal = np.arange(len(left)), np.zeros(len(left), dtype=np.int64)
    for k, least in enumerate(fewest):
        part = slice(k * BATCH, (k + 1) * BATCH)
        equal[alive] += (left[alive, part] == right[alive, part]).sum(axis=1)
        alive = alive[equal[alive] >= least]
    return alive


def _plausible(similarity: float):
    fewest = fewest_matches(similarity)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alive = _survivors(_matrix(batch.column("signature_a")), _matrix(batch.column("signature_b")), fewest)
            yield batch.select(["a", "b"]).take(pa.array(alive))
    return run


def _met(block: pa.Table, fewest: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Of one block of a bucket: each row that asks, and the plausible rows of other components.

    A pair that meets in several bands meets in the first of them alone.
    """
    roots, asks = block.column("root").to_numpy(), block.column("asks").to_numpy()
    signatures = _matrix(block.column("signature").combine_chunks())
    bands, band = signatures.view(np.uint64), block.column("band")[0].as_py()
    members = np.flatnonzero(~asks)
    for one in np.flatnonzero(asks):
        others = members[roots[members] != roots[one]]
        earlier = (bands[others, :band] == bands[one, :band]).any(axis=1)
        others = others[~earlier]
        own = np.broadcast_to(signatures[one], (len(others), BANDS * ROWS))
        yield one, others[_survivors(signatures[others], own, fewest)]


def _plausible_rows(similarity: float):
    """Rows of a block that are in any plausible pair."""
    fewest = fewest_matches(similarity)

    def run(block: pa.Table) -> pa.Table:
        found = np.zeros(len(block), dtype=bool)
        for one, others in _met(block, fewest):
            found[others] = True
            found[one] |= len(others) > 0
        return block.filter(pa.array(found))
    return run


def _crossings(similarity: float):
    """Verified links that connect the components of a block: never more than it has rows.

    Once two components are connected, their other pairs are not compared.
    """
    fewest, percent = fewest_matches(similarity), round(similarity * 100, 6)

    def run(block: pa.Table) -> pa.Table:
        docs, sets = block.column("doc_id").to_numpy(), block.column("shingles").to_pandas().to_numpy()
        _, group = np.unique(block.column("root").to_numpy(), return_inverse=True)
        links = []
        for one, others in _met(block, fewest):
            for other in others:
                if group[one] == group[other]:
                    continue
                total = len(sets[one]) + len(sets[other])
                shared = len(np.intersect1d(sets[one], sets[other], assume_unique=True))
                if 100 * shared >= percent * (total - shared):
                    links.append((docs[one], docs[other]))
                    group[group == group[other]] = group[one]
        a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})
    return run


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Component of near-duplicates for each document: doc_id, n_shingles, component_id, kept.

    ``docs`` has doc_id (integer) and text; other columns are ignored. Words are lower-cased
    (A-Z). Two documents are linked if the Jaccard similarity of their sets of ``words``-word
    shingles is at least ``similarity``; component_id is the smallest doc_id reachable.

    Null, empty and blank texts have no shingles and no links. Rows with a null doc_id are
    returned with a null component and kept. Repeated rows share a component, as do different
    texts under one doc_id. An empty table gives an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = written(rows.mapInArrow(_sketches(words), _SKETCH), "sketches")
    usable = sketches.where("n_shingles > 0 and doc_id is not null")
    # Only repeated digests, and written: few as they are, Spark need not bring all copies of one together.
    copies = written(usable.groupBy("digest").agg(F.min("doc_id").alias("root"), F.count("*").alias("n"))
                     .where("n > 1").drop("n"), "copies")
    matched = usable.join(copies, "digest", "left")
    links = matched.where("doc_id <> root").select(F.col("doc_id").alias("a"), F.col("root").alias("b"))
    first = matched.where("root is null or doc_id = root").drop("root")
    near = _near_links(rows, first, words, similarity)
    roots = connected_components(links.unionByName(near))
    return (sketches.select("doc_id", "n_shingles")
            .join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.expr("doc_id = component_id"), F.lit(True))))


def _near_links(docs: DataFrame, sketches: DataFrame, words: int, similarity: float) -> DataFrame:
    """Verified links that connect whatever documents of a bucket verified pairs can connect."""
    members = written(_members(sketches.select("doc_id", F.posexplode("bands").alias("band", "key"))), "members")
    sets = docs.select("doc_id", "text", _slot().alias("slot")).where("doc_id is not null").mapInArrow(
        _shingle_sets(words, _bitmap(members)), "doc_id long, shingles array<long>")
    sets, signatures = written(sets, "shingles"), sketches.select("doc_id", "signature")

    order = Window.partitionBy("key", "stretch").orderBy(F.xxhash64("doc_id"), "doc_id")
    neighbours = _pairs(members.select(F.col("doc_id").alias("one"), F.lead("doc_id").over(order).alias("other"))
                        .where("one <> other"))
    plausible = _with_both(neighbours, signatures, "signature").mapInArrow(_plausible(similarity), "a long, b long")
    links = written(_verified(plausible, sets, similarity), "links")

    # In buckets of two, all pairs have met.
    open_members = _asking(members.where("size > 2"), connected_components(links)).join(signatures, "doc_id")
    plausible = written(open_members.groupBy("key", "stretch", "asker")
                        .applyInArrow(_plausible_rows(similarity), open_members.schema), "plausible")
    crossings = (plausible.join(sets, "doc_id").groupBy("key", "stretch", "asker")
                 .applyInArrow(_crossings(similarity), "a long, b long"))
    return links.unionByName(written(crossings, "more_links"))


def _members(banded: DataFrame) -> DataFrame:
    """Members of the buckets with two or more: band, key, size, stretch, doc_id.

    A hash deals the members of a large bucket over several stretches.
    """
    sizes = banded.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    return banded.join(sizes, "key").select(
        "band", "key", "size", F.expr(f"pmod(xxhash64(doc_id), cast(ceil(size / {STRETCH}) as long))").alias("stretch"), "doc_id")


def _asking(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Members of buckets that hold several components, in blocks of a stretch and some that ask.

    Those outside the bucket's largest component ask: they are repeated, with ``asks`` set, in each
    of its stretches. Where very many ask, they are dealt over several blocks for each stretch.
    """
    members = (members.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .withColumn("root", F.coalesce("root", "doc_id")))
    largest = (members.groupBy("key", "root").agg(F.count("*").alias("n")).groupBy("key")
               .agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.count("*").alias("roots"),
                    _blocks_of(F.sum("n") - F.max("n")).alias("askers"))
               .where("roots > 1").drop("roots"))
    members = members.join(largest, "key")
    columns = ["key", "doc_id", "band", "root"]
    held = members.select(*columns, "stretch", _every(F.col("askers")).alias("asker"), F.lit(False).alias("asks"))
    asking = members.where("root <> main").select(*columns, _every(_blocks_of(F.col("size"))).alias("stretch"),
                                                  F.expr("pmod(xxhash64(doc_id, 1), askers)").alias("asker"), F.lit(True).alias("asks"))
    return held.unionByName(asking)


def _blocks_of(count: Column) -> Column:
    return F.ceil(count / STRETCH).cast("long")


def _every(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))


def _pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.greatest("one", "other").alias("a"), F.least("one", "other").alias("b")).distinct()


def _with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Pairs with the column of either document."""
    for end in ("a", "b"):
        pairs = pairs.join(table.select(F.col("doc_id").alias(end), F.col(column).alias(f"{column}_{end}")), end)
    return pairs


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs whose full shingle sets reach the similarity."""
    shared = _with_both(pairs, sets, "shingles").select(
        "a", "b", F.size(F.array_intersect("shingles_a", "shingles_b")).alias("shared"),
        (F.size("shingles_a") + F.size("shingles_b")).alias("total"))
    percent = round(similarity * 100, 6)
    return shared.where(f"100 * shared >= {percent:g} * (total - shared)").select("a", "b").distinct()


def _slot():
    return F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - BITMAP_BITS)


def _bitmap(members: DataFrame):
    """The members' slots as a broadcast bitmap of ``2**BITMAP_BITS`` bits."""
    return bitmap(members.select(_slot().alias("slot")), BITMAP_BITS)
