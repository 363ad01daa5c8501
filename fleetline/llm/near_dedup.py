"""Near-duplicate texts by min-max hashing.

A text is the set of its word shingles.  Every permutation gives two values, the
smallest and the largest hash of the set, so signatures cost half the hash
evaluations.  Bands of the signature put similar sets into common buckets with
near certainty; links between them are then confirmed on the full sets.

Texts with the same set form a class, and only one of a class is compared.  In a
bucket, members are first compared with one of them, then those left apart with a
few of the largest component.  What is still apart is compared with up to
``PIVOTS`` members at a time, smallest components first, until each bucket is a
single component or every pair across components has been compared or ruled out by
exact bounds.  So a large group of near copies costs a few comparisons a member, and
no link between different texts is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetline.llm.rows import BROADCAST_IDS, row_mark, without_ids, without_rows
from fleetline.llm.tokens import row_slices
from fleetline.operators.graph import connected_components
from fleetline.session import store

# 64 bands of 8 values: sets of similarity 0.8 miss each other in all bands with
# probability 8e-6, those of 0.85 with 1e-9, and those of 0.3 meet with 0.4 %.
BANDS, BAND_VALUES = 64, 8

# Members of a bucket that the others are compared with in one step.
PIVOTS = 256
LARGEST_PIVOTS = 8

# 64-bit words of a set's parity sketch.
SKETCH_WORDS = 16

# Text bytes whose sets are built at once inside a task; they take some 20 times that.
SET_BYTES = 4 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """The sorted 64-bit hashes of each text's distinct shingles.

    A-Z count as lower case and words end at ASCII white space.  A text with
    fewer words is one shingle; one without words, or null, is the empty set.
    """
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    table = words.flatten().dictionary_encode()
    names = table.dictionary.to_pylist()
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in names), np.uint64, len(names))[table.indices.to_numpy()]
    real = pc.binary_length(table.dictionary).to_numpy().astype(bool)[table.indices.to_numpy()] if names else np.zeros(0, bool)
    offsets = words.offsets.to_numpy().astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(real)])[offsets - offsets[0]]
    hashes = hashes[real]
    rolled = np.zeros(max(0, len(hashes) - shingle_words + 1), np.uint64)
    for k in range(shingle_words):
        rolled = _mix(rolled * _ODD + hashes[k : k + len(rolled)])
    sets = []
    for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
        if b - a >= shingle_words:
            sets.append(np.unique(rolled[a : b - shingle_words + 1]))
        elif b > a:
            whole = np.uint64(b - a).reshape(1)
            for h in hashes[a:b]:
                whole = _mix(whole * _ODD + h)
            sets.append(whole)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def band_keys(sets: list[np.ndarray], bands: int = BANDS, values: int = BAND_VALUES, seed: int = 7) -> np.ndarray:
    """A row of bucket keys for each non-empty set, from min-max signatures."""
    rng = np.random.default_rng(seed)
    count = bands * values // 2
    factor = (rng.integers(0, 2**31, count, np.uint32) * 2 + 1).astype(np.uint32)[:, None]
    shift = rng.integers(0, 2**32, count, np.uint32)[:, None]
    low = np.full((len(sets), count), 2**32 - 1, np.uint32)
    high = np.zeros((len(sets), count), np.uint32)
    for row, hashes in enumerate(sets):
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        for start in range(0, len(short), 2048):
            permuted = short[start : start + 2048] * factor + shift
            np.minimum(low[row], permuted.min(axis=1), out=low[row])
            np.maximum(high[row], permuted.max(axis=1), out=high[row])
    signature = np.stack([low, high], axis=2).reshape(len(sets), bands, values).astype(np.uint64)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(sets), bands))
    for k in range(values):
        keys = _mix(keys * _ODD + signature[:, :, k])
    return keys.view(np.int64)


def _signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(id, n_shingles, same, bands): set size, a digest of the set, and bucket keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, 1, SET_BYTES):
                sets = shingle_sets(rows.column(1), shingle_words)
                keys = band_keys(sets)
                bands = pa.ListArray.from_arrays(
                    pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32)), pa.array(keys.ravel())
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()),
                        bands,
                    ],
                    ["id", "n_shingles", "same", "bands"],
                )

    return docs.mapInArrow(sign, "id long, n_shingles long, same binary, bands array<long>")


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """For each bit, whether an odd number of the set's shingles fall on it.

    Bits in which two sketches differ are never more than the shingles that only
    one of the two sets holds.
    """
    odd = np.bincount(shingles % np.uint32(64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _full_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(id, shingles, sketch) of whole texts, in 32 bits a shingle, which halves what is moved.

    Two different shingles of a pair of usual texts meet in them less than once in 10,000 pairs.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, 1, SET_BYTES):
                sets = [s.astype(np.uint32) for s in shingle_sets(rows.column(1), shingle_words)]
                offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                flat = np.concatenate(sets).view(np.int32)
                sketches = np.concatenate([parity_sketch(s) for s in sets])
                places = np.arange(0, len(sketches) + 1, SKETCH_WORDS, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
                        pa.ListArray.from_arrays(pa.array(places), pa.array(sketches)),
                    ],
                    ["id", "shingles", "sketch"],
                )

    return docs.mapInArrow(build, "id long, shingles array<int>, sketch array<long>")


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(src, dst, common, n_src, n_dst): how much the full sets of each pair share."""
    sets = sets.select("id", "shingles")
    both = pairs.join(sets.toDF("src", "_a"), "src").join(sets.toDF("dst", "_b"), "dst")
    return both.select(
        "src", "dst", F.size(F.array_intersect("_a", "_b")).alias("common"), F.size("_a").alias("n_src"), F.size("_b").alias("n_dst")
    )


def _linked(common: Column, sizes: Column, percent: int) -> Column:
    return 100 * common >= percent * (sizes - common)


def _open_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Members of buckets that hold several components, with their part and its size there."""
    part = members.join(components.toDF("id", "part"), "id", "left").withColumn("part", F.coalesce("part", "id"))
    bucket = Window.partitionBy("bucket")
    part = part.withColumn("_least", F.min("part").over(bucket)).withColumn("_most", F.max("part").over(bucket))
    part = part.filter("_least < _most").drop("_least", "_most")
    return part.withColumn("count", F.count("*").over(Window.partitionBy("bucket", "part")))


def _pairs(
    members: DataFrame, sets: DataFrame, largest_first: bool, pivots: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Pairs across components to compare next, and the members that were no pivots.

    ``members`` come from ``_open_members``.  A pair can't be linked, and is left
    out, if either of two bounds on what its sets have in common rules it out.
    One comes from the bucket's first member: they share no more than the least of
    their parts inside that set plus the least of their parts outside it.  The
    other comes from the sketches, as every bit that differs is a shingle not shared.
    """
    size = F.desc("count") if largest_first else F.asc("count")
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(size, "part", "id"))
    ranked = members.select("id", "bucket", "part", "inside", "outside", place.alias("place"))
    ranked = store(ranked.join(sets.select("id", "sketch"), "id"))
    pivot = ranked.filter(F.col("place") <= pivots)
    pivot = pivot.toDF("dst", "_bucket", "_part", "_inside", "_outside", "_place", "_sketch")
    most = F.least("inside", "_inside") + F.least("outside", "_outside")
    sizes = F.col("inside") + F.col("outside") + F.col("_inside") + F.col("_outside")
    differ = sum(F.bit_count(F.col("sketch")[k].bitwiseXOR(F.col("_sketch")[k])) for k in range(SKETCH_WORDS))
    met = F.expr("bucket = _bucket and part != _part and place > _place")
    met &= _linked(most, sizes, percent) & _linked((sizes - differ) / 2, sizes, percent)
    pairs = ranked.join(pivot, met).select(F.least("id", "dst").alias("src"), F.greatest("id", "dst").alias("dst"))
    return pairs.distinct(), ranked.filter(F.col("place") > pivots).select("bucket", "id", "inside", "outside")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): groups of near-duplicate texts.

    Texts are linked when their shingle sets share at least ``percent`` % of
    their union; a component is named after its smallest id, which is kept.  A
    text without words, or null, is linked with nothing.  Ids should be unique
    and not null: rows that share an id share its component.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = store(_signatures(texts, shingle_words))
    classes = signed.filter("same is not null").groupBy("same").agg(F.min("id").alias("first"))
    banded = signed.join(classes.select(F.col("first").alias("id")), "id", "left_semi").select(
        "id", F.explode("bands").alias("bucket")
    )
    hubs = banded.groupBy("bucket").agg(F.min("id").alias("hub"), F.max("id").alias("_last")).filter("hub < _last")
    members = store(banded.join(hubs.select("bucket", "hub"), "bucket").select("bucket", "id", "hub"))

    compared = members.select("id").distinct()
    if compared.count() <= BROADCAST_IDS:
        compared = F.broadcast(compared)
    sets = store(_full_sets(texts.join(compared, "id", "left_semi"), shingle_words))

    stars = members.filter("id != hub").select(F.col("hub").alias("src"), F.col("id").alias("dst")).distinct()
    stars = store(_compared(stars, sets))

    def links_of(compared_pairs: DataFrame) -> DataFrame:
        return compared_pairs.filter(_linked(F.col("common"), F.col("n_src") + F.col("n_dst"), percent)).select("src", "dst")

    links = links_of(stars)
    components = store(connected_components(links))
    shared = stars.select(
        F.col("src").alias("hub"), F.col("dst").alias("id"), F.col("common").alias("inside"), (F.col("n_dst") - F.col("common")).alias("outside")
    )
    rest = _open_members(members.filter("id != hub"), components).join(shared, ["hub", "id"])
    largest_first = True  # once, as most members of a group join its largest component
    while not (rest := store(rest)).isEmpty():
        pairs, others = _pairs(rest, sets, largest_first, LARGEST_PIVOTS if largest_first else PIVOTS, percent)
        new = store(links_of(_compared(pairs, sets)))
        if not new.isEmpty():
            links = links.unionByName(new)
            components = store(connected_components(links))
        rest = _open_members(rest.select("bucket", "id", "inside", "outside") if largest_first else others, components)
        largest_first = False

    named = signed.select("id", "n_shingles", "same").join(classes, "same", "left")
    named = named.withColumn("first", F.coalesce("first", "id"))
    return named.join(components.toDF("first", "component"), "first", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.coalesce("component", "first").alias("component_id"),
        F.col("id").eqNullSafe(F.coalesce("component", "first")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one text of each group of near duplicates (five words, 80 %), that of the smallest id.

    Where ids repeat or are null, texts are compared under numbers drawn from their
    marks, and drawn again should two marks ever get the same one.
    """
    mark = row_mark(id_col, text_col)
    ids = docs.groupBy(F.col(id_col).alias("id")).count()
    if ids.filter("id is null or count > 1").isEmpty():
        gone = near_duplicates(docs, id_col=id_col, text_col=text_col).filter(~F.col("kept")).select(id_col)
        return without_ids(docs, gone, id_col)
    marks = store(docs.select(F.col(id_col).alias("id"), mark.alias("mark")).groupBy("id", "mark").count())
    once = without_rows(docs, None, marks.filter("count > 1").select("mark"), id_col, text_col)
    number = lambda seed, of: F.xxhash64(F.lit(seed), of)
    seed = next(s for s in count() if marks.groupBy(number(s, F.col("mark"))).count().filter("count > 1").isEmpty())
    groups = near_duplicates(once.select(number(seed, mark).alias("number"), F.col(text_col).alias("text")), id_col="number", text_col="text")
    named = groups.join(marks.select("id", "mark", number(seed, F.col("mark")).alias("number")), "number")
    stays = named.groupBy("component_id").agg(F.min(F.struct("id", "mark"))["mark"].alias("mark"))
    return without_rows(once, marks.join(stays, "mark", "left_anti").select("mark"), None, id_col, text_col)
