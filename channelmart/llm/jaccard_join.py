"""Join of documents whose word shingles overlap, and the groups that these links form.

Two texts link when the Jaccard similarity of their distinct five-word shingles is at
least 0.8. The join is exact and runs in these steps:

1. Texts with equal shingle sets become one class, so copies cost nothing further.
2. A class is filed under its rarest shingles, a fifth of them and one more. Linked
   classes have at least one of these in common. Shingles that many texts share come
   last in that order, so a passage that runs through the corpus files few texts.
3. Classes filed under the same shingle form a tile, sorted by size. Within a tile only
   classes of fitting size are compared, first by hashed bitmaps: the bits in which two
   differ bound their overlap from above.
4. What these bounds leave connected meets once more, each class once, and its sorted
   shingle arrays are intersected.

A tile or a connected group that is too large for one task is cut into blocks of similar size,
and every two blocks that may hold links are compared in a task of their own.

A text without words has no shingle and links with nothing. Rows without doc_id link with
nothing and get a null component. Rows that repeat a doc_id are texts of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.llm import storage
from channelmart.llm.components import connected_components
from channelmart.llm.shingles import shingle_sets
from channelmart.llm.text import by_size, mix, ragged
from channelmart.session import new_work_dir
from channelmart.sources.tables import read_table

#: Shingles whose frequency decides their place in the filing order: the most frequent ones.
#: All others count as equally rare, which changes the work but not the result.
MAX_FREQUENT = 1 << 18
#: Parts of about a megabyte that are counted together, and how many of their texts have to hold a shingle.
COUNTED_PARTS, REPEATED = 8, 3
#: Bits of the broadcast filter on document ids: 8 MB.
FILTER_BITS = 1 << 26
#: Bytes of one group that a task takes. Larger groups are compared block by block.
GROUP_BYTES = 1 << 26
#: Classes that name a tile too large to be read as a whole.
NAMING_CLASSES = 1024
#: What the comparing steps return: linked classes, or a member of a group that was too large, without ``b``.
LINKS = "a long, b long, group long"


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that several texts of some consecutive ones hold, with their number."""
    parts = by_size(batches)
    while sets := [shingle_sets(part.column("text"))[0] for part in islice(parts, COUNTED_PARTS)]:
        found = np.concatenate(sets)
        found.sort()
        first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])) if len(found) else found
        count = np.diff(first, append=len(found))
        often = count >= REPEATED
        yield pa.record_batch([found[first[often]], count[often]], names=["shingle", "texts"])


def frequent_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, and how many texts hold them."""
    counts = docs.select("text").mapInArrow(_frequent, "shingle long, texts long").groupBy("shingle").agg(F.sum("texts").alias("texts"))
    top = counts.orderBy(F.desc("texts"), "shingle").limit(MAX_FREQUENT).toArrow()
    shingle, texts = top.column(0).to_numpy(), top.column(1).to_numpy()
    order = np.argsort(shingle)
    return shingle[order], texts[order]


def _set_class(sets: np.ndarray, borders: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(sets.astype(np.uint64)))])
    return (mix(sums[borders[1:]] - sums[borders[:-1]]) >> np.uint64(1)).astype(np.int64)


def _bitmaps(sets: np.ndarray, borders: np.ndarray) -> list[bytes]:
    """For each text the parity of its shingles in one to two bits for each of them."""
    out = []
    for low, high in zip(borders[:-1].tolist(), borders[1:].tolist()):
        bits = max(256, 1 << int(high - low).bit_length())
        odd = np.bincount(sets[low:high] & (bits - 1), minlength=bits) & 1
        out.append(np.packbits(odd.astype(np.uint8)).tobytes())
    return out


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_size(batches):
        sets, borders = shingle_sets(batch.column("text"))
        size = np.diff(borders)
        used = (size > 0) & ~batch.column("doc_id").is_null().to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            [batch.column("doc_id"), size, pa.array(_set_class(sets, borders), mask=~used), _bitmaps(sets, borders)],
            names=["doc_id", "n_shingles", "class", "bitmap"],
        )


def _file(batches: Iterator[pa.RecordBatch], shingle: np.ndarray, texts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row for each class and each shingle that it is filed under."""
    for batch in by_size(batches):
        sets, borders = shingle_sets(batch.column("text"))
        size = np.diff(borders)
        often = np.zeros(len(sets), np.int64)
        if len(shingle):
            place = np.minimum(np.searchsorted(shingle, sets), len(shingle) - 1)
            often = np.where(shingle[place] == sets, texts[place], 0)
        order = np.lexsort((often, np.repeat(np.arange(len(size)), size)))
        _, single = np.unique(_set_class(sets, borders), return_index=True)
        single = single[size[single] > 0]
        filed = size[single] // 5 + 1
        chosen = sets[order[ragged(borders[:-1][single], filed)]]
        yield pa.record_batch([chosen, np.repeat(_set_class(sets, borders)[single], filed)], names=["shingle", "class"])


def _groups(batches: Iterator[pa.RecordBatch], key: str, limit: int | None) -> Iterator[tuple[pa.Table, bool]]:
    """Consecutive rows with one key, from batches sorted by it; many small groups come as one table.

    A group of more than ``limit`` bytes comes in pieces, each with True.
    """
    rest: list[pa.RecordBatch] = []
    large = None
    for batch in batches:
        if large is not None and batch.num_rows:
            more = int(np.searchsorted(batch.column(key).to_numpy(), large, "right"))
            if more:
                yield pa.Table.from_batches([batch.slice(0, more)]), True
            batch = batch.slice(more)
        if not batch.num_rows:
            continue
        large = None
        keys = batch.column(key).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if rest and rest[0].column(key)[0].as_py() != keys[0].item():
            yield pa.Table.from_batches(rest), False
            rest = []
        if last:
            yield pa.Table.from_batches([*rest, batch.slice(0, last)]), False
            rest = []
        rest.append(batch.slice(last))
        if limit is not None and sum(b.nbytes for b in rest) > limit:
            yield pa.Table.from_batches(rest), True
            rest, large = [], keys[-1]
    if rest:
        yield pa.Table.from_batches(rest), False


def _tiles(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Rows of shingles that several classes share; the tile's key stands for its set of classes.

    The first classes stand for a very large set. Sets that begin alike then share a tile,
    which adds comparisons and loses none.
    """
    named, name = None, np.uint64(0)
    for table, large in _groups(batches, "shingle", limit):
        shingle, of = table.column("shingle").to_numpy(), table.column("class").to_numpy()
        new = np.ones(len(of), bool)
        new[1:] = (shingle[1:] != shingle[:-1]) | (of[1:] != of[:-1])
        shingle, of = shingle[new], of[new]
        if large:
            if named != shingle[0]:
                named, name = shingle[0], mix(mix(of[:NAMING_CLASSES].astype(np.uint64)).sum(keepdims=True))
            yield pa.record_batch([np.repeat(name.view(np.int64), len(of)), of], names=["group", "class"])
            continue
        first = np.flatnonzero(np.concatenate([[True], shingle[1:] != shingle[:-1]]))
        count = np.diff(first, append=len(of))
        key = np.repeat(mix(np.add.reduceat(mix(of.astype(np.uint64)), first)).view(np.int64), count)
        shared = np.repeat(count > 1, count)
        yield pa.record_batch([key[shared], of[shared]], names=["group", "class"])


class Bitmaps:
    """Parity bitmaps of several lengths; a longer one folds to half its length."""

    def __init__(self, maps: list[bytes]) -> None:
        lengths = np.array([len(m) for m in maps])
        self.length = lengths
        self.row = np.empty(len(maps), np.int64)
        self.full: dict[int, np.ndarray] = {}
        self.half: dict[int, np.ndarray] = {}
        for length in np.unique(lengths).tolist():
            own = np.flatnonzero(lengths == length)
            self.row[own] = np.arange(len(own))
            full = np.frombuffer(b"".join([maps[i] for i in own]), np.uint64).reshape(len(own), -1)
            self.full[length] = full
            # bit i and bit i + half of a map stand for the same bit of the shorter one
            self.half[length] = full[:, : full.shape[1] // 2] ^ full[:, full.shape[1] // 2 :]

    def differing(self, one: int, others: np.ndarray) -> np.ndarray:
        """Bits in which ``one`` and each of ``others`` differ: no more than their shingles do."""
        out = np.empty(len(others), np.int64)
        length = int(self.length[one])
        for other in np.unique(self.length[others]).tolist():
            own = self.length[others] == other
            rows = self.row[others[own]]
            if other == length:
                pair = self.full[other][rows] ^ self.full[length][self.row[one]]
            elif other == 2 * length:
                pair = self.half[other][rows] ^ self.full[length][self.row[one]]
            else:
                pair = self.full[other][rows] ^ self.half[length][self.row[one]]
            out[own] = np.bitwise_count(pair).sum(axis=1)
        return out


def spanning_links(size: np.ndarray, maps: list[bytes], sets: list[np.ndarray] | None = None) -> list[tuple[int, int]]:
    """Links that connect all members that are linked, directly or through others.

    Without ``sets``, members count as linked unless their sizes or bitmaps exclude it.
    Members that are connected already are not compared again.
    """
    bitmaps = Bitmaps(maps)
    found, left = [], np.argsort(size, kind="stable")
    while len(left):
        waiting, left = [int(left[0])], left[1:]
        while waiting and len(left):
            one = waiting.pop()
            low = np.searchsorted(size[left], -(-4 * size[one] // 5))
            high = np.searchsorted(size[left], 5 * size[one] // 4, "right")
            fitting = left[low:high]
            if not len(fitting):
                continue
            linked = size[fitting] + size[one] >= 9 * bitmaps.differing(one, fitting)
            if sets is not None:
                for k in np.flatnonzero(linked).tolist():
                    other = int(fitting[k])
                    shared = len(np.intersect1d(sets[one], sets[other], assume_unique=True))
                    linked[k] = 180 * shared >= 80 * (size[one] + size[other])
            joined = fitting[linked].tolist()
            found += [(one, other) for other in joined]
            waiting += joined
            left = np.concatenate([left[:low], fitting[~linked], left[high:]])
    return found


def _found(a: list[int], b: list[int]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.nulls(len(a), pa.int64())], names=["a", "b", "group"])


def _postponed(table: pa.Table) -> pa.RecordBatch:
    of, group = table.column("class").to_numpy(), table.column("group").to_numpy()
    return pa.record_batch([of, pa.nulls(len(of), pa.int64()), group], names=["a", "b", "group"])


def _candidates(batches: Iterator[pa.RecordBatch], limit: int | None) -> Iterator[pa.RecordBatch]:
    """Links within each tile that sizes and bitmaps allow."""
    for table, large in _groups(batches, "group", limit):
        if large:
            yield _postponed(table)
            continue
        tile, of, size = (table.column(c).to_numpy() for c in ("group", "class", "n_shingles"))
        maps = table.column("bitmap").to_pylist()
        first = np.flatnonzero(np.concatenate([[True], tile[1:] != tile[:-1]])).tolist()
        a, b = [], []
        for low, high in zip(first, [*first[1:], len(tile)]):
            for one, other in spanning_links(size[low:high], maps[low:high]):
                a.append(of[low + one])
                b.append(of[low + other])
        yield _found(a, b)


def _verify(batches: Iterator[pa.RecordBatch], limit: int | None) -> Iterator[pa.RecordBatch]:
    """True links within each group of candidates."""
    for table, large in _groups(batches, "group", limit):
        if large:
            yield _postponed(table)
            continue
        group, of = (table.column(c).to_numpy() for c in ("group", "class"))
        sets: list[np.ndarray] = []
        maps: list[bytes] = []
        classes: list[np.ndarray] = []
        for part in by_size(table.select(["text"]).to_batches()):
            hashes, borders = shingle_sets(part.column("text"))
            sets += np.split(hashes, borders[1:-1])
            maps += _bitmaps(hashes, borders)
            classes.append(_set_class(hashes, borders))
        own = np.concatenate(classes) == of  # a repeated doc_id also brings its other texts
        size = np.array([len(s) for s in sets])
        first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])).tolist()
        a, b = [], []
        for low, high in zip(first, [*first[1:], len(group)]):
            members = low + np.flatnonzero(own[low:high])
            for one, other in spanning_links(size[members], [maps[i] for i in members], [sets[i] for i in members]):
                a.append(of[members[one]])
                b.append(of[members[other]])
        yield _found(a, b)


def block_pairs(members: DataFrame, bytes_per_shingle: float, limit: int) -> DataFrame:
    """``members`` (group, class, n_shingles) once for each pair of blocks to compare, which is its new group.

    Linked classes are in one size band or in two neighbouring ones. A band is cut into blocks of
    half of ``limit`` by a hash, and every two blocks of such bands meet. One group's rows are
    never gathered in a single task.
    """
    # sizes of linked classes differ by a factor of 1.25 at most
    banded = members.withColumn("band", F.floor(F.log("n_shingles") / F.log(F.lit(1.3))))
    weight = F.sum(F.col("n_shingles") * bytes_per_shingle + 100)
    bands = banded.groupBy("group", "band").agg(F.ceil(weight / (limit / 2)).alias("blocks"))
    near = bands.select(
        "group",
        F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)).alias("band"),
        F.col("band").alias("other_band"),
        F.col("blocks").alias("other_blocks"),
    )
    others = F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1))
    met = banded.join(bands, ["group", "band"]).join(near, ["group", "band"]).withColumn("other", others)
    mine = F.struct("band", F.pmod(F.xxhash64("class"), "blocks").alias("block"))
    other = F.struct(F.col("other_band").alias("band"), F.col("other").alias("block"))
    pair = F.xxhash64("group", F.least(mine, other), F.greatest(mine, other))
    return met.select(pair.alias("group"), *[c for c in members.columns if c != "group"])


def _links(
    members: DataFrame,
    sizes: DataFrame,
    described: Callable[[DataFrame], DataFrame],
    compare: Callable[[Iterator[pa.RecordBatch], int | None], Iterator[pa.RecordBatch]],
    bytes_per_shingle: float,
    limit: int,
    folder: str,
) -> DataFrame:
    """Links (a, b) that ``compare`` finds within each group of ``members`` (group, class).

    ``described`` adds what it compares. Groups over ``limit`` bytes follow in blocks.
    """

    def run(rows: DataFrame, most: int | None) -> DataFrame:
        grouped = described(rows).repartition("group").sortWithinPartitions("group")
        return grouped.mapInArrow(lambda batches: compare(batches, most), LINKS)

    found = storage.keep(run(members, limit), folder)
    links = found.where("b is not null").select("a", "b")
    large = found.where("b is null").select("group", F.col("a").alias("class")).distinct()
    if large.isEmpty():
        return links
    blocks = block_pairs(large.join(sizes, "class"), bytes_per_shingle, limit).select("group", "class")
    return links.union(run(blocks, None).select("a", "b"))


def may_be_among(docs: DataFrame, ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """``docs`` with the column among: false where ``column`` is surely not one of ``ids``.

    The ids set bits in a table of fixed size, which is broadcast. So a join with ``ids``
    need not shuffle most of the other documents. Ids may share a bit with others.
    """
    slot = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS)) + 1
    bits = ids.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )
    place = F.bitmap_bit_position(slot).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = byte.bitwiseAND(F.pow(F.lit(2), place % 8).cast("int")) != 0
    marked = docs.join(F.broadcast(bits), F.bitmap_bucket_number(slot) == F.col("bucket"), "left")
    return marked.select(*docs.columns, F.coalesce(is_set, F.lit(False)).alias("among"))


def link_documents(docs: DataFrame, folder: str, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links) of each row."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    shingle, texts = frequent_shingles(docs)
    described = storage.keep(
        docs.mapInArrow(_describe, "doc_id long, n_shingles long, class long, bitmap binary"), f"{folder}/described"
    )
    filed = docs.select("text").mapInArrow(lambda b: _file(b, shingle, texts), "shingle long, class long")
    filed = filed.repartition("shingle").sortWithinPartitions("shingle", "class")
    tiles = filed.mapInArrow(lambda b: _tiles(b, group_bytes), "group long, class long").distinct()
    classes = described.where("class is not null").groupBy("class").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bitmap").alias("bitmap")
    )
    sizes = classes.select("class", "n_shingles")
    candidates = _links(
        tiles, sizes, lambda rows: rows.join(classes.drop("doc_id"), "class"), _candidates, 0.25, group_bytes, f"{folder}/candidates"
    )
    groups = connected_components(candidates, f"{folder}/candidate-groups").select(F.col("node").alias("class"), F.col("root").alias("group"))
    members = storage.keep(classes.select("class", "doc_id").join(groups, "class"), f"{folder}/members")
    wanted = may_be_among(docs, members).where("among").drop("among")

    def with_texts(rows: DataFrame) -> DataFrame:
        ids = rows if "doc_id" in rows.columns else rows.join(members.select("class", "doc_id"), "class")
        return wanted.join(ids, "doc_id").select("group", "class", "text")

    links = _links(members, sizes, with_texts, _verify, 6, group_bytes, f"{folder}/links")
    linked = connected_components(links, f"{folder}/linked-groups").join(members.select(F.col("class").alias("node"), "doc_id"), "node")
    smallest = linked.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    linked = linked.join(smallest, "root").select(F.col("node").alias("class"), "component_id")
    least = classes.select("class", F.col("doc_id").alias("least")).join(linked, "class", "left")
    return described.join(least, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "least", "doc_id").alias("component_id")
    )


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents over the whole ``documents`` table."""
    return link_documents(read_table(spark, tables_dir, "documents"), new_work_dir(spark, "jaccard-join"))
