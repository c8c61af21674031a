"""Exact near-duplicate groups: documents whose word shingles are alike, by Jaccard similarity.

The Jaccard distance is a metric, so distances to a few pivots bound all
others. Between most documents it is simply 1, which no pivot can divide, so
documents first form regions. Two similar documents always share one of their
rarest few shingles (long ones two), and their shingles fall into hash classes in
similar numbers. Documents for which both holds are joined, and what is connected in
this way is a region; most documents are in none.

Each region is then divided around pivots:

* A document similar to a pivot joins its group.
* Every document belongs to the cell of its nearest pivot. It is also copied to
  each cell whose pivot is hardly farther: by the triangle inequality, no
  document of any other cell can be similar to it.
* Cells are divided again in the same way. One whose documents are all in one
  group is done, and one that pivots can't divide is compared directly.

So a group of thousands of near copies costs a few comparisons for each, and no
similar pair is missed. Copies with equal shingles are handled as one. A region
too large for one task is cut into blocks, and all pairs of blocks are searched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.arrow import arrow_schema, slices
from agora.llm.hashing import distinct, mix, shingles
from agora.llm.storage import saved, small
from agora.operators.graph import connected_components

#: Shingles for each counter of their frequencies. With more of them, chance makes rare shingles look frequent.
_COUNTED = 64
#: Most counters, which every task can hold.
_MOST_COUNTERS = 1 << 24
_CLASSES = 64
_PIVOTS = 8
#: Documents whose number of shingles has so many binary digits are long.
_LONG = 12
#: Documents that share a shingle are compared by their classes up to this number, and taken as one region beyond.
_COMPARED = 256
#: Shingles of a region that a task holds for each of two blocks.
_BLOCK_SHINGLES = 2_000_000


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
    for batch in batches:
        for document, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
            yield document, text.as_buffer()


def _counters(texts: DataFrame) -> int:
    """How many counters tell rare from frequent shingles equally well in a corpus of any size."""
    # A word and the space after it have about six bytes.
    shingles_about = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 6
    return min(max(1 << 16, 1 << (shingles_about // _COUNTED).bit_length()), _MOST_COUNTERS)


def _frequencies(texts: DataFrame, words: int) -> np.ndarray:
    """About how many documents have a shingle with each remainder of its hash; decides which shingles are rare.

    The numbers are levels: eight more for twice as many documents.
    """
    size = _counters(texts)
    part = size // 16

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(size, np.int32)
        for _, text in _texts(batches):
            np.add.at(counters, shingles(text, words) % np.uint64(size), np.int32(1))
        for k in range(16):
            yield pa.RecordBatch.from_arrays(
                [pa.array([k], pa.int32()), pa.array([zstandard.compress(counters[k * part : (k + 1) * part])])],
                ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, counts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                total = sums.setdefault(number, np.zeros(part, np.int64))
                total += np.frombuffer(zstandard.decompress(counts), np.int32)
        for number, total in sums.items():
            levels = np.minimum(8 * np.log2(total + 1.0), 255).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int32()), pa.array([levels.tobytes()], pa.binary())], ["part", "counts"])

    kind = "part int, counts binary"
    levels = np.zeros(size, np.uint8)
    for row in texts.mapInArrow(count, kind).repartition(16, "part").mapInArrow(add, kind).collect():
        levels[row.part * part : (row.part + 1) * part] = np.frombuffer(row.counts, np.uint8)
    return levels


def _keys(ranked: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a document, of which any similar one has at least one; ``ranked`` has its shingles, rarest first.

    Two similar documents share at least ``percent`` percent of the larger one,
    so among the rarest of the others and ``n`` more, ``n`` are shared. For most
    documents ``n`` is 1 and these shingles are the keys. Long documents often
    share a rare shingle by chance. They are dealt more, into ``n - 1`` parts by
    hash: two shared ones fall into one part, and the keys are its pairs.
    """
    size = len(ranked)
    others = size - -(-size * percent // 100)
    keys = []
    # Similar documents can lie on both sides of a power of two; then both take part in either's scheme.
    for octave in {(size * percent // 100).bit_length(), size.bit_length(), (size * 100 // percent + 1).bit_length()}:
        if octave < _LONG:
            keys.append(ranked[: others + 1])
            continue
        parts = 1 << (octave - 4)
        chosen = ranked[: others + parts + 1]
        part = mix(chosen) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        chosen, part, lag = mix(chosen[order]), part[order], 1
        while (same := part[lag:] == part[:-lag]).any():
            keys.append(mix((chosen[lag:] + chosen[:-lag])[same] + np.uint64(octave)))
            lag += 1
    return distinct(np.concatenate(keys)) if len(keys) > 1 else keys[0]


def _describe(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Each document's number of shingles, digest of all, keys, and how many fall in each hash class."""
    frequencies = texts.sparkSession.sparkContext.broadcast(_frequencies(texts, words))
    out_type = "id long, size int, kind binary, keys array<long>, classes binary"
    schema = arrow_schema(out_type)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = frequencies.value
        for batch in slices(batches, "text", 4 << 20):
            rows = []
            for document, text in _texts(iter([batch])):
                own = shingles(text, words)
                order = np.lexsort((own, counts[own % np.uint64(len(counts))]))
                keys = _keys(own[order], percent) if len(own) else own
                classes = np.bincount((own >> np.uint64(58)).astype(np.int64), minlength=_CLASSES)
                rows.append((document, len(own), hashlib.blake2b(own.tobytes(), digest_size=16).digest(),
                             keys.view(np.int64), np.minimum(classes, 32767).astype("<i2").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind.type) for values, kind in zip(zip(*rows, strict=True), schema, strict=True)],
                schema=schema)

    return saved(texts.mapInArrow(run, out_type), "shingle-sets")


def _alike(postings: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that connect, for each shingle, the documents whose sizes and classes allow a similar pair.

    ``postings`` has ``token, id, size, classes``, up to ``_COMPARED`` rows for a token.
    """

    def links(tokens: np.ndarray, ids: np.ndarray, sizes: np.ndarray, classes: np.ndarray) -> pa.RecordBatch:
        firsts, seconds = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for lag in range(1, _COMPARED):
            rows = np.flatnonzero(tokens[lag:] == tokens[:-lag])
            if not len(rows):
                break
            change = np.abs(classes[rows] - classes[rows + lag]).sum(axis=1, dtype=np.int64)
            near = change * (100 + percent) <= (sizes[rows] + sizes[rows + lag]) * (100 - percent)
            firsts.append(rows[near])
            seconds.append(rows[near] + lag)
        first, second = np.concatenate(firsts), np.concatenate(seconds)
        label = np.arange(len(ids))
        while True:
            least = label.copy()
            np.minimum.at(least, first, label[second])
            np.minimum.at(least, second, label[first])
            least = least[least]
            if (least == label).all():
                break
            label = least
        joined = np.flatnonzero(label != np.arange(len(ids)))
        return pa.RecordBatch.from_arrays([pa.array(ids[label[joined]]), pa.array(ids[joined])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            classes = np.frombuffer(b"".join(batch.column("classes").to_pylist()), "<i2").reshape(-1, _CLASSES)
            rows = [*(batch.column(name).to_numpy() for name in ("token", "id", "size")), classes.astype(np.int32)]
            rows = [np.concatenate(pair) for pair in zip(held, rows, strict=True)] if held else rows
            # The last token may go on in the next batch.
            whole = int(np.searchsorted(rows[0], rows[0][-1])) if batch.num_rows else 0
            if whole:
                yield links(*(part[:whole] for part in rows))
            held = [part[whole:] for part in rows]
        if held:
            yield links(*held)

    return (postings.select("token", "id", F.col("size").cast("long").alias("size"), "classes")
            .repartition("token").sortWithinPartitions("token").mapInArrow(run, "a long, b long"))


class _Region:
    """The documents of a region and the groups found among them so far."""

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        tokens, self.tokens, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        self.sizes = np.array([len(own) for own in sets])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.marked = np.zeros(len(tokens), bool)
        self.percent, self.window = percent, 2 * (1 - percent / 100) + 1e-9
        self.groups = np.arange(len(sets))
        self.links: list[tuple[int, int]] = []

    def compare(self, one: int, others: np.ndarray) -> np.ndarray:
        """Distances from one document to others; similar ones join its group."""
        own = self.tokens[self.starts[one] : self.starts[one] + self.sizes[one]]
        self.marked[own] = True
        sizes = self.sizes[others]
        first = np.cumsum(sizes) - sizes
        places = np.arange(sizes.sum()) + np.repeat(self.starts[others] - first, sizes)
        shared = np.add.reduceat(self.marked[self.tokens[places]], first, dtype=np.int64)
        self.marked[own] = False
        union = sizes + self.sizes[one] - shared
        for other in others[100 * shared >= self.percent * union].tolist():
            if self.groups[other] != self.groups[one]:
                self.links.append((one, other))
                self.groups[self.groups == self.groups[other]] = self.groups[one]
        return 1 - shared / union

    def divide(self, inside: np.ndarray, copied: np.ndarray) -> None:
        """Find all similar pairs of a document inside a cell with any other one inside or copied to it."""
        cells = [(inside, copied)]
        while cells:
            inside, copied = cells.pop()
            members = np.concatenate([inside, copied])
            _, first = np.unique(self.groups[inside], return_index=True)
            if len(first) == 1 and (self.groups[members] == self.groups[inside[0]]).all():
                continue
            if len(members) <= 4 * _PIVOTS:
                self._search(inside, members)
                continue
            # A group gives one pivot, however large it is.
            pivots = inside[first[np.linspace(0, len(first) - 1, min(_PIVOTS, len(first))).astype(int)]]
            distances = np.stack([self.compare(pivot, members) for pivot in pivots.tolist()])
            within = distances <= distances.min(axis=0) + self.window
            nearest = distances[:, : len(inside)].argmin(axis=0)
            for cell in range(len(pivots)):
                home = nearest == cell
                near = within[cell].copy()
                near[: len(inside)] &= ~home
                if not home.any():
                    continue
                if home.sum() + near.sum() > 0.7 * len(members):
                    self._search(inside[home], np.concatenate([inside[home], members[near]]))
                else:
                    cells.append((inside[home], members[near]))

    def _search(self, inside: np.ndarray, members: np.ndarray) -> None:
        for one in inside.tolist():
            sizes = self.sizes[members]
            fitting = 100 * np.minimum(sizes, self.sizes[one]) >= self.percent * np.maximum(sizes, self.sizes[one])
            others = members[fitting & (self.groups[members] != self.groups[one])]
            if len(others):
                self.compare(one, others)


def _similar(regions: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a, b`` that connect all similar documents of each region (``id, label``)."""
    sized = regions.join(regions.groupBy("label").agg(
        F.ceil(F.sum("size") / _BLOCK_SHINGLES).alias("blocks")), "label")
    members = saved(sized.select("id", "label", "blocks"), "region-members")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            own = [shingles(text.as_buffer(), words).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("id", "label", "blocks")), pa.array(own, pa.binary())],
                ["id", "label", "blocks", "shingles"])

    found = texts.join(small(members, 2_000_000), "id").select("id", "label", "blocks", "text").mapInArrow(
        sets, "id long, label long, blocks long, shingles binary")
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    # A pair of different blocks also covers the pairs within each.
    cells = found.withColumn("own", own).withColumn("other", other).where("blocks = 1 OR own != other").select(
        "label", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "id", "shingles")

    def search(cell: pa.Table) -> pa.Table:
        ids = cell["id"].to_numpy()
        region = _Region([np.frombuffer(own.as_buffer(), np.uint64) for own in cell["shingles"]], percent)
        region.divide(np.arange(len(ids)), np.empty(0, np.int64))
        links = np.array(region.links, np.int64).reshape(-1, 2)
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    return cells.groupBy("label", "one", "two").applyInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Every document's group of near duplicates: ``<id_col>, n_shingles, component_id``.

    Two documents are linked when the runs of ``words`` lower-cased words they
    share are at least ``percent`` percent of all runs in either.
    ``component_id`` is the smallest id that links lead to, the document's own
    if it has none. A shorter text counts as one run; one without words, or
    null, has no run and no link. Ids are whole numbers and differ between
    rows. No pair is skipped, however many documents share a phrase.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    described = _describe(texts, words, percent)
    kinds = saved(described.where("size > 0").groupBy("kind").agg(F.min("id").alias("id")), "shingle-kinds")
    keyed = described.join(small(kinds.select("id"), 2_000_000), "id", "left_semi").select(
        F.explode("keys").alias("token"), "id")
    # Near copies have hundreds of keys in common; one for each set of documents is enough.
    holders = ["documents", "first", "last", "total", "mark"]
    common = (keyed.groupBy("token").agg(
        F.count("*").alias("documents"), F.min("id").alias("first"), F.max("id").alias("last"),
        F.sum(F.col("id").cast("double")).alias("total"),
        F.sum(F.pmod(F.xxhash64("id"), F.lit(1 << 31))).alias("mark"))
        .where("documents > 1").groupBy(*holders).agg(F.min("token").alias("token")))
    common = saved(common.select("token", "documents", "first"), "common-keys")
    postings = saved(keyed.join(small(common, 2_000_000), "token"), "common-shingles")
    crowded = postings.where(F.col("documents") > _COMPARED).select(F.col("first").alias("a"), F.col("id").alias("b"))
    compared = postings.where(F.col("documents") <= _COMPARED).join(described.select("id", "size", "classes"), "id")
    joined = connected_components(saved(crowded.where("a != b").union(_alike(compared, percent)), "region-links"))
    regions = joined.join(described.select("id", "size"), "id")
    groups = connected_components(saved(_similar(regions, texts, words, percent), "links"))
    kinds = kinds.join(groups, "id", "left").select("kind", F.coalesce("label", "id").alias("component"))
    return described.join(kinds, "kind", "left").select(
        F.col("id").alias(id_col), F.col("size").cast("long").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"))
