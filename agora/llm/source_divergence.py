"""How far the word use of each source is from the other sources of its language.

Every source has a column of term counts over its language's vocabulary.
Most counts are small, and many terms are used alike by all sources, so the
vocabulary is put in an order that brings equal counts together and each column
is kept as runs of equal values. Two columns are compared run by run: where
neither changes, one difference stands for all terms of the stretch.

Terms whose counts agree in every source are found by a hash and stay one
entry with a width. The ordered vocabulary is cut into blocks of bounded size,
which are compared in parallel and summed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from agora.llm.storage import saved, small

#: A to Z in lower case, other letters as they are, a space for the rest of ASCII.
_LETTERS = bytes(code + 32 if 65 <= code <= 90 else code if 97 <= code <= 122 or code >= 128 else 32
                 for code in range(256))
_COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()),
                     ("docs", pa.int64())])
_DISTANCES = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())])
#: A task passes its counts on when it holds so many.
_HELD = 1_000_000
_BLOCK_ROWS = 500_000


def _term_counts(docs: DataFrame, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    """Occurrences of every term and documents with it, by language and source; one row with term '' for each group."""

    def rows(groups: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, holders) in groups.items():
            terms = [b"", *counts]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                 pa.array(terms, pa.binary()).cast(pa.string()), pa.array([0, *counts.values()], pa.int64()),
                 pa.array([0, *map(holders.__getitem__, counts)], pa.int64())], schema=_COUNTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for batch in batches:
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(),
                                          batch.column("text"), strict=True):
                words = text.as_buffer().to_pybytes().translate(_LETTERS).split()
                counts, holders = groups.setdefault((lang, source), (Counter(), Counter()))
                counts.update(words)
                holders.update(set(words))
            if sum(len(counts) for counts, _ in groups.values()) > _HELD:
                yield from rows(groups)
                groups = {}
        yield from rows(groups)

    read = docs.select(*(F.coalesce(F.col(column).cast("string"), F.lit("")).alias(name) for column, name in
                         ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))))
    return read.mapInArrow(run, from_arrow_schema(_COUNTS)).groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: str, total: str, added: int) -> Column:
    """A count's share of the group in billionths, with ``added`` to every term, plus one; exact whole numbers."""
    return F.expr(f"1 + cast((1000000000 * cast({n} + {added} as decimal(28, 0))) "
                  f"div cast({total} + {added} * terms as decimal(28, 0)) as bigint)")


def _runs(values: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encoding: where each run of equal values starts, and its value."""
    first = np.concatenate(([0], np.flatnonzero(values[1:] != values[:-1]) + 1))
    return edges[first], values[first]


def _distance(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray], width: int) -> int:
    """The sum of differences of two columns, from their runs."""
    bounds = np.sort(np.concatenate([one[0], other[0]]))
    lengths = np.diff(bounds, append=width)
    values = [runs[np.searchsorted(starts, bounds, "right") - 1] for starts, runs in (one, other)]
    return int((np.abs(values[0] - values[1]) * lengths).sum())


def _compared(block: pa.Table) -> pa.Table:
    """Sums of differences between all sources of one language over one block of its vocabulary."""
    lang = block["lang"][0].as_py()
    used, unused = block.filter(pc.is_valid(block["shape"])), block.filter(pc.is_null(block["shape"]))
    if not len(used):
        return _DISTANCES.empty_table()
    total, shape, width, shares = (used[name].to_numpy() for name in ("total", "shape", "width", "share"))
    order = np.lexsort((shape, total))
    new = np.concatenate(([True], (np.diff(total[order]) != 0) | (np.diff(shape[order]) != 0)))
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(new) - 1
    edges = np.concatenate(([0], np.cumsum(width[order][new])))

    names = used["source"].combine_chunks().dictionary_encode()
    by_source = np.argsort(names.indices.to_numpy(), kind="stable")
    starts = np.searchsorted(names.indices.to_numpy()[by_source], np.arange(len(names.dictionary) + 1))
    rows = {name: by_source[starts[k] : starts[k + 1]] for k, name in enumerate(names.dictionary.to_pylist())}
    columns = {}
    for source, share in zip(unused["source"].to_pylist(), unused["share"].to_pylist(), strict=True):
        values = np.full(len(edges) - 1, share, np.int64)
        own = rows.get(source, by_source[:0])
        values[place[own]] = shares[own]
        columns[source] = _runs(values, edges)

    sources = sorted(columns)
    found = [(one, other, _distance(columns[one], columns[other], int(edges[-1])))
             for at, one in enumerate(sources) for other in sources[at + 1 :]]
    both = found + [(other, one, value) for one, other, value in found]
    return pa.Table.from_pylist([{"lang": lang, "source": one, "item": other, "value": value}
                                 for one, other, value in both], schema=_DISTANCES)


def source_divergence(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      least_docs: int = 30, added: int = 5, top_terms: int = 50) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    Returns ``lang, source, part, item, value, rank``. A term is a run of
    letters (ASCII letters in lower case, and every character beyond ASCII).
    Each language keeps the terms that at least ``least_docs`` of its documents
    have. A term's share is its count plus ``added``, in billionths of the
    group's total.

    * ``pair``: ``item`` is another source of the language, ``value`` the sum of
      differences between both sources' shares.
    * ``term``: ``item`` is one of the ``top_terms`` terms whose share is
      farthest above that in the whole language, ``value`` by how much.

    Ranks go by value, greatest first, then by item. A null text, language or
    source counts as ''. A group without kept terms still has its pairs, and
    they are 0 where the language keeps none. Repeated rows count repeatedly.
    """
    counts = saved(_term_counts(docs, text_col, lang_col, source_col), "term-counts")
    kept = saved(
        counts.where("term != ''").groupBy("lang", "term")
        .agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"),
             F.bit_xor(F.xxhash64("source", "n")).alias("shape"))
        .where(F.col("docs") >= least_docs).drop("docs"), "kept-terms")
    own = saved(counts.drop("docs").join(kept, ["lang", "term"]), "kept-counts")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_sum"))
    groups = saved(
        counts.where("term = ''").select("lang", "source")
        .join(own.groupBy("lang", "source").agg(F.sum("n").alias("source_sum")), ["lang", "source"], "left")
        .join(langs, "lang", "left").fillna(0, ["source_sum", "terms", "lang_sum"]), "sources")
    shares = own.join(small(groups), ["lang", "source"]).withColumn("share", _share("n", "source_sum", added))

    marks = (shares.withColumn("value", F.col("share") - _share("total", "lang_sum", added)).where("value > 0")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value"))
    entries = saved(kept.groupBy("lang", "total", "shape").agg(F.min("term").alias("term"), F.count("*").alias("width")),
                    "vocabulary")
    blocks = -(-own.count() // _BLOCK_ROWS) or 1
    filled = shares.join(entries.select("lang", "term", "width"), ["lang", "term"]).select(
        "lang", F.pmod("shape", F.lit(blocks)).alias("block"), "source", "total", "shape", "width", "share")
    nothing = F.lit(None).cast("long")
    unused = (groups.where("terms > 0").withColumn("n", F.lit(0))
              .select("lang", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block"), "source",
                      nothing.alias("total"), nothing.alias("shape"), nothing.alias("width"),
                      _share("n", "source_sum", added).alias("share")))
    distances = (filled.union(unused).groupBy("lang", "block")
                 .applyInArrow(_compared, from_arrow_schema(_DISTANCES))
                 .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    names = groups.select("lang", "source")
    pairs = (names.join(names.withColumnRenamed("source", "item"), "lang").where("source != item")
             .join(distances, ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(marks.withColumn("rank", rank).where(F.col("rank") <= top_terms))
