"""Stretches of text that repeat one phrase over and over, with a period of any length.

In such a run the same words return after every period, and so does whatever
is computed from them. Long periods are found at several scales. At each, every
sequence of some words (at least a period) gets a hash, and the smallest hash of
every window becomes a minimizer. Inside a run the minimizers return exactly
one period later, so each minimizer and the next one with the same hash are a
seed, which is extended word by word as long as words a period apart agree.
For periods of a few words the text is compared with itself at each distance.

A scale keeps a few minimizers for each of its periods, so the work for a text
grows with its length and the number of scales, not with the number of
distances that could be periods.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.llm.arrow import quoted, slices
from agora.llm.hashing import mix

#: Periods up to here are found by direct comparison; longer ones need room for a window of minimizers.
_SHORT = 8
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_STEP = 1024


def _pair(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """A hash of two neighbouring sequences from theirs."""
    return mix(one * _FACTOR + mix(other))


def _extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest value in each range of ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values, size = pick(values[:-size], values[size:]), 2 * size
    return pick(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def _minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Where a hash is the smallest of some window of ``width``."""
    least = _extreme(hashes, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    return np.flatnonzero(_extreme(np.concatenate([edge, least, edge]), width, np.maximum) == hashes)


def _agreeing(words: np.ndarray, lag: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal stretches in which words ``lag`` apart are equal: starts and exclusive ends."""
    same = np.zeros(len(words) - lag + 2, bool)
    same[1:-1] = words[lag:] == words[:-lag]
    edges = np.flatnonzero(same[1:] != same[:-1])
    return edges[::2], edges[1::2] + lag


def _extended(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The maximal stretch around ``at`` in which words ``lag`` apart are equal: start and exclusive end."""
    end = at
    while end + lag < len(words):
        differ = words[end : end + _STEP][: len(words) - lag - end] != words[end + lag : end + lag + _STEP]
        if differ.any():
            end += int(differ.argmax())
            break
        end += len(differ)
    start = at
    while start:
        low = max(0, start - _STEP)
        differ = (words[low:start] != words[low + lag : start + lag])[::-1]
        if differ.any():
            start -= int(differ.argmax())
            break
        start = low
    return start, end + lag


def _seeded(words: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Stretches with a period above ``_SHORT``: start, exclusive end and period."""
    texts = np.repeat(np.arange(len(sizes)), sizes)
    at, hashes, length = np.arange(len(words)), mix(words), 1
    least = _SHORT + 1
    while True:
        # A run has three periods, so only texts with as many words go on to this scale.
        long_enough = sizes[texts[at]] > 3 * least
        at, hashes = at[long_enough], hashes[long_enough]
        if not len(at):
            return
        most = least + least // 2
        while 2 * length <= most:
            hashes = _pair(hashes[:-length], hashes[length:])
            at, length = at[: len(hashes)], 2 * length
        # Sequences of a whole period are all different within it; with their window they fit in two periods.
        rest = most - length
        grams = _pair(hashes[: len(hashes) - rest], hashes[rest:]) if rest else hashes
        width = 2 * least - most + 1
        if len(grams) >= width:
            chosen = _minimizers(grams, width)
            chosen = chosen[np.argsort(grams[chosen], kind="stable")]
            places, found = at[chosen], grams[chosen]
            lags = np.diff(places)
            seeds = np.flatnonzero((found[1:] == found[:-1]) & (lags >= least) & (lags <= most))
            seeds = seeds[np.lexsort((places[seeds], lags[seeds]))]
            last, end = 0, 0
            for place, lag in zip(places[seeds].tolist(), lags[seeds].tolist(), strict=True):
                if lag != last or place + lag >= end:
                    start, end = _extended(words, place, lag)
                    last = lag
                    yield start, end, lag
        least = most + 1


def _runs(words: np.ndarray, sizes: np.ndarray, shortest: int) -> np.ndarray:
    """Runs of several texts, one after another in ``words``: rows of start, exclusive end and period, by start.

    The last word of every text is unlike all others, so no run crosses it.
    """
    found = [np.empty((0, 3), np.int64)]
    for lag in range(1, min(_SHORT, len(words) - 1) + 1):
        starts, ends = _agreeing(words, lag)
        long_enough = ends - starts >= max(shortest, 3 * lag)
        found.append(np.stack([starts, ends, np.full(len(starts), lag)], axis=1)[long_enough])
    found.append(np.array([run for run in _seeded(words, sizes) if run[1] - run[0] >= max(shortest, 3 * run[2])],
                          np.int64).reshape(-1, 3))
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch also agrees at multiples of its period.
    return runs[np.concatenate(([True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)))] if len(runs) else runs


def periodic_runs(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                  shortest: int = 24) -> DataFrame:
    """Every text's periodic runs, and the text with each run cut to one period: ``<id_col>, runs, collapsed``.

    A run is a stretch of words with smallest period ``period``, at least
    ``shortest`` words and three periods long, that no neighbouring word
    continues. ``runs`` is an array of ``start, length, period`` in words from
    0, by start and period. ``collapsed`` is the words that remain, joined by
    single spaces, without those that any run has after its first period.
    White space is that of ASCII. A null or empty text has no run and collapses
    to an empty one. Every row is searched by itself and whole.
    """
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            texts = [text.as_buffer().to_pybytes().split() for text in batch.column("text")]
            sizes = np.array([len(words) + 1 for words in texts])
            ends = np.cumsum(sizes)
            words = np.fromiter((key for n, text in enumerate(texts) for key in (*map(hash, text), hash((n,)))),
                                np.int64, ends[-1]).view(np.uint64)
            found = _runs(words, sizes, shortest)
            cut = np.zeros(len(words) + 1, np.int64)
            np.add.at(cut, found[:, 0] + found[:, 2], 1)
            np.add.at(cut, found[:, 1], -1)
            kept = np.cumsum(cut) == 0
            owners = np.searchsorted(ends, found[:, 0], "right")
            runs: list[list[dict]] = [[] for _ in texts]
            for owner, (start, end, period) in zip(owners.tolist(), found.tolist(), strict=True):
                runs[owner].append({"start": start - int(ends[owner] - sizes[owner]), "length": end - start,
                                    "period": period})
            collapsed = []
            for n, text in enumerate(texts):
                if runs[n]:
                    first = ends[n] - sizes[n]
                    text = [word for word, stays in zip(text, kept[first : ends[n] - 1].tolist(), strict=True) if stays]
                collapsed.append(b" ".join(text))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(runs, run_type), pa.array(collapsed, pa.binary()).cast(pa.string())],
                [id_col, "runs", "collapsed"])

    source = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return source.mapInArrow(run, f"{quoted(id_col)} {source.schema['id'].dataType.simpleString()}, "
                                  "runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_summary(found: DataFrame, *, id_col: str = "doc_id") -> DataFrame:
    """One compact row for each row of ``periodic_runs``.

    ``start, length, period`` and ``exponent_milli`` (thousandths of periods)
    describe the run with the most periods, ties by start and period; they are
    null without a run. The digests are of all runs and of the collapsed text.
    """
    def most(run: Column) -> Column:
        return F.struct((run["length"] / run["period"]).alias("periods"), (-run["start"]).alias("before"),
                        (-run["period"]).alias("shorter"), run.alias("run"))

    lines = F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    best = F.array_max(F.transform("runs", most))["run"]
    return (found.select(F.col(quoted(id_col)), F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
                         F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                         F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .select(F.col(quoted(id_col)), "n_runs", "best.start", "best.length", "best.period",
                    F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))
