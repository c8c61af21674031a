"""Quality rules: fixed limits first, then robust multivariate outliers.

Every text gets a few counts. Texts that are too short or mostly repeat
themselves fail outright. The others are compared with their own kind: for
each language and source, the minimum covariance determinant method finds the
half of the texts whose statistics lie closest together, and a text
is rejected when its Mahalanobis distance from that core is far beyond what
the core's spread explains. Outliers cannot shift the estimate that judges them
while they are fewer than half.

All steps are column expressions and grouped sums, which Spark combines before
each shuffle; a source with a third of all rows is as cheap as many small ones.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.llm.storage import saved

_SPACE = r"[\x20\x09-\x0D]"
#: The statistics compared, and the least standard deviation assumed for each:
#: in many groups most texts have no symbol or repeated line at all.
_MEASURES = {
    "ln(greatest(word_chars, 1) / greatest(n_words, 1))": 0.1,
    "ln(1 + 10 * n_symbols / greatest(n_words, 1))": 0.3,
    "n_repeat_words / greatest(n_words, 1)": 0.1,
    "ln(1 + 10 * n_dup_lines / greatest(n_words, 1))": 0.3,
}
_N = len(_MEASURES)
#: The chi-square distribution with a degree of freedom for each statistic: its median, and what 99.9 % lie below.
_MEDIAN, CUTOFF = 3.357, 18.467
_PAIRS = list(combinations_with_replacement(range(_N), 2))


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` (long); a null text has zeros.

    Words are runs without ASCII white space and ``word_chars`` their
    characters. ``n_symbols`` counts ``#*$%&|<>``. ``n_dup_lines`` counts
    lines with a word that equal an earlier line. ``n_repeat_words`` counts
    the words inside three-word windows that the text has twice or more.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words, sorted_windows, starts = F.col("_words"), F.col("_windows"), F.col("_starts")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def window(word: Column, at: Column) -> Column:
        return F.struct(F.xxhash64(word, F.get(words, at + 1), F.get(words, at + 2)).alias("hash"), at.alias("at"))

    def repeated(entry: Column, at: Column) -> Column:
        return (F.coalesce(F.get(sorted_windows, at - 1)["hash"] == entry["hash"], F.lit(False))
                | F.coalesce(F.get(sorted_windows, at + 1)["hash"] == entry["hash"], F.lit(False)))

    covered = F.transform(starts, lambda start, at: F.least(
        F.lit(3), F.coalesce(F.get(starts, at + 1) - start, F.lit(3))))
    return (
        docs.withColumn("_words", F.array_remove(F.split(text, _SPACE), ""))
        .withColumn("_lines", lines)
        .withColumn("_windows", F.sort_array(F.transform(
            F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))), window)))
        .withColumn("_starts", F.sort_array(F.transform(
            F.filter(sorted_windows, repeated), lambda entry: entry["at"])))
        .withColumns({
            "n_words": F.size(words).cast("long"),
            "word_chars": F.length(F.array_join(words, "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.aggregate(covered, F.lit(0), lambda total, part: total + part).cast("long"),
        })
        .drop("_words", "_lines", "_windows", "_starts")
    )


def _centre(rows: DataFrame, groups: list[str]) -> DataFrame:
    """Each group's means ``m_i`` and the Cholesky factor ``l_i_j`` of its covariances."""
    floors = list(_MEASURES.values())
    out = rows.groupBy(*groups).agg(
        *(F.avg(f"x_{i}").alias(f"m_{i}") for i in range(_N)),
        *((F.covar_pop(f"x_{i}", f"x_{j}") + F.lit(floors[i] ** 2 if i == j else 0.0)).alias(f"c_{i}_{j}")
          for i, j in _PAIRS))
    for j, i in _PAIRS:
        rest = F.col(f"c_{j}_{i}")
        for k in range(j):
            rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
        out = out.withColumn(f"l_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"l_{j}_{j}"))
    return saved(out.drop(*(f"c_{i}_{j}" for i, j in _PAIRS)), "outlier-centres")


def _same_group(left: DataFrame, right: DataFrame, groups: list[str]) -> DataFrame:
    """Join on the group columns, null equal to null, and keep the left side's."""
    right = right.withColumnsRenamed({name: f"_{name}" for name in groups})
    match = F.lit(True)
    for name in groups:
        match = match & left[name].eqNullSafe(right[f"_{name}"])
    return left.join(right, match, "left").drop(*(f"_{name}" for name in groups))


def _start(rows: DataFrame, groups: list[str]) -> DataFrame:
    """Each group's medians and median deviations, in the columns of ``_centre``; equal outliers hardly move them."""
    medians = saved(rows.groupBy(*groups).agg(
        *(F.percentile_approx(f"x_{i}", 0.5, 10_000).alias(f"m_{i}") for i in range(_N))), "outlier-medians")
    # 1.4826 median deviations are one standard deviation of a normal distribution.
    spreads = _same_group(rows, medians, groups).groupBy(*groups).agg(*(
        F.greatest(1.4826 * F.percentile_approx(F.abs(F.col(f"x_{i}") - F.col(f"m_{i}")), 0.5, 10_000), F.lit(floor))
        .alias(f"l_{i}_{i}") for i, floor in enumerate(_MEASURES.values())))
    return saved(_same_group(medians, spreads, groups).withColumns(
        {f"l_{i}_{j}": F.lit(0.0) for j, i in _PAIRS if i != j}), "outlier-centres")


def _shrinks(centres: DataFrame, last: DataFrame, groups: list[str]) -> bool:
    """Whether any group's core has become denser."""
    volume = sum((F.ln(f"l_{i}_{i}") for i in range(1, _N)), F.ln("l_0_0"))
    both = _same_group(centres.select(*groups, volume.alias("volume")),
                       last.select(*groups, volume.alias("last")), groups)
    return not both.where(F.col("last") - F.col("volume") > 1e-3).isEmpty()


def _with_distance(rows: DataFrame, centres: DataFrame, groups: list[str]) -> DataFrame:
    """Add the squared Mahalanobis distance of every row from its group's centre."""
    out = _same_group(rows, centres, groups)
    for i in range(_N):
        rest = F.col(f"x_{i}") - F.col(f"m_{i}")
        for j in range(i):
            rest = rest - F.col(f"l_{i}_{j}") * F.col(f"y_{j}")
        out = out.withColumn(f"y_{i}", rest / F.col(f"l_{i}_{i}"))
    return out.select(*rows.columns, sum((F.col(f"y_{i}") ** 2 for i in range(1, _N)), F.col("y_0") ** 2).alias("d2"))


def _concentrated(rows: DataFrame, centres: DataFrame, groups: list[str]) -> DataFrame:
    """The centres of each group's nearer half."""
    near = _with_distance(rows, centres, groups)
    limits = near.groupBy(*groups).agg(F.percentile_approx("d2", 0.5, 10_000).alias("limit"))
    return _centre(_same_group(near, limits, groups).where(F.col("d2") <= F.col("limit")), groups)


def quality_verdicts(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                     group_cols: tuple[str, ...] = ("lang", "source"), cutoff: float = CUTOFF,
                     min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Counts and verdict of every text: the id, the five counts, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` marks texts with fewer than ``min_words`` words or more
    than ``max_repeat_percent`` percent repeated ones. The others form the
    groups; null group values make a group of their own. Starting from a
    group's medians, concentration steps keep the half of the texts nearest to
    the estimate and estimate anew, until no core gets denser. ``distance`` is
    the squared Mahalanobis distance, scaled down where the group's median one
    is above that of normal texts, and texts beyond ``cutoff`` are not kept. A
    group of equal texts rejects none of them: each statistic has a least
    spread. Rows are judged one by one, so repeated ids stay repeated.
    """
    groups = [f"_group_{at}" for at in range(len(group_cols))]
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    source = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"),
                         *(F.col(name).alias(group) for name, group in zip(group_cols, groups, strict=True)))
    stats = saved(text_statistics(source, "_text").select("_id", *groups, *counts), "text-statistics")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    measured = stats.where(~failed).select(
        "_id", *groups, *(F.expr(value).alias(f"x_{i}") for i, value in enumerate(_MEASURES)))
    centres, last = _concentrated(measured, _start(measured, groups), groups), None
    while last is None or _shrinks(centres, last, groups):
        last, centres = centres, _concentrated(measured, centres, groups)
    near = _with_distance(measured, centres, groups)
    middles = near.groupBy(*groups).agg((F.percentile_approx("d2", 0.5, 10_000) / _MEDIAN).alias("middle"))
    scales = saved(_same_group(centres, middles, groups), "outlier-scales")
    judged = stats.withColumns({f"x_{i}": F.expr(value) for i, value in enumerate(_MEASURES)})
    judged = _with_distance(judged, scales.drop("middle"), groups)
    judged = _same_group(judged, scales.select(*groups, "middle"), groups)
    return judged.select(
        F.col("_id").alias(id_col), *counts, failed.alias("base_failed"),
        F.when(~failed, F.col("d2") / F.greatest("middle", F.lit(1.0))).alias("distance"),
    ).withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= cutoff, F.lit(True)))
