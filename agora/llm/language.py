"""Language identification with a string kernel.

Two texts are as similar as the share of byte n-grams they have in common:
with G(x) the set of n-grams of 1 to 3 bytes present in x, the blended
spectrum kernel is k(x, y) = |G(x) & G(y)| / sqrt(|G(x)| |G(y)|).

Training draws a bounded sample of labelled texts, takes some of them as
landmarks and fits, for each language, a ridge regression of +1 (this
language) and -1 (another) on the Nystroem features k(x, landmarks). Scoring
is a product of matrices: the n-gram presence rows of a batch of texts times
the landmarks' presence columns times the fitted weights. The last two do not
depend on the text, so they are multiplied once.

The regression only tells the known languages apart. Whether a text is in one
of them at all shows in its mean kernel value with the chosen language's
landmarks, compared with what labelled texts of like length have.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.llm.arrow import quoted, slices
from agora.llm.hashing import distinct, lower_ascii

UNKNOWN = "und"
_CODES = (1 << 8) + (1 << 16) + (1 << 24)
_BATCH_BYTES, _BATCH_ROWS = 4 << 20, 256
_LETTER = regex.compile(r"\p{L}")


def _grams(text: str | None) -> np.ndarray:
    """Codes of the different n-grams of 1, 2 and 3 bytes in a text, A to Z as a to z."""
    data = lower_ascii(np.frombuffer((text or "").encode(), np.uint8)).astype(np.int32)
    pairs = (data[:-1] << 8) + data[1:]
    return distinct(np.concatenate([data, pairs + (1 << 8), (pairs[:-1] << 8) + data[2:] + (1 << 8) + (1 << 16)]))


@dataclass
class LanguageModel:
    """Languages, the n-grams that occur in landmarks, and the weight of each n-gram for each language.

    ``means`` has each language's mean landmark, and ``usual`` the mean kernel
    values that its texts have: points of n-gram count (log 2) and median value.
    """

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray
    means: np.ndarray
    usual: list[tuple[np.ndarray, np.ndarray]]

    @cached_property
    def _columns(self) -> np.ndarray:
        """The column of each n-gram, from 1; zeros take no memory where a whole stretch of n-grams is unknown."""
        columns = np.zeros(_CODES, np.int32)
        columns[self.grams] = np.arange(1, len(self.grams) + 1, dtype=np.int32)
        return columns

    def presence(self, texts: list[str | None]) -> np.ndarray:
        """A row for each text: 1 / sqrt(|G(text)|) for the n-grams present, else 0."""
        rows = np.zeros((len(texts), len(self.grams)), np.float32)
        for row, text in zip(rows, texts, strict=True):
            found = _grams(text)
            known = self._columns[found]
            row[known[known > 0] - 1] = 1 / np.sqrt(max(len(found), 1))
        return rows

    def scores(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """For each text and language, the regression's value and the likeness.

        The value is near 1 for the text's language and near -1 for others. The
        likeness is near 1 for a usual text of the language.
        """
        rows = self.presence(texts)
        # Every n-gram present has the same entry, which tells how many the text has.
        counts = -2 * np.log2(np.maximum(rows.max(axis=1, initial=0), 1e-6))
        usual = [np.interp(counts, *points) for points in self.usual]
        return rows @ self.weights, rows @ self.means / np.array(usual).reshape(len(self.languages), len(texts)).T


def _usual_values(texts: list[str], marks: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Median of the mean kernel value with ``marks`` by n-gram count, from whole texts and their beginnings."""
    mean = np.zeros(_CODES, np.float32)
    for found in map(_grams, marks):
        mean[found] += 1 / np.sqrt(max(len(found), 1)) / len(marks)
    sizes: dict[int, list[tuple[float, float]]] = {}
    for text in texts:
        for part in {text[:length] for length in (20, 40, 80, 160, 320, 640, len(text))}:
            if len(found := _grams(part)):
                count = np.log2(len(found))
                sizes.setdefault(int(count), []).append((count, mean[found].sum() / np.sqrt(len(found))))
    points = np.array([np.median(sizes[size], axis=0) for size in sorted(sizes)] or [(0.0, 1.0)])
    return points[:, 0], np.maximum(points[:, 1], 1e-6)


def train(labelled: DataFrame, *, text_col: str = "text", label_col: str = "lang", per_language: int = 400,
          landmarks: int = 60, ridge: float = 1e-3) -> LanguageModel:
    """Fit the model on at most ``per_language`` texts of each language, picked by a hash of the text.

    ``landmarks`` of them for each language span the Nystroem features. Rows
    without text or label are no examples. Without any example the model
    knows no language and predicts ``und``.
    """
    examples = labelled.select(F.col(text_col).alias("text"), F.col(label_col).alias("label")).dropna()
    order = Window.partitionBy("label").orderBy("key")
    picked = (examples.select("label", F.xxhash64("text").alias("key")).distinct()
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language))
    # The picked keys are per_language rows for each language, so every task can hold them.
    sample = (examples.withColumn("key", F.xxhash64("text")).join(F.broadcast(picked), ["label", "key"])
              .dropDuplicates(["label", "key"]).orderBy("label", "rank").select("label", "text", "rank").collect())
    languages = sorted({row.label for row in sample})
    marks = [row.text for row in sample if row.rank <= landmarks]
    grams = distinct(np.concatenate([np.empty(0, np.int32), *map(_grams, marks)]))
    nothing = np.zeros((len(grams), len(languages)), np.float32)
    model = LanguageModel(languages, grams, nothing, nothing, [])
    if not sample:
        return model
    marked = model.presence(marks)
    features = np.concatenate([model.presence([row.text for row in sample[at : at + 256]]) @ marked.T
                               for at in range(0, len(sample), 256)]).astype(np.float64)
    target = np.array([[1.0 if row.label == language else -1.0 for language in languages] for row in sample])
    within = (marked @ marked.T).astype(np.float64)
    penalty = ridge * len(sample) * (within + 1e-3 * np.eye(len(marks)))
    solved = np.linalg.solve(features.T @ features + penalty, features.T @ target)
    owners = np.array([[row.label == language for language in languages] for row in sample if row.rank <= landmarks])
    means = marked.T @ (owners / owners.sum(axis=0)).astype(np.float32)
    usual = [_usual_values([row.text for row in sample if row.label == language],
                           [row.text for row in sample if row.label == language and row.rank <= landmarks])
             for language in languages]
    return LanguageModel(languages, grams, (marked.T @ solved).astype(np.float32), means, usual)


def predict(docs: DataFrame, model: LanguageModel, *, id_col: str = "doc_id", text_col: str = "text",
            with_text: bool = False) -> DataFrame:
    """The language of every text: ``<id_col>, lang_pred, score, likeness``, and the text itself if ``with_text``.

    The score rises from 0 to 1 with the value of the chosen language's
    regression. The likeness is about 1 for usual texts of that language and
    falls towards 0 for languages that the model does not know. A null text and
    one without any letter get ``und`` and 0 for both.
    Whole texts count, whatever their length; equal texts get equal results.
    """
    fitted = LanguageModel(model.languages, model.grams, model.weights, model.means, model.usual)
    shared = docs.sparkSession.sparkContext.broadcast(fitted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.languages, UNKNOWN], object)
        for batch in slices(batches, "text", _BATCH_BYTES):
            for part in (batch.slice(at, _BATCH_ROWS) for at in range(0, batch.num_rows, _BATCH_ROWS)):
                texts = part.column("text").to_pylist()
                values, likeness = known.scores(texts)
                unknown = np.array([not (text and known.languages and _LETTER.search(text)) for text in texts], bool)
                best = np.where(unknown, -1, values.argmax(axis=1) if known.languages else -1)
                like = np.where(unknown, 0.0, likeness[np.arange(len(texts)), best] if known.languages else 0.0)
                top = np.where(unknown, -1.0, values.max(axis=1, initial=-1.0))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(names[best], pa.string()),
                     pa.array(np.clip((top + 1) / 2, 0, 1), pa.float64()), pa.array(like, pa.float64()),
                     *([part.column("text")] if with_text else [])],
                    [id_col, "lang_pred", "score", "likeness", *([text_col] if with_text else [])])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, f"{quoted(id_col)} {source.schema['id'].dataType.simpleString()}, "
                                  "lang_pred string, score double, likeness double"
                                  + (f", {quoted(text_col)} string" if with_text else ""))
