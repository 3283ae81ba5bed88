"""Selecting documents by a graded quality that is learnt from rated ones.

Ratings are graded: a document that is good and harmless has grade 2, one that fails
in one respect 1, one that fails in both 0. An ordinal regression on hashed words and
their beginnings learns one weight for each and two thresholds. Beginnings catch
inflected forms of a word that were never rated; longer ones and whole words tell
apart words that begin alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from turnwise.llm.ordinal import SPARSITY, OrdinalModel, fit, tells_grades
from turnwise.llm.tables import keep, slices
from turnwise.llm.words import word_start_hashes

# Characters of each beginning; None stands for the whole word.
STARTS = (4, 5, 6, 7, 8, None)
TOP_GRADE = 2
SLICE_BYTES = 1 << 20
_BUCKETS = 1 << 20


def train_grades(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, max_entries: int = 8_000_000) -> OrdinalModel | None:
    """Learn grades from about ``max_rows`` rated documents, chosen evenly by id.

    ``labels`` has doc_id, quality and toxic (0 or 1); of several ratings of a document
    the worst counts, and rows with a null are left out. None is returned when the ratings
    hold fewer than two grades.

    Spark counts the words, and the driver gets only those that can tell grades apart: of
    all texts together ``max_entries`` at most, those first whose texts' grades differ most
    from the rest. So its memory does not grow with the length of texts.
    """
    rated = labels.dropna(subset=["doc_id", "quality", "toxic"]).groupBy("doc_id").agg((F.min("quality") + 1 - F.max("toxic")).alias("grade"))
    share = min(1.0, max_rows / max(1, rated.count()))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(_BUCKETS)) < int(share * _BUCKETS)
    texts = docs.select("doc_id", "text").where(chosen).join(rated.where(chosen), "doc_id").select("grade", _features()("text").alias("features"))
    texts = keep(texts, "rated-words")
    sizes = {row["grade"]: row["count"] for row in texts.groupBy("grade").count().collect()}
    if len(sizes) < 2:
        return None
    count, top = sum(sizes.values()), sizes[max(sizes)]
    seen = texts.select("grade", F.explode("features").alias("feature")).groupBy("feature")
    seen = seen.agg(F.count("*").alias("seen"), F.count_if(F.col("grade") == max(sizes)).alias("top")).where(tells_grades(F.col("seen"), F.col("top"), count, top))
    apart = F.abs(F.col("top") - F.col("seen") * (top / count))
    # A kept word is in more than SPARSITY * count texts, which bounds how many can be kept.
    words = seen.orderBy(apart.desc(), "feature").limit(int(max_entries / max(1, SPARSITY * count))).toArrow()
    fits = np.cumsum(words.column("seen").to_numpy()) <= max_entries
    known = np.sort(words.column("feature").to_numpy()[fits])
    rows = texts.select("grade", _among(known)("features").alias("places")).toArrow()
    runs = [np.frombuffer(run.as_buffer(), dtype=np.int32) for run in rows.column("places")]
    features = known.view(np.uint32)[np.concatenate(runs)]
    return fit(features, np.concatenate(([0], np.cumsum([len(run) for run in runs]))), rows.column("grade").to_numpy())


def grade_documents(docs: DataFrame, model: OrdinalModel | None) -> DataFrame:
    """``docs`` with expected_grade (0 to 2) and top_probability, that of grade 2.

    Other columns stay; ones of these two names are replaced. Null and empty texts get
    the grade of a text about which nothing is known. Without a model both are null.
    """
    if model is None:
        return docs.withColumns({"expected_grade": F.lit(None).cast("double"), "top_probability": F.lit(None).cast("double")})
    names = [c for c in docs.columns if c not in ("expected_grade", "top_probability")]
    graded = docs.select(*names, _grader(model)("text").alias("expected_grade"))
    return graded.select(*names, "expected_grade.expected_grade", "expected_grade.top_probability")


def select_documents(docs: DataFrame, labels: DataFrame, least_probability: float = 0.6) -> DataFrame:
    """The documents that are of the top grade with at least the given probability.

    All are kept when the ratings are too few to learn from.
    """
    graded = grade_documents(docs, train_grades(docs, labels))
    return graded.where(F.col("top_probability").isNull() | (F.col("top_probability") >= least_probability))


def _starts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = word_start_hashes(texts, STARTS)
    return (np.stack(hashes, axis=1).ravel() >> np.uint64(32)).astype(np.uint32), offsets * len(STARTS)


def _parts(texts: pa.Array):
    for part in slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text", SLICE_BYTES):
        yield part.column("text")


def _features():
    @F.arrow_udf("array<int>")
    def features(texts: pa.Array) -> pa.Array:
        found = []
        for part in _parts(texts):
            starts, offsets = _starts(part)
            found += [np.unique(starts[a:b]).view(np.int32) for a, b in zip(offsets[:-1], offsets[1:])]
        return pa.array(found, pa.list_(pa.int32()))

    return features


def _among(known: np.ndarray):
    """Places in ``known``, which is sorted, of the features that it holds."""

    @F.arrow_udf("binary")
    def places(features: pa.Array) -> pa.Array:
        found = []
        for run in features:
            run = run.values.to_numpy()
            at = np.minimum(np.searchsorted(known, run), max(0, len(known) - 1)).astype(np.int32)
            found.append(at[known[at] == run].tobytes() if len(known) else b"")
        return pa.array(found, pa.binary())

    return places


def _grader(model: OrdinalModel):
    names = ("expected_grade", "top_probability")

    @F.arrow_udf(StructType([StructField(n, DoubleType()) for n in names]))
    def grader(texts: pa.Array) -> pa.Array:
        tails = [model.tails(model.positions(*_starts(part))) for part in _parts(texts)]
        tails = np.concatenate(tails) if tails else np.zeros((0, TOP_GRADE))
        return pa.StructArray.from_arrays([pa.array(tails.sum(axis=1)), pa.array(tails[:, -1])], names=list(names))

    return grader
