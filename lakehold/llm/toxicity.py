"""Toxicity scores: boosted trees over a few dense features of a text, calibrated to probabilities.

Insults are inflected, spelt with signs and differ by language, so besides a short list of common
ones the model has a lexicon that it learns from labelled texts: word beginnings that hardly ever
occur outside toxic texts. The labelled rows are dealt into three parts, for the lexicon, the trees
and the calibration, so that none of them is fitted to words that an earlier one has learnt by heart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehold.llm.text_arrays import Texts, slices
from lakehold.workspace import new_run_dir

#: Texts that score at least this count as toxic.
TOXIC = 0.3
#: Labelled rows that the model is fitted on at most; further ones are left out by a hash of their id.
TRAINING_ROWS = 20_000
#: Entries of the learned lexicon at most, and what each needs: so many toxic texts, and so many
#: times the rate in other texts.
LEXICON_SIZE = 2000
LEAST_TEXTS = 3
LEAST_ODDS = 20.0
#: Bytes of a word's beginning that can be an entry.
BEGINNINGS = (4, 5, 6, 8)

INSULTS = "idiot moron stupid loser pathetic worthless scum trash disgusting clown dumb ugly hate kill bitch bastard"
SECOND_PERSON = "you your you're yourself du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted vosotros"
#: Signs that stand in for letters.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
FEATURES = [
    "learned entries per word", "learned entries", "insults per word", "insults", "entries near a second person",
    "capital letters", "words in capitals", "exclamation and question marks", "other signs", "words with signs inside",
    "words",
]
NEAR = 5


def _table(pairs: dict[str, str]) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    for sign, letter in pairs.items():
        table[ord(sign)] = ord(letter)
    return table


def _kinds(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[ord(c) for c in characters]] = True
    return table


_PLAIN = _table(LOOKALIKES)
_UPPER, _LOWER = _kinds("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _kinds("abcdefghijklmnopqrstuvwxyz")
_SHOUT, _SIGNS = _kinds("!?"), _kinds("#*$%&|<>@^~=+_\\/0123456789")


def _entries(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length in BEGINNINGS, the words that are as long, and hashes of their beginnings."""
    for size in BEGINNINGS:
        long = np.flatnonzero(texts.ends - texts.starts >= size)
        yield long, texts.hashes(texts.starts[long], texts.starts[long] + size)


def _hashes_of(words: str) -> np.ndarray:
    return np.unique(Texts(pa.array([words]), lower=True).hashes())


def _spelt_out(texts: pa.Array) -> Texts:
    """The words in lower case, with look-alike signs as letters, and without signs around them."""
    found = Texts(texts, lower=True)
    # An exclamation mark stands for a letter within a word only.
    found.trim(_LOWER | _kinds("".join(LOOKALIKES).replace("!", "")) | (np.arange(256) >= 128))
    found.data = _PLAIN[found.data]
    return found


def _features(texts: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """A row of FEATURES for every text; all are 0 for an empty one."""
    raw, plain = Texts(texts), _spelt_out(texts)
    rows, row = len(texts), raw.row_of_words()
    learned = np.zeros(len(row), bool)
    for words, hashes in _entries(plain):
        learned[words[np.isin(hashes, lexicon)]] = True
    whole = plain.hashes()
    insults = np.isin(whole, _hashes_of(INSULTS))
    persons = np.flatnonzero(np.isin(whole, _hashes_of(SECOND_PERSON)))
    bad = np.flatnonzero(learned | insults)
    near = np.zeros(len(bad), bool)
    if len(persons):
        after = np.searchsorted(persons, bad)
        for found in (persons[np.minimum(after, len(persons) - 1)], persons[np.maximum(after - 1, 0)]):
            near |= (np.abs(found - bad) <= NEAR) & (row[found] == row[bad])

    def bytes_of(kind: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(kind[raw.data], dtype=np.int64)])

    def in_texts(sums: np.ndarray) -> np.ndarray:
        return sums[raw.offsets[1:]] - sums[raw.offsets[:-1]]

    def in_words(sums: np.ndarray) -> np.ndarray:
        return sums[raw.ends] - sums[raw.starts]

    def count(words: np.ndarray) -> np.ndarray:
        return np.bincount(row[words], minlength=rows)

    upper, lower, shout, signs = map(bytes_of, (_UPPER, _LOWER, _SHOUT, _SIGNS))
    total = np.diff(raw.first)
    words, size = np.maximum(total, 1), np.maximum(np.diff(raw.offsets), 1)
    letters = np.maximum(in_texts(upper) + in_texts(lower), 1)
    capitals = (in_words(upper) >= 3) & (in_words(lower) == 0)
    odd = (in_words(signs) > 0) & (in_words(lower) + in_words(upper) > 0)
    return np.column_stack(
        [
            count(learned) / words, np.log1p(count(learned)), count(insults) / words, np.log1p(count(insults)),
            np.bincount(row[bad[near]], minlength=rows) / words, in_texts(upper) / letters, count(capitals) / words,
            in_texts(shout) / size, in_texts(signs) / size, count(odd) / words, np.log1p(total),
        ]
    )


def text_features(docs: DataFrame, lexicon: np.ndarray, id_column: str, text_column: str, *kept: str) -> DataFrame:
    """The id column, `kept` columns and `features`, an array of FEATURES, of every row."""
    columns = [F.col(f"`{id_column}`"), F.col(f"`{text_column}`").cast("string"), *kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = _features(batch.column(1), lexicon)
            lists = pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), *batch.columns[2:], lists], [id_column, *kept, "features"])

    schema = docs.select(f"`{id_column}`", *kept).withColumn("features", F.array(F.lit(0.0))).schema
    return docs.select(*columns).mapInArrow(run, schema)


def _learned_lexicon(labelled: DataFrame) -> np.ndarray:
    """Hashes of word beginnings that tell toxic texts from others, counted once a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            texts = _spelt_out(batch.column(0))
            row = texts.row_of_words()
            parts = [np.column_stack([row[words].astype(np.uint64), hashes]) for words, hashes in _entries(texts)]
            found = np.unique(np.concatenate(parts), axis=0) if parts else np.empty((0, 2), np.uint64)
            toxic = batch.column(1).to_numpy(zero_copy_only=False)[found[:, 0].astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 1].astype(np.int64)), pa.array(toxic)], ["entry", "toxic"])

    toxic, others = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    odds = ((F.col("bad") + 0.1) / (toxic or 1)) / ((F.col("good") + 0.1) / (others or 1))
    counted = labelled.select("text", "toxic").mapInArrow(run, "entry bigint, toxic int").groupBy("entry")
    counted = counted.agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    counted = counted.where((F.col("bad") >= LEAST_TEXTS) & (odds >= LEAST_ODDS))
    entries = counted.orderBy(F.desc("bad"), "good", "entry").limit(LEXICON_SIZE).select("entry").collect()
    return np.unique(np.array([entry for (entry,) in entries], np.int64).astype(np.uint64))


@dataclass
class ToxicityModel:
    """A fitted model; without labelled texts of both kinds, the trees are missing and all texts score `rate`."""

    lexicon: np.ndarray
    rate: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """Every row's id and `score`, from 0 to 1: the probability of being toxic. Null texts count as empty."""
        if self.trees is None:
            return docs.select(f"`{id_column}`", F.lit(self.rate).alias("score"))
        return self._scored(text_features(docs, self.lexicon, id_column, text_column)).select(id_column, "score")

    def _scored(self, features: DataFrame) -> DataFrame:
        found = self.raw(features)
        if self.calibration is None:
            return found.withColumn("score", F.col("raw"))
        # Calibration gives whole ranges one value; a thousandth of the trees' own score orders them.
        score = F.col("calibrated") * 0.999 + F.col("raw") * 0.001
        return self.calibration.transform(found).withColumn("score", F.greatest(F.lit(0.0), F.least(F.lit(1.0), score)))

    def without_toxic(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """The rows of `docs` that score below TOXIC, with all their columns; texts aren't shuffled for it."""
        if self.trees is None:
            return docs if self.rate < TOXIC else docs.limit(0)
        row = F.struct(*[f"`{name}`" for name in docs.columns]).alias("row")
        packed = docs.select(F.col(f"`{text_column}`").alias("text"), row)
        scored = self._scored(text_features(packed.withColumn("id", F.lit(0)), self.lexicon, "id", "text", "row"))
        return scored.where(F.col("score") < TOXIC).select("row.*")

    def raw(self, features: DataFrame) -> DataFrame:
        scored = self.trees.transform(features.withColumn("features", array_to_vector("features")))
        scored = scored.withColumn("raw", vector_to_array("probability")[1])
        return scored.drop("features", "rawPrediction", "probability", "prediction")


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model to `labels` (doc_id, toxic 0 or 1) of `docs` (doc_id, text).

    Rows with a null label or id are left out. At most TRAINING_ROWS labels are used.
    """
    spark = docs.sparkSession
    labels = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int"))
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    part = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(10)).cast("int").alias("part")
    path = new_run_dir(spark, "toxicity")
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "toxic", part)
    labelled.write.parquet(path)
    labelled = spark.read.parquet(path)
    parts = {"lexicon": F.col("part") < 5, "trees": F.col("part").between(5, 7), "calibration": F.col("part") > 7}
    seen = {(r["part"], r["toxic"]) for r in labelled.select("part", "toxic").distinct().collect()}
    rate = labelled.agg(F.avg("toxic")).first()[0] or 0.0
    if len({toxic for _, toxic in seen}) < 2:
        return ToxicityModel(np.empty(0, np.uint64), float(rate))
    lexicon = _learned_lexicon(labelled.where(parts["lexicon"]))
    features = text_features(labelled, lexicon, "doc_id", "text", "toxic", "part").repartition(4, "doc_id").persist()
    own = {toxic for part, toxic in seen if 5 <= part <= 7}
    fitted = features.where(parts["trees"]) if len(own) == 2 else features
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, seed=1)
    model = ToxicityModel(lexicon, float(rate))
    model.trees = trees.fit(fitted.withColumn("features", array_to_vector("features")))
    held = model.raw(features.where(parts["calibration"]))
    if len({toxic for part, toxic in seen if part > 7}) == 2:
        isotonic = IsotonicRegression(labelCol="toxic", featuresCol="raw", predictionCol="calibrated")
        model.calibration = isotonic.fit(held)
    features.unpersist()
    return model


def is_held_out(doc_id="doc_id"):
    """Whether a document's label is kept for measuring the model and never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_corpus(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a model to the labels that aren't held out, and score every document."""
    scored = fit_toxicity(docs, labels.where(~is_held_out())).score(docs)
    predicted = (F.col("score") >= TOXIC).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
