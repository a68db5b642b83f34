"""Toxicity scores from gradient-boosted trees over dense features, calibrated.

A lexicon of word beginnings is learned from labelled texts.  A text's features are how densely
it uses the lexicon, how near second-person words its hits are, and its rates of capitals,
punctuation and obfuscated spellings.  Boosted trees score the features, and isotonic regression
on rows the trees didn't see turns the score into a probability.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toxtrend.llm.common import text_or_empty

# Most labelled rows the model is fitted on, and the part of them, in tenths, kept for calibration.
TRAINING_ROWS, CALIBRATION_TENTHS = 20_000, 3

# Lengths of the word beginnings in the lexicon, its most entries, and what an entry needs:
# toxic texts that hold it, and the log of how much likelier toxic texts are to hold it.
BEGINNINGS, LEXICON_SIZE, LEAST_TEXTS, LEAST_LOG_ODDS = (4, 5, 6, 8), 2_000, 5, 2.0

# Second-person words in the four languages, and how many words away from them counts as near.
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros".split())
NEAR_WORDS = 5

# Digits and signs that stand for letters in obfuscated spellings.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
WORDS = re.compile(r"[^\W_]+")
DISGUISED = re.compile(r"[^\W\d_]+[0-9@$!*]+[^\W\d_]+[\w@$!*]*")
CAPITALS, PUNCTUATION = string.ascii_uppercase.encode(), string.punctuation.encode()

FEATURES = ("hits_per_word", "hits", "distinct_hits", "near_second_person", "capitals", "punctuation", "obfuscated", "obfuscated_hits")


def features(text: str, lexicon: frozenset[str], shortest: frozenset[str]) -> list[float]:
    """The values of ``FEATURES`` for a whole text; all zero if it is empty.

    ``shortest`` has the first ``BEGINNINGS[0]`` letters of each lexicon entry, for a quick first test.
    """
    if not text:
        return [0.0] * len(FEATURES)
    lower = text.lower()
    words = WORDS.findall(lower)

    def listed(word: str) -> bool:
        return any(word[:n] in lexicon for n in BEGINNINGS)
    hits = [i for i, w in enumerate(words) if w[:BEGINNINGS[0]] in shortest and listed(w)]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR_WORDS):i + NEAR_WORDS + 1]) for i in hits)
    disguised = DISGUISED.findall(lower)
    data, n = text.encode("utf-8", "surrogatepass"), max(1, len(words))
    return [len(hits) / n, float(len(hits)), float(len({words[i][:BEGINNINGS[-1]] for i in hits})), near / n,
            1 - len(data.translate(None, CAPITALS)) / len(data), 1 - len(data.translate(None, PUNCTUATION)) / len(data),
            len(disguised) / n, float(sum(listed(w.translate(DISGUISES)) for w in disguised))]


def with_features(docs: DataFrame, lexicon: list[str], *kept: str) -> DataFrame:
    """doc_id, the columns ``kept`` and ``features`` (a vector) of every document."""
    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, shortest = frozenset(lexicon), frozenset(entry[:BEGINNINGS[0]] for entry in lexicon)
        for rows in batches:
            values = pa.array([features(t.as_py() or "", entries, shortest) for t in rows.column(0)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*rows.columns[1:], values], [*rows.schema.names[1:], "features"])
    rows = docs.select("text", "doc_id", *kept)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[1:])
    return rows.mapInArrow(rated, f"{schema}, features array<double>").withColumn("features", array_to_vector("features"))


def learned_lexicon(labelled: DataFrame) -> list[str]:
    """Word beginnings that mark toxic texts, at most ``LEXICON_SIZE``; ``labelled`` has text and toxic."""
    totals = labelled.agg(F.sum("toxic"), F.count("*")).first()
    toxic, all_texts = totals[0] or 0, totals[1]
    words = F.array_distinct(F.regexp_extract_all(F.lower(text_or_empty()), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    starts = F.array_distinct(F.flatten(F.transform(words, lambda w: F.array(
        *[F.substring(w, 1, n) for n in BEGINNINGS]))))
    in_toxic, in_all = F.col("in_toxic"), F.col("in_all")
    odds = F.log((in_toxic + 0.5) / F.lit(toxic + 1.0)) - F.log((in_all - in_toxic + 0.5) / F.lit(all_texts - toxic + 1.0))
    found = (labelled.select("toxic", F.explode(starts).alias("start")).where(F.length("start") >= BEGINNINGS[0])
             .groupBy("start").agg(F.sum("toxic").alias("in_toxic"), F.count("*").alias("in_all"))
             .where((in_toxic >= LEAST_TEXTS) & (odds > LEAST_LOG_ODDS))
             .orderBy((odds * in_toxic).desc(), "start").limit(LEXICON_SIZE))
    return [r["start"] for r in found.collect()]


@dataclass
class ToxicityModel:
    lexicon: list[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float  # of toxic rows; the score of every text if there was nothing to tell labels apart by


def toxic_chance() -> Column:
    return vector_to_array("probability")[1]


def fit_toxicity(docs: DataFrame, labels: DataFrame, folder: str, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` rows of ``labels`` (doc_id, toxic), picked by a hash of the id.

    Labels that are NULL are left out; of repeated ones the largest counts.  ``folder`` (shared)
    gets the labelled texts and their features.
    """
    spark = docs.sparkSession
    picked = (labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").write.parquet(f"{folder}/labelled")
    labelled = spark.read.parquet(f"{folder}/labelled")
    held = F.pmod(F.xxhash64(F.lit("held"), "doc_id"), F.lit(10)) < CALIBRATION_TENTHS
    lexicon = learned_lexicon(labelled.where(~held))
    with_features(labelled, lexicon, "toxic").withColumn("label", F.col("toxic").cast("double")).write.parquet(f"{folder}/features")
    rated = spark.read.parquet(f"{folder}/features").coalesce(4)
    share = rated.agg(F.avg("label")).first()[0] or 0.0
    if rated.where(~held).select("label").distinct().count() < 2 or not rated.where(held).limit(1).count():
        return ToxicityModel(lexicon, None, None, share)
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=1).fit(rated.where(~held))
    judged = trees.transform(rated.where(held)).select("label", toxic_chance().alias("chance"))
    return ToxicityModel(lexicon, trees, IsotonicRegression(featuresCol="chance").fit(judged), share)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and ``score`` (0 to 1, higher: likelier toxic) of every document; NULL texts are empty."""
    rated = with_features(docs, model.lexicon)
    if model.trees is None:
        return rated.select("doc_id", F.lit(float(model.share)).alias("score"))
    chance = model.trees.transform(rated).select("doc_id", toxic_chance().alias("chance"))
    calibrated = model.calibration.setFeaturesCol("chance").setPredictionCol("score").transform(chance)
    return calibrated.select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))
