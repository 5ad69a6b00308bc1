"""Finding licence notices with a word n-gram classifier, inside the JVM throughout.

A paragraph's pairs and triples of words are the sparse features of a multinomial logistic
regression over licence families and an unknown class. The probability from which a family is
believed is calibrated on examples kept out of the fit, and a family is named only if its standard
notices share word triples with the paragraph. A title or identifier of one or two words has no
triple and counts as a whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .licence_texts import NOTICES, OTHER_TEXTS, SHORT_FORMS, SHORT_NAMES

UNKNOWN = "unknown"
MIN_TRIPLES = 2
WINDOW = 14
TELLING = 5
ABBREVIATIONS = ("0bsd", "agpl", "bsd", "cc", "cc0", "epl", "gnu", "gpl", "isc", "lgpl", "mit", "mpl", "nc", "nd", "spdx", "zlib")


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def runs(tokens: Column, width: int) -> Column:
    """Every run of ``width`` words."""
    starts = F.when(F.size(tokens) >= width, F.sequence(F.lit(1), F.size(tokens) - width + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: F.array_join(F.slice(tokens, at, width), " "))


def triples(tokens: Column) -> Column:
    """The distinct triples of words; a shorter text is one run with its ends marked.

    The marks tell the name "CC BY" from the longer ones that begin with it.
    """
    return F.when(F.size(tokens) >= 3, F.array_distinct(runs(tokens, 3))).otherwise(
        F.array(F.concat(F.lit("^ "), F.array_join(tokens, " "), F.lit(" $"))))


def grams(tokens: Column) -> Column:
    """The features of a paragraph: its distinct pairs and triples of words, or its only word."""
    return F.array_distinct(F.concat(runs(tokens, 2), triples(tokens)))


def telling(word: Column) -> Column:
    """Words that a feature must contain at least one of: five letters or more, or a licence's short name."""
    return (F.length(word) >= TELLING) | word.isin(*ABBREVIATIONS)


@dataclass(frozen=True)
class LicenceModel:
    """The fitted classifier with its vocabulary, class names and the probability from which it is believed."""

    vectors: CountVectorizerModel
    regression: LogisticRegressionModel
    names: list[str]
    telling_words: list[str]
    believed: float

    def classify(self, paragraphs: DataFrame) -> DataFrame:
        """Add ``family`` and ``probability`` to rows with a ``grams`` column.

        A paragraph that is more likely a licence than not gets its likeliest family, however
        the families share the chances.
        """
        scored = self.regression.transform(self.vectors.transform(paragraphs)).withColumn("chances", vector_to_array("chances"))
        families = F.slice("chances", 1, len(self.names) - 1)
        likeliest = F.element_at(F.array(*map(F.lit, self.names)), F.array_position(families, F.array_max(families)).cast("int"))
        return scored.withColumn("probability", F.array_max(families)).withColumn(
            "family", F.when(F.element_at("chances", -1) < 0.5, likeliest).otherwise(F.lit(UNKNOWN))).drop(
            "features", "chances", "raw", "prediction")


def _templates() -> list[tuple[str, str]]:
    """(family, text) of all standard notices and short forms."""
    return [(name, text) for name, notices in NOTICES.items() for text in notices] + [
        (family, form.format(name)) for family, names in SHORT_NAMES.items() for name in names for form in SHORT_FORMS]


def _examples(spark: SparkSession) -> DataFrame:
    """Whole notices and all their windows of words, with their class; one window in five is for calibration.

    Licences, other texts, and a text without any of the words weigh the same in total, so a
    paragraph is taken for a licence only by what it says.
    """
    texts = _templates() + [(UNKNOWN, text) for text in (*OTHER_TEXTS, "")]
    rows = spark.createDataFrame(texts, "family string, text string").coalesce(1)
    tokens = rows.select("family", words(F.col("text")).alias("tokens"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("tokens") - WINDOW + 1, F.lit(1)))
    windows = tokens.select("family", F.explode(starts).alias("at"), "tokens").select(
        "family", F.slice("tokens", F.col("at"), WINDOW).alias("tokens"), F.lit(False).alias("whole"))
    known = tokens.withColumn("whole", F.lit(True)).union(windows).groupBy("family", "tokens").agg(F.max("whole").alias("whole"))
    side = Window.partitionBy(F.col("family") == UNKNOWN, F.size("tokens") == 0)
    return known.coalesce(1).select(
        "family", "tokens", grams(F.col("tokens")).alias("grams"), (F.lit(1000.0) / F.count("*").over(side)).alias("weight"),
        (~F.col("whole") & (F.pmod(F.hash("tokens"), F.lit(5)) == 0)).alias("held"))


def train(spark: SparkSession) -> LicenceModel:
    """Fit on the standard notices and on other sentences with the same words; the examples have a fixed size."""
    names = [*NOTICES, UNKNOWN]
    index = F.array_position(F.array(*map(F.lit, names)), F.col("family")) - 1
    examples = _examples(spark).withColumn("label", index.cast("double")).cache()
    known = [r.word for r in examples.where(F.col("family") != UNKNOWN).select(F.explode("tokens").alias("word"))
             .distinct().where(telling(F.col("word"))).orderBy("word").collect()]
    marked = F.arrays_overlap(F.split("gram", " "), F.array(*map(F.lit, known)))
    vocabulary = [r.gram for r in examples.select(F.explode("grams").alias("gram")).distinct().where(marked)
                  .orderBy("gram").collect()]
    vectors = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="grams", outputCol="features")
    regression = LogisticRegression(featuresCol="features", labelCol="label", probabilityCol="chances", rawPredictionCol="raw",
                                    family="multinomial", weightCol="weight", regParam=0.002, maxIter=40)
    model = regression.fit(vectors.transform(examples.where(~F.col("held"))))
    fitted = LicenceModel(vectors, model, names, known, 0.0)
    wrong = fitted.classify(examples.where("held")).select(
        F.max(F.when(F.col("family") != F.element_at(F.array(*map(F.lit, names)), F.col("label").cast("int") + 1),
                     F.col("probability")))).first()[0]
    examples.unpersist()
    return LicenceModel(vectors, model, names, known, min(0.8, max(0.4, wrong or 0.0)))


def find_licences(docs: DataFrame) -> DataFrame:
    """Paragraphs that hold a licence notice.

    Returns ``doc_id``, ``paragraph`` (line number from 0), ``licence``, ``probability`` and
    ``shared_triples``. ``licence`` is ``unknown`` where the classifier sees a licence but is not
    sure of the family, or the family's notices do not confirm it. Documents without notices, null
    and empty texts have no rows; repeated rows are reported again.

    A paragraph without any telling word has no features and cannot be a licence, so only the
    others reach the classifier. "MIT" alone on a line is a notice, but "mit" is a German word.
    """
    spark = docs.sparkSession
    model = train(spark)
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "line"))
    # Exploding a one-element array makes Spark split each line once rather than for every use of its words.
    tokens = lines.select("doc_id", "paragraph", "line", F.explode(F.array(words(F.col("line")))).alias("tokens")).where(
        F.arrays_overlap("tokens", F.array(*map(F.lit, model.telling_words)))
        & ~((F.size("tokens") == 1) & F.col("line").rlike("[Mm]it")))
    features = tokens.select("doc_id", "paragraph", "tokens", F.explode(F.array(grams(F.col("tokens")))).alias("grams"))
    scored = model.classify(features).where(F.col("family") != UNKNOWN).withColumn("own", triples(F.col("tokens")))
    templates = spark.createDataFrame(_templates(), "family string, text string").groupBy("family").agg(
        F.flatten(F.collect_set(triples(words(F.col("text"))))).alias("triples"))
    compared = scored.join(F.broadcast(templates), "family").withColumn(
        "shared_triples", F.size(F.array_intersect("own", "triples")))
    confirmed = F.col("shared_triples") >= F.least(F.lit(MIN_TRIPLES), F.size("own"))
    sure = (F.col("probability") >= model.believed) & confirmed
    licence = F.when(sure, F.col("family")).otherwise(F.lit(UNKNOWN)).alias("licence")
    return compared.select("doc_id", "paragraph", licence, "probability", "shared_triples")


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_licences(read_table(spark, data_dir, "documents"))
