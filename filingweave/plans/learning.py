"""Learned classifiers: person or company from a name, and a company's industry
from its product list and business scope.

Both are Spark ML pipelines. Features are built with built-in column
functions (characters, character pairs, name endings and lengths; product
names, their endings and scope items) and hashed into a fixed-width sparse
vector, so the feature space never grows with the data and nothing is
collected to the driver; training and scoring are distributed. Held-out rows are chosen by a hash of the key, never used
for training, and scored with the rest.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, NGram, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPANY, PERSON = "company", "person"
# Widths of the hashed feature vectors.
NAME_FEATURES = 1 << 16
INDUSTRY_FEATURES = 1 << 14
# Rows whose key's md5 starts with one of these hex digits are held out.
HELD_OUT_DIGITS = ("0", "1", "2", "3")


def held_out(key: Column) -> Column:
    """True for the quarter of keys set aside for testing (first md5 hex digit 0-3)."""
    return F.substring(F.md5(key), 1, 1).isin(list(HELD_OUT_DIGITS))


def characters(text: Column) -> Column:
    """The text as an array of its characters (code points)."""
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _name_tokens(name: Column) -> Column:
    chars = characters(name)
    n = F.char_length(name)
    extras = F.array(
        F.concat(F.lit("$end1:"), F.substring(name, -1, 1)),
        F.concat(F.lit("$end2:"), F.substring(name, -2, 2)),
        F.concat(F.lit("$start:"), F.substring(name, 1, 1)),
        F.concat(F.lit("$chars:"), F.least(n, F.lit(30)).cast("string")),
        F.concat(F.lit("$bytes:"), F.least(F.octet_length(name), F.lit(60)).cast("string")),
        F.concat(F.lit("$latin:"), name.rlike("[A-Za-z]").cast("string")),
        F.concat(F.lit("$space:"), name.contains(" ").cast("string")),
    )
    return F.concat(chars, extras)


def entity_kind_model() -> Pipeline:
    """Character unigrams and bigrams plus name-shape tokens, then logistic regression."""
    return Pipeline(stages=[
        NGram(n=2, inputCol="chars", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(tokens, pairs) AS all_tokens FROM __THIS__"),
        HashingTF(inputCol="all_tokens", outputCol="features", numFeatures=NAME_FEATURES),
        LogisticRegression(featuresCol="features", labelCol="is_company", maxIter=30,
                           regParam=1e-3),
    ])


def _name_frame(df: DataFrame) -> DataFrame:
    return df.withColumn("tokens", _name_tokens(F.col("name"))).withColumn(
        "chars", characters(F.col("name")))


def learn_entity_kind(graph_nodes: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Tell person names from company names, trained on earlier graph nodes.

    Labelled names are the distinct ``(name, label)`` pairs of company and
    person nodes. Held-out names are scored as ``split='test'`` with their
    label as ``truth``; every distinct cleaned counterparty name is scored as
    ``split='apply'``. ``score`` is the estimated probability of a company.
    """
    labelled = graph_nodes.filter(F.col("label").isin(COMPANY, PERSON)).select(
        "name", F.col("label").alias("truth")).distinct()
    labelled = labelled.withColumn("_test", held_out(F.col("name")))
    train = _name_frame(labelled.filter(~F.col("_test"))).withColumn(
        "is_company", (F.col("truth") == COMPANY).cast("double"))
    model = entity_kind_model().fit(train)
    test = labelled.filter(F.col("_test")).select("name", F.lit("test").alias("split"), "truth")
    apply = cleaned.select(F.col("mc").alias("name")).distinct().select(
        "name", F.lit("apply").alias("split"), F.lit(None).cast("string").alias("truth"))
    scored = model.transform(_name_frame(test.unionByName(apply)))
    score = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "name", "split", "truth",
        F.when(score >= 0.5, F.lit(COMPANY)).otherwise(F.lit(PERSON)).alias("kind"),
        score.alias("score"),
    )


def _industry_tokens(sheet: DataFrame) -> DataFrame:
    """Tokens of the product list and the business scope.

    A product counts as a whole and by its last one to three characters, which
    mostly name the kind of product; a scope counts by its distinct items.
    """
    def items(text: str, separator: str) -> Column:
        parts = F.split(F.coalesce(F.rtrim(F.col(text), F.lit("。")), F.lit("")), separator)
        return F.array_distinct(F.filter(parts, lambda part: part != ""))

    products = F.flatten(F.transform(items("zycp", "、"), lambda p: F.array(
        F.concat(F.lit("$product:"), p),
        *(F.concat(F.lit(f"$end{n}:"), F.substring(p, -n, n)) for n in (1, 2, 3)),
    )))
    scope = F.transform(items("jyfw", "；"), lambda x: F.concat(F.lit("$scope:"), x))
    return sheet.withColumn("tokens", F.concat(products, scope))


def industry_model() -> Pipeline:
    """Hashed tokens, weighted down where most companies share them, then multinomial naive Bayes."""
    return Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="counts", numFeatures=INDUSTRY_FEATURES),
        IDF(inputCol="counts", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label_index", smoothing=1.0,
                   modelType="multinomial"),
    ])


def infer_missing_industry(current: DataFrame) -> DataFrame:
    """Predict a company's top-level industry from its product list and business scope.

    Many activities in a scope are boilerplate of all industries; their weight
    is low. A company without products is judged by its scope alone.

    Labelled rows have a two-level ``hymc`` (a ``-`` and not ``--``); the
    label is the part before the first ``-``. Held-out labelled rows are
    scored as ``split='test'``; rows whose ``hymc`` is null or ``--`` as
    ``split='apply'``. ``predicted`` is always a label seen in training.
    """
    hymc = F.col("hymc")
    rows = current.select("gpdm", "zycp", "jyfw", "hymc")
    labelled = rows.filter(hymc.contains("-") & (hymc != "--")).withColumn(
        "label", F.substring_index(hymc, "-", 1)).withColumn("_test", held_out(F.col("gpdm")))
    train = labelled.filter(~F.col("_test"))
    indexer = StringIndexer(inputCol="label", outputCol="label_index").fit(train)
    model = industry_model().fit(_industry_tokens(indexer.transform(train)))
    labels = indexer.labelsArray[0]
    test = labelled.filter(F.col("_test")).select(
        "gpdm", "zycp", "jyfw", F.lit("test").alias("split"), F.col("label").alias("truth"))
    apply = rows.filter(hymc.isNull() | (hymc == "--")).select(
        "gpdm", "zycp", "jyfw", F.lit("apply").alias("split"), F.lit(None).cast("string").alias("truth"))
    scored = model.transform(_industry_tokens(test.unionByName(apply)))
    named = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels).transform(scored)
    return named.select("gpdm", "split", "truth", "predicted")
