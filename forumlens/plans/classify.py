"""Top-tag classifier: predict from a question body whether it carries a top-10 training tag.

Three models share one preparation:

* **labels** — the ten most frequent lower-cased training tags (ties by tag);
  a training question is labelled 1 when any of its lower-cased tags is one.
* **clean body** — the body split at single spaces, keeping only plain words.
* **models** — TF-IDF with least squares, hashed term counts with logistic
  regression, and the logistic model tuned by 5-fold cross-validation.

Features and models are fitted on training questions only. Everything runs as
Spark ML stages or DataFrame aggregations; only fitted models and the four
grid metrics live on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer, ElementwiseProduct, HashingTF, IDF, Normalizer, RegexTokenizer, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.functions.columns import clean_body
from forumlens.plans.dump import Dump
from forumlens.sources.shared import fresh_folder, kept, written

TOP_K = 10
NUM_FEATURES = 262_144
MIN_DF = 0.01
MAX_DF = 0.98
TERM_PATTERN = "[\\p{L}\\p{N}_]{2,}"
THRESHOLD = 0.5
FOLDS = 5
TUNING_REPORT = "num_features int, reg_param double, mean_auc double, is_best boolean"
GRID_FEATURES = (100, 1000)
GRID_REG = (0.1, 0.01)


@dataclass
class Prepared:
    """Labelled training questions and unlabelled test questions with clean bodies."""

    train: DataFrame  # id, clean_body, label
    test: DataFrame  # id, clean_body
    top: DataFrame  # tag, n, rank


def top_training_tags(train: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent lower-cased tags over training tag lists, every occurrence counting."""
    counts = train.select(F.explode(F.transform("tag_list", F.lower)).alias("tag")).groupBy("tag").agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.orderBy(F.desc("n"), "tag").limit(k).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("n"), "tag"))
    )


def label_by_tags(questions: DataFrame, top: DataFrame) -> DataFrame:
    """Adds ``label`` (1 when a lower-cased tag is among ``top``), keeping every question.

    Written as an equi-join of exploded tags with the (at most ten) top tags,
    so no question meets more than its own tags.
    """
    hits = (
        questions.select("id", F.explode(F.transform("tag_list", F.lower)).alias("tag"))
        .join(F.broadcast(top.select("tag")), "tag")
        .select("id")
        .distinct()
        .withColumn("label", F.lit(1))
    )
    return questions.join(hits, "id", "left").withColumn("label", F.coalesce(F.col("label"), F.lit(0)).cast("int"))


def prepare(tagged: DataFrame) -> Prepared:
    """Training and test questions from the classifier extracts."""
    questions = tagged.where((F.col("post_type_id") == 1) & F.col("body").isNotNull())
    train = questions.where((F.col("split") == "train") & F.col("tags").isNotNull())
    test = questions.where(F.col("split") == "test")
    top = top_training_tags(train)
    labelled = label_by_tags(train, top).select("id", clean_body(F.col("body")).alias("clean_body"), "label", "tag_list")
    return Prepared(
        train=labelled,
        test=test.select("id", clean_body(F.col("body")).alias("clean_body"), "tag_list"),
        top=top,
    )


def _questions(spark: SparkSession, root: str) -> Prepared:
    return prepare(Dump(spark, root).tagged(["post_type_id", "body", "tags"]))


def _prepared(spark: SparkSession, root: str) -> Prepared:
    """Prepared questions, those for training as a written table: every fitting pass and fold reads them again."""
    prep = _questions(spark, root)
    return Prepared(train=kept(prep.train, "training-questions"), test=prep.test, top=prep.top)


def _unlearned(prep: Prepared) -> DataFrame | None:
    """Label 0 for every test question when there is nothing to learn from, else None."""
    return prep.test.select("id", F.lit(0).alias("prediction")).orderBy("id") if prep.train.isEmpty() else None


def top_tag_labels_job(spark: SparkSession, root: str) -> DataFrame:
    """Each training question with label 1 when it carries one of the ten top training tags."""
    return _questions(spark, root).train.select("id", "label")


def clean_bodies_job(spark: SparkSession, root: str) -> DataFrame:
    """Each question of both splits with its body reduced to plain words."""
    tagged = Dump(spark, root).tagged(["body"]).where(F.col("body").isNotNull())
    return tagged.select("split", "id", clean_body(F.col("body")).alias("clean_body"))


# -- TF-IDF and least squares ---------------------------------------------------------

def term_tokenizer() -> RegexTokenizer:
    return RegexTokenizer(inputCol="clean_body", outputCol="terms", pattern=TERM_PATTERN, gaps=False, toLowercase=True, minTokenLength=2)


def term_document_counts(train: DataFrame) -> tuple[DataFrame, int]:
    """(vocabulary with document counts, number of training documents)."""
    terms = term_tokenizer().transform(train)
    n_docs = train.count()
    df = terms.select(F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("df")
    )
    vocab = df.where((F.col("df") >= F.lit(MIN_DF * n_docs)) & (F.col("df") <= F.lit(MAX_DF * n_docs)))
    return vocab.select("term", "df"), n_docs


def body_term_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """The training vocabulary: terms in 1% to 98% of training bodies, with document counts."""
    vocab, _ = term_document_counts(_questions(spark, root).train)
    return vocab


def body_tfidf_job(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF weight per (split, question, vocabulary term), each document of unit length.

    idf = ln((1 + n) / (1 + df)) + 1 over the n training documents. The
    vocabulary is bounded by the document-frequency floor (at most
    1 / MIN_DF terms per average document length), so it is broadcast.
    """
    prep = _prepared(spark, root)
    vocab, n_docs = term_document_counts(prep.train)
    idf = vocab.select("term", (F.log(F.lit(1.0 + n_docs) / (1 + F.col("df"))) + 1).alias("idf"))
    docs = prep.train.select(F.lit("train").alias("split"), "id", "clean_body").unionByName(
        prep.test.select(F.lit("test").alias("split"), "id", "clean_body")
    )
    tf = (
        term_tokenizer().transform(docs)
        .select("split", "id", F.explode("terms").alias("term"))
        .groupBy("split", "id", "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )
    weighted = tf.join(F.broadcast(idf), "term").withColumn("w", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("split", "id")))
    return weighted.select("split", "id", "term", (F.col("w") / norm).alias("weight"))


def tfidf_pipeline() -> Pipeline:
    """Terms, counts over the 1%-98% vocabulary, smoothed IDF plus one, L2 rows, then least squares."""
    return Pipeline(stages=[
        term_tokenizer(),
        CountVectorizer(inputCol="terms", outputCol="counts", minDF=MIN_DF, maxDF=MAX_DF, vocabSize=1 << 30),
        IDF(inputCol="counts", outputCol="idf_raw"),
    ])


def fit_tfidf_linear(train: DataFrame) -> tuple[PipelineModel, ElementwiseProduct, Normalizer, object]:
    """Fits the TF-IDF features and the least-squares model on training data only."""
    feats = tfidf_pipeline().fit(train)
    idf_model = feats.stages[-1]
    # Spark's IDF is ln((m + 1) / (df + 1)); the smoothed form used here adds 1.
    scale = ElementwiseProduct(inputCol="counts", outputCol="weighted",
                               scalingVec=DenseVector([x + 1.0 for x in idf_model.idf.toArray()]))
    norm = Normalizer(inputCol="weighted", outputCol="features", p=2.0)
    rows = norm.transform(scale.transform(feats.transform(train)))
    lr = LinearRegression(featuresCol="features", labelCol="label", regParam=0.0, fitIntercept=True,
                          standardization=False, solver="auto")
    model = lr.fit(rows.withColumn("label", F.col("label").cast("double")))
    return feats, scale, norm, model


def score_tfidf_linear(fitted, questions: DataFrame) -> DataFrame:
    feats, scale, norm, model = fitted
    return model.transform(norm.transform(scale.transform(feats.transform(questions))))


def top_tag_tfidf_linear_job(spark: SparkSession, root: str) -> DataFrame:
    """Predicted top-tag label per test question from TF-IDF and least squares, by id."""
    prep = _prepared(spark, root)
    if (unlearned := _unlearned(prep)) is not None:
        return unlearned
    scored = score_tfidf_linear(fit_tfidf_linear(prep.train), prep.test)
    return scored.select("id", (F.col("prediction") > THRESHOLD).cast("int").alias("prediction")).orderBy("id")


# -- hashed counts and logistic regression ------------------------------------------------

def hashing_stages(num_features: int = NUM_FEATURES) -> list:
    return [
        Tokenizer(inputCol="clean_body", outputCol="tokens"),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features),
    ]


def sparse_entries(df: DataFrame, vector_col: str) -> DataFrame:
    """Adds ``_indices`` and ``_values`` arrays read from a sparse ML vector column."""
    vector = F.unwrap_udt(vector_col)
    return df.withColumns({"_indices": vector["indices"], "_values": vector["values"]})


def hashed_term_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Token count per (split, question, hash bucket): the logistic model's features."""
    prep = _questions(spark, root)
    docs = prep.train.select(F.lit("train").alias("split"), "id", "clean_body").unionByName(
        prep.test.select(F.lit("test").alias("split"), "id", "clean_body")
    )
    hashed = Pipeline(stages=hashing_stages()).fit(docs).transform(docs)
    entries = sparse_entries(hashed, "features")
    return entries.select("split", "id", F.explode(F.arrays_zip("_indices", "_values")).alias("e")).select(
        "split", "id", F.col("e._indices").alias("bucket"), F.col("e._values").cast("bigint").alias("n")
    )


def logistic_pipeline(max_iter: int = 10, reg: float = 0.001, num_features: int = NUM_FEATURES) -> Pipeline:
    return Pipeline(stages=[
        *hashing_stages(num_features),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg,
                           elasticNetParam=0.0, threshold=THRESHOLD),
    ])


def _as_double_label(train: DataFrame) -> DataFrame:
    return train.withColumn("label", F.col("label").cast("double"))


def top_tag_logistic_job(spark: SparkSession, root: str) -> DataFrame:
    """Predicted top-tag label per test question from hashed counts and logistic regression."""
    prep = _prepared(spark, root)
    if (unlearned := _unlearned(prep)) is not None:
        return unlearned
    model = logistic_pipeline().fit(_as_double_label(prep.train))
    return model.transform(prep.test).select("id", F.col("prediction").cast("int").alias("prediction")).orderBy("id")


def fold_of(id_col) -> F.Column:
    """Fold of a question, fixed by its Id so that folds never depend on partitioning."""
    return F.pmod(F.xxhash64(id_col), F.lit(FOLDS)).cast("int")


def tune_logistic(train: DataFrame, parallelism: int | None = None):
    """Cross-validates the logistic pipeline over the 2 x 2 grid; returns the fitted validator model."""
    hashing, lr = HashingTF(inputCol="tokens", outputCol="features"), LogisticRegression(maxIter=10, threshold=THRESHOLD)
    pipeline = Pipeline(stages=[Tokenizer(inputCol="clean_body", outputCol="tokens"), hashing, lr])
    grid = ParamGridBuilder().addGrid(hashing.numFeatures, list(GRID_FEATURES)).addGrid(lr.regParam, list(GRID_REG)).build()
    evaluator = BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0)
    parallelism = parallelism or min(len(grid) * FOLDS, train.sparkSession.sparkContext.defaultParallelism)
    cv = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator, numFolds=FOLDS,
                        foldCol="fold", parallelism=parallelism)
    data = _as_double_label(train).withColumn("fold", fold_of(F.col("id")))
    return cv.fit(data), grid, hashing, lr


def tuning_report(spark: SparkSession, cv_model, grid, hashing, lr) -> DataFrame:
    metrics = list(cv_model.avgMetrics)
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
    rows = [(int(p[hashing.numFeatures]), float(p[lr.regParam]), float(m), i == best)
            for i, (p, m) in enumerate(zip(grid, metrics))]
    return spark.createDataFrame(rows, TUNING_REPORT)


def tuned_model(train: DataFrame, folder: str) -> tuple[PipelineModel, DataFrame]:
    """The cross-validated model and the score of every grid point, read from ``folder`` when saved there.

    Otherwise the model is fitted on ``train`` and both are saved there: first
    the model, then its scores, whose presence marks a complete fit. A fit that was
    stopped halfway needs a new folder.
    """
    spark = train.sparkSession
    model, scores = f"{folder.rstrip('/')}/model", f"{folder.rstrip('/')}/scores"
    if not written(spark, scores):
        cv_model, *grid = tune_logistic(train)
        cv_model.bestModel.write().save(model)
        tuning_report(spark, cv_model, *grid).coalesce(1).write.parquet(scores)
    return PipelineModel.load(model), spark.read.parquet(scores)


def tuning_report_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Mean cross-validated area under ROC per grid point, with the winner marked.

    Here and in the jobs below, ``folder`` names a fit that ``tuned_model`` keeps; a new one by default.
    Without training questions there is no row.
    """
    train = _prepared(spark, root).train
    if train.isEmpty():
        return spark.createDataFrame([], TUNING_REPORT)
    return tuned_model(train, folder or fresh_folder(spark, "tuned-classifier"))[1]


def top_tag_tuned_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Predicted top-tag label per test question from the cross-validated logistic model."""
    prep = _prepared(spark, root)
    if (unlearned := _unlearned(prep)) is not None:
        return unlearned
    model, _ = tuned_model(prep.train, folder or fresh_folder(spark, "tuned-classifier"))
    return model.transform(prep.test).select(
        "id", F.col("prediction").cast("int").alias("prediction")
    ).orderBy("id")


def _auc(scored: DataFrame, score_col: str) -> float:
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol="label", numBins=0)
    return float(evaluator.evaluate(scored.select(F.col(score_col).cast("double").alias(score_col),
                                                  F.col("label").cast("double").alias("label"))))


def holdout_auc_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Area under ROC of each classifier on the tagged test questions (ties count half); no row without any to learn from or test."""
    prep = _prepared(spark, root)
    test = kept(label_by_tags(prep.test.where(F.col("tag_list").isNotNull()), prep.top), "test-questions")
    if prep.train.isEmpty() or test.isEmpty():
        return spark.createDataFrame([], "model string, n_test bigint, n_positive bigint, auc double")
    counts = test.agg(F.count(F.lit(1)).alias("n_test"), F.sum("label").cast("bigint").alias("n_positive")).first()
    linear = score_tfidf_linear(fit_tfidf_linear(prep.train), test)
    logistic = logistic_pipeline().fit(_as_double_label(prep.train)).transform(test)
    model, _ = tuned_model(prep.train, folder or fresh_folder(spark, "tuned-classifier"))
    tuned = model.transform(test)
    prob1 = vector_to_array("probability")[1]
    rows = [
        ("linear", _auc(linear, "prediction")),
        ("logistic", _auc(logistic.withColumn("p1", prob1), "p1")),
        ("tuned", _auc(tuned.withColumn("p1", prob1), "p1")),
    ]
    return spark.createDataFrame(
        [(m, counts["n_test"], counts["n_positive"] or 0, a) for m, a in rows],
        "model string, n_test bigint, n_positive bigint, auc double",
    )
