"""Predicts from a user's first hundred days whether the user will still post after them.

A user is a veteran who posts 100 to 150 days after joining. What is used to predict
it was all known on day 100: when the account was made, and when its posts and comments
were. Scores, reputation and counts that go on changing are left out.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions.columns import SECONDS_PER_DAY, elapsed_seconds
from forumlens.plans.cohorts import WINDOW_END_DAYS, WINDOW_START_DAYS, acts_since_joining, veteran_flags
from forumlens.plans.dump import Dump
from forumlens.sources.shared import fresh_folder, kept, written

#: Day after the last one that the dumps cover: users need a whole window before it.
END = "2016-06-01"
#: One user in so many, by Id, is set aside for testing.
TEST_SHARE = 5
KINDS = ("question", "answer", "other", "comment")
#: The first days are looked at in stretches that grow with age; each ends before the given day.
STRETCHES = (1, 7, 30, 60, 80, 90, 100)
FEATURES = (
    *(f"{kind}s" for kind in KINDS), *(f"until_day_{day}" for day in STRETCHES), "active_days", "quiet_days", "joined_month", "silent",
)


def early_activity(accounts: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """``user_id``, ``kind`` and ``day`` (since joining) of what each account did in its first hundred days.

    ``accounts`` has ``user_id`` and ``joined``. Of the acts dated before the account,
    one of each kind counts, on the first day.
    """
    kind = F.when(F.col("post_type_id") == 1, "question").when(F.col("post_type_id") == 2, "answer").otherwise("other")
    acts = posts.select(F.col("owner_user_id").alias("user_id"), "creation_date", kind.alias("kind")).union(
        comments.select("user_id", "creation_date", F.lit("comment"))
    ).where(F.col("user_id").isNotNull() & F.col("creation_date").isNotNull())

    after = acts_since_joining(accounts, acts, WINDOW_START_DAYS)
    first = acts.groupBy("user_id", "kind").agg(F.min("creation_date").alias("creation_date")).join(accounts, "user_id").where(
        elapsed_seconds(F.col("joined"), F.col("creation_date")) < 0)
    return after.select("user_id", "kind", F.floor(F.col("seconds") / SECONDS_PER_DAY).alias("day")).union(
        first.select("user_id", "kind", F.lit(0).cast("long"))
    )


def known_by_day_100(accounts: DataFrame, activity: DataFrame) -> DataFrame:
    """One row of ``FEATURES`` for each account, also for those that did nothing."""
    day, none = F.col("day"), F.lit(0)
    counts = [F.count_if(F.col("kind") == kind).alias(f"{kind}s") for kind in KINDS]
    per_day = activity.groupBy("user_id", "day").agg(*counts)  # few rows for each user, however busy
    total = sum((F.col(f"{kind}s") for kind in KINDS), none)
    per_user = per_day.withColumn("n", total).groupBy("user_id").agg(
        *(F.sum(f"{kind}s").alias(f"{kind}s") for kind in KINDS),
        *(F.sum(F.when((day >= start) & (day < end), F.col("n"))).alias(f"until_day_{end}") for start, end in zip((0, *STRETCHES), STRETCHES)),
        F.count(none).alias("active_days"), (WINDOW_START_DAYS - F.max("day")).alias("quiet_days"),
    )
    grown = [c for c in FEATURES if c not in ("quiet_days", "joined_month", "silent")]
    return accounts.join(per_user, "user_id", "left").select(
        "user_id", *(F.log1p(F.coalesce(c, none)).alias(c) for c in grown),
        F.coalesce("quiet_days", F.lit(WINDOW_START_DAYS)).cast("double").alias("quiet_days"),
        F.months_between("joined", F.lit("2008-01-01").cast("timestamp_ntz")).alias("joined_month"),
        F.col("active_days").isNull().cast("double").alias("silent"),
    )


def veteran_model(train: DataFrame, folder: str) -> PipelineModel:
    """The model fitted on ``train`` (``FEATURES`` and ``label``), read from ``folder`` when saved there."""
    if not written(train.sparkSession, f"{folder.rstrip('/')}/metadata"):
        stages = [
            VectorAssembler(inputCols=list(FEATURES), outputCol="known"), StandardScaler(inputCol="known", outputCol="features"),
            LogisticRegression(regParam=0.01, maxIter=50),
        ]
        Pipeline(stages=stages).fit(train).write().save(folder)
    return PipelineModel.load(folder)


def predict_veterans_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """For every user of the test set: whether they became a veteran, and how likely it looked on day 100.

    ``folder`` keeps the fitted model for scoring new users; a new one by default. A
    model needs veterans and others to learn from; without both, everyone gets the share
    of veterans among the users learned from.
    """
    dump = Dump(spark, root)
    posts = kept(dump.posts(["owner_user_id", "creation_date", "post_type_id"]), "owned-posts")
    users = kept(dump.users(["creation_date"]), "accounts")
    age = elapsed_seconds(F.col("creation_date"), F.lit(END).cast("timestamp_ntz"))
    users = users.where(age >= WINDOW_END_DAYS * SECONDS_PER_DAY)
    accounts = users.select(F.col("id").alias("user_id"), F.col("creation_date").alias("joined"))
    activity = early_activity(accounts, posts, dump.comments(["user_id", "creation_date"]))
    flags = veteran_flags(posts, users).select("user_id", "is_veteran")
    rows = kept(known_by_day_100(accounts, activity).join(flags, "user_id", "left").withColumn(
        "label", F.coalesce("is_veteran", F.lit(0)).cast("double")), "veteran-features")
    for_test = F.pmod("user_id", F.lit(TEST_SHARE)) == 0
    train, test = rows.where(~for_test), rows.where(for_test)
    share = train.agg(F.avg("label")).first()[0] or 0.0
    if share in (0.0, 1.0):
        return test.select("user_id", F.col("label").cast("int").alias("is_veteran"), F.lit(float(share)).alias("probability"))
    scored = veteran_model(train, folder or fresh_folder(spark, "veteran-model")).transform(test)
    return scored.select("user_id", F.col("label").cast("int").alias("is_veteran"), vector_to_array("probability")[1].alias("probability"))
