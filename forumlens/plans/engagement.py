"""Engagement analyses: favorites against score, answer shares, time to first question.

Each public ``*_job(spark, root)`` reads the line tables under ``root``; the
functions they call take typed DataFrames, so other callers can feed tables
from anywhere. Aggregations always run before joins, so joins see at most one
row per user on each side and hot owners are collapsed by partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.functions.columns import SECONDS_PER_DAY, elapsed_seconds, month_of, whole_days
from forumlens.operators.ranking import positions_within
from forumlens.plans.dump import Dump

STATS = ("stats",)
#: When the last dump was delivered: questions without an answer had waited until then.
END = "2016-06-01"


# -- favorites against score ------------------------------------------------------

def score_by_favorites(posts: DataFrame, k: int = 50) -> DataFrame:
    """Mean score per favorite count, for the ``k`` smallest favorite counts present.

    Posts lacking either attribute are left out: an absent count is not zero.
    """
    return (
        posts.where(F.col("favorite_count").isNotNull() & F.col("score").isNotNull())
        .groupBy("favorite_count")
        .agg(F.avg("score").alias("avg_score"), F.count(F.lit(1)).alias("n_posts"))
        .orderBy("favorite_count")
        .limit(k)
    )


def favorites_score_job(spark: SparkSession, root: str) -> DataFrame:
    """Average score for each of the 50 lowest favorite counts over current stats posts."""
    posts = Dump(spark, root, STATS).posts(["favorite_count", "score"])
    return score_by_favorites(posts)


# -- answer shares ----------------------------------------------------------------

def answer_counts(posts: DataFrame) -> DataFrame:
    """Per owner: answers, questions and the share of answers among them."""
    counted = (
        posts.where(F.col("owner_user_id").isNotNull() & F.col("post_type_id").isin(1, 2))
        .groupBy(F.col("owner_user_id").alias("user_id"))
        .agg(
            F.count_if(F.col("post_type_id") == 2).alias("answers"),
            F.count_if(F.col("post_type_id") == 1).alias("questions"),
        )
    )
    return counted.withColumn(
        "fraction", F.col("answers").cast("double") / (F.col("answers") + F.col("questions"))
    )


def answer_fractions_job(spark: SparkSession, root: str) -> DataFrame:
    """Per owner of all sites, answers, questions and the answer share."""
    return answer_counts(Dump(spark, root).posts(["owner_user_id", "post_type_id"]))


def overall_fractions(users: DataFrame, counts: DataFrame) -> DataFrame:
    """Per site of the users: mean of user shares, pooled share and number of users."""
    joined = users.select(F.col("id").alias("user_id"), "site").join(counts, "user_id")
    return joined.groupBy("site").agg(
        F.avg("fraction").alias("mean_fraction"),
        (F.sum("answers") / (F.sum("answers") + F.sum("questions"))).cast("double").alias("pooled_fraction"),
        F.count(F.lit(1)).alias("n_users"),
    )


def overall_answer_fraction_job(spark: SparkSession, root: str) -> DataFrame:
    dump = Dump(spark, root)
    counts = answer_counts(dump.posts(["owner_user_id", "post_type_id"]))
    return overall_fractions(dump.users(["id"]), counts)


def top_by_reputation(users: DataFrame, n: int) -> DataFrame:
    """The ``n`` users with the highest integer reputation, ties by smaller Id, with their rank."""
    ranked = users.where(F.col("reputation").isNotNull()).orderBy(F.desc("reputation"), "id").limit(n)
    w = Window.orderBy(F.desc("reputation"), "id")
    # The window runs over at most n rows that the limit already gathered.
    return ranked.withColumn("rank", F.row_number().over(w))


def answer_share(posts: DataFrame, users: DataFrame, n: int = 99) -> DataFrame:
    """Answer share of the ``n`` top-reputation users, then the mean share over all users."""
    top = top_by_reputation(users, n).select(F.col("id").alias("user_id"), "rank")
    counts = answer_counts(posts)
    # The ranked side holds at most n rows, so it is broadcast.
    per_user = F.broadcast(top).join(counts, "user_id", "left").select(
        "user_id", "fraction", F.lit(False).alias("is_overall"), F.col("rank").alias("_order")
    )
    known = users.select(F.col("id").alias("user_id")).join(counts, "user_id")
    overall = known.agg(F.avg("fraction").alias("fraction")).select(
        F.lit(-1).cast("bigint").alias("user_id"), "fraction", F.lit(True).alias("is_overall"),
        F.lit(n + 1).alias("_order"),
    )
    return per_user.unionByName(overall).orderBy("_order").drop("_order")


def answer_share_job(spark: SparkSession, root: str) -> DataFrame:
    """Answer share of the 99 highest-reputation stats users, plus the overall row."""
    dump = Dump(spark, root, STATS)
    return answer_share(dump.posts(["owner_user_id", "post_type_id"]), dump.users(["reputation"]))


def top_users_by_reputation_job(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The ``n`` users of each site with the highest reputation."""
    users = Dump(spark, root).users(["reputation", "display_name"]).where(F.col("reputation").isNotNull())
    w = Window.partitionBy("site").orderBy(F.desc("reputation"), "id")
    return (
        users.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("site", "rank", F.col("id").alias("user_id"), "reputation", "display_name")
    )


# -- first questions --------------------------------------------------------------

def first_question_times(questions: DataFrame) -> DataFrame:
    """Each owner's earliest question time and number of questions."""
    return (
        questions.where(F.col("owner_user_id").isNotNull() & F.col("creation_date").isNotNull())
        .groupBy("owner_user_id")
        .agg(F.min("creation_date").alias("first_question_at"), F.count(F.lit(1)).alias("n_questions"))
    )


def first_question_times_job(spark: SparkSession, root: str) -> DataFrame:
    return first_question_times(Dump(spark, root).questions(["owner_user_id", "creation_date"]))


def first_questions(questions: DataFrame, ties: str = "all") -> DataFrame:
    """Questions whose time equals their owner's earliest.

    With ``ties="all"`` tied questions all stay; ``ties="one"`` keeps the one
    with the smallest Id. ``rank() = 1`` and ``row_number() = 1`` both let Spark
    drop later questions map-side before the shuffle.
    """
    if ties == "all":
        w = Window.partitionBy("owner_user_id").orderBy("creation_date")
        ranking = F.rank().over(w)
    elif ties == "one":
        w = Window.partitionBy("owner_user_id").orderBy("creation_date", "id")
        ranking = F.row_number().over(w)
    else:
        raise ValueError(f"unknown ties {ties!r}")
    return (
        questions.where(F.col("owner_user_id").isNotNull() & F.col("creation_date").isNotNull())
        .withColumn("_rank", ranking)
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def first_question_rows_job(spark: SparkSession, root: str) -> DataFrame:
    cols = ["owner_user_id", "creation_date", "score", "view_count", "answer_count", "favorite_count"]
    firsts = first_questions(Dump(spark, root).questions(cols))
    return firsts.select(F.col("id").alias("post_id"), *cols)


def days_to_first_question(posts: DataFrame, users: DataFrame, n: int = 100, rounding: str = "floor") -> DataFrame:
    """Whole days from account creation to first question, for the top-``n`` users who asked."""
    firsts = first_question_times(posts.where(F.col("post_type_id") == 1))
    accounts = users.where(F.col("reputation").isNotNull() & F.col("creation_date").isNotNull())
    joined = accounts.join(firsts, accounts["id"] == firsts["owner_user_id"])
    days = whole_days(elapsed_seconds(F.col("creation_date"), F.col("first_question_at")), rounding)
    return (
        joined.select(F.col("id").alias("user_id"), "reputation", days.alias("days"))
        .orderBy(F.desc("reputation"), "user_id")
        .limit(n)
    )


def days_to_first_question_job(spark: SparkSession, root: str) -> DataFrame:
    dump = Dump(spark, root, STATS)
    return days_to_first_question(
        dump.posts(["owner_user_id", "post_type_id", "creation_date"]),
        dump.users(["reputation", "creation_date"]),
    )


def reputation_band_answer_share_job(spark: SparkSession, root: str, bands: int = 10) -> DataFrame:
    """Answer share per reputation decile of each site's users.

    Positions are exact ranks within each site, computed without gathering a
    site in one task; the band of position p among n users is
    ``floor(bands * (p - 1) / n) + 1``.
    """
    dump = Dump(spark, root)
    users = dump.users(["reputation"]).where(F.col("reputation").isNotNull())
    counts = answer_counts(dump.posts(["owner_user_id", "post_type_id"]))
    placed = positions_within(users, ["site"], ["reputation", "id"]).withColumn(
        "band", (F.floor(F.lit(bands) * (F.col("position") - 1) / F.col("group_size")) + 1).cast("int")
    )
    with_counts = placed.join(counts, placed["id"] == counts["user_id"], "left")
    answers = F.coalesce(F.col("answers"), F.lit(0))
    questions = F.coalesce(F.col("questions"), F.lit(0))
    return with_counts.groupBy("site", "band").agg(
        F.count(F.lit(1)).alias("users"),
        F.min("reputation").alias("min_reputation"),
        F.max("reputation").alias("max_reputation"),
        F.sum(answers).alias("answers"),
        F.sum(questions).alias("questions"),
        F.try_divide(F.sum(answers).cast("double"), F.sum(answers) + F.sum(questions)).alias("pooled_fraction"),
        F.avg("fraction").alias("mean_fraction"),
    )


# -- answer timing ----------------------------------------------------------------

def first_answer_delay_job(spark: SparkSession, root: str) -> DataFrame:
    """Seconds from each question to its earliest answer (ties by smaller answer Id)."""
    posts = Dump(spark, root).posts(["post_type_id", "parent_id", "creation_date"])
    posts = posts.where(F.col("creation_date").isNotNull())
    answers = posts.where((F.col("post_type_id") == 2) & F.col("parent_id").isNotNull())
    w = Window.partitionBy("parent_id").orderBy("creation_date", "id")
    first = (
        answers.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(F.col("parent_id").alias("question_id"), F.col("id").alias("first_answer_id"),
                F.col("creation_date").alias("_answered"))
    )
    questions = posts.where(F.col("post_type_id") == 1).select(
        F.col("id").alias("question_id"), "site", F.col("creation_date").alias("_asked")
    )
    return questions.join(first, "question_id").select(
        "question_id", "site", "first_answer_id", elapsed_seconds(F.col("_asked"), F.col("_answered")).alias("seconds")
    )


def answer_wait_curve(posts: DataFrame, end: str = END) -> DataFrame:
    """Per site and day, the estimated share of questions that still wait for an answer after so many days.

    Questions without an answer count as waiting up to ``end`` (Kaplan-Meier estimate), so
    recent ones don't pass for unanswered. There is a row for each day on which a question was answered.
    """
    posts = posts.where(F.col("creation_date").isNotNull())
    first = posts.where((F.col("post_type_id") == 2) & F.col("parent_id").isNotNull()).groupBy(F.col("parent_id").alias("id")).agg(
        F.min("creation_date").alias("answered_at")
    )
    questions = posts.where(F.col("post_type_id") == 1).join(first, "id", "left")
    until = F.coalesce("answered_at", F.lit(end).cast("timestamp_ntz"))
    day = F.greatest(F.floor(elapsed_seconds(F.col("creation_date"), until) / SECONDS_PER_DAY), F.lit(0).cast("long"))
    days = questions.groupBy("site", day.alias("day")).agg(F.count("answered_at").alias("answered"), F.count(F.lit(1)).alias("_n"))
    # From here on there is at most a row for each site and day since the site began.
    later = Window.partitionBy("site").orderBy(F.desc("day"))
    so_far = Window.partitionBy("site").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = days.withColumn("at_risk", F.sum("_n").over(later)).where(F.col("answered") > 0)
    return at_risk.select(
        "site", "day", "at_risk", "answered", F.product(1 - F.col("answered") / F.col("at_risk")).over(so_far).alias("share_waiting")
    )


def answer_wait_curve_job(spark: SparkSession, root: str) -> DataFrame:
    return answer_wait_curve(Dump(spark, root).posts(["post_type_id", "parent_id", "creation_date"]))


def accepted_answer_delay_job(spark: SparkSession, root: str) -> DataFrame:
    """Seconds from each question to its accepted answer, and whether that answer came first."""
    posts = Dump(spark, root).posts(["post_type_id", "parent_id", "accepted_answer_id", "creation_date"])
    posts = posts.where(F.col("creation_date").isNotNull())
    answers = posts.where(F.col("post_type_id") == 2)
    questions = posts.where((F.col("post_type_id") == 1) & F.col("accepted_answer_id").isNotNull()).select(
        F.col("id").alias("question_id"), "accepted_answer_id", "site", F.col("creation_date").alias("_asked")
    )
    accepted = answers.select(F.col("id").alias("accepted_answer_id"), F.col("creation_date").alias("_answered"))
    earliest = (
        answers.where(F.col("parent_id").isNotNull())
        .groupBy(F.col("parent_id").alias("question_id"))
        .agg(F.min("creation_date").alias("_earliest"))
    )
    joined = questions.join(accepted, "accepted_answer_id").join(earliest, "question_id", "left")
    return joined.select(
        "question_id",
        "accepted_answer_id",
        "site",
        elapsed_seconds(F.col("_asked"), F.col("_answered")).alias("seconds"),
        F.coalesce(F.col("_answered") <= F.col("_earliest"), F.lit(True)).alias("is_first"),
    )


def unanswered_share_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    """Per site and month of asking: questions, those without a current answer, and the share."""
    posts = Dump(spark, root).posts(["post_type_id", "parent_id", "creation_date"])
    posts = posts.where(F.col("creation_date").isNotNull())
    answered = (
        posts.where((F.col("post_type_id") == 2) & F.col("parent_id").isNotNull())
        .select(F.col("parent_id").alias("id"))
        .distinct()
        .withColumn("_answered", F.lit(True))
    )
    questions = posts.where(F.col("post_type_id") == 1).join(answered, "id", "left")
    grouped = questions.groupBy("site", month_of(F.col("creation_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("questions"),
        F.count_if(F.col("_answered").isNull()).alias("unanswered"),
    )
    return grouped.withColumn("share", F.col("unanswered") / F.col("questions"))


def first_comment_delay_job(spark: SparkSession, root: str) -> DataFrame:
    """Seconds from each post to its first comment (ties by smaller comment Id).

    Comments are reduced to one per post with a partial group limit before they
    meet the posts, so a much-discussed post never lands whole in one task.
    """
    dump = Dump(spark, root)
    comments = dump.comments(["post_id", "creation_date"]).where(
        F.col("post_id").isNotNull() & F.col("creation_date").isNotNull()
    )
    w = Window.partitionBy("post_id").orderBy("creation_date", "id")
    first = comments.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(
        "post_id", F.col("id").alias("first_comment_id"), F.col("creation_date").alias("_commented")
    )
    posts = dump.posts(["post_type_id", "creation_date"]).where(F.col("creation_date").isNotNull()).select(
        F.col("id").alias("post_id"), "site", "post_type_id", "creation_date"
    )
    return posts.join(first, "post_id").select(
        "post_id", "site", "post_type_id", "first_comment_id",
        elapsed_seconds(F.col("creation_date"), F.col("_commented")).alias("seconds"),
    )


def accepted_share_by_tag_job(spark: SparkSession, root: str) -> DataFrame:
    """Per site and lower-cased tag: questions, those with an accepted current answer, and the share."""
    posts = Dump(spark, root).posts(["post_type_id", "accepted_answer_id", "tags"])
    answers = posts.where(F.col("post_type_id") == 2).select(F.col("id").alias("accepted_answer_id"), F.lit(True).alias("_ok"))
    questions = posts.where((F.col("post_type_id") == 1) & F.col("tag_list").isNotNull())
    flagged = questions.join(answers, "accepted_answer_id", "left").select(
        "site", F.explode(F.array_distinct(F.transform("tag_list", F.lower))).alias("tag"),
        F.col("_ok").isNotNull().alias("accepted"),
    )
    grouped = flagged.groupBy("site", "tag").agg(
        F.count(F.lit(1)).alias("questions"), F.count_if("accepted").alias("accepted")
    )
    return grouped.withColumn("share", F.col("accepted") / F.col("questions"))

# -- SQL statements of the same results over typed tables, used to test the jobs ----------

SCORE_BY_FAVORITES_SQL = """
SELECT favorite_count, avg(score) AS avg_score, count(*) AS n_posts
FROM posts WHERE site = 'stats' AND favorite_count IS NOT NULL AND score IS NOT NULL
GROUP BY favorite_count ORDER BY favorite_count LIMIT 50
"""

ANSWER_FRACTIONS_SQL = """
SELECT owner_user_id AS user_id, count_if(post_type_id = 2) AS answers, count_if(post_type_id = 1) AS questions,
       count_if(post_type_id = 2) / count(*) AS fraction
FROM posts WHERE owner_user_id IS NOT NULL AND post_type_id IN (1, 2) GROUP BY owner_user_id
"""

OVERALL_ANSWER_FRACTION_SQL = """
WITH c AS (
  SELECT owner_user_id AS user_id, count_if(post_type_id = 2) AS a, count_if(post_type_id = 1) AS q
  FROM posts WHERE owner_user_id IS NOT NULL AND post_type_id IN (1, 2) GROUP BY owner_user_id)
SELECT u.site, avg(a / (a + q)) AS mean_fraction, sum(a) / sum(a + q) AS pooled_fraction, count(*) AS n_users
FROM users u JOIN c ON c.user_id = u.id GROUP BY u.site
"""

ANSWER_SHARE_SQL = """
WITH c AS (
  SELECT owner_user_id AS user_id, count_if(post_type_id = 2) AS a, count_if(post_type_id = 1) AS q
  FROM posts WHERE site = 'stats' AND owner_user_id IS NOT NULL AND post_type_id IN (1, 2) GROUP BY owner_user_id),
top AS (
  SELECT id, row_number() OVER (ORDER BY reputation DESC, id) AS rk
  FROM users WHERE site = 'stats' AND reputation IS NOT NULL ORDER BY reputation DESC, id LIMIT 99)
SELECT user_id, fraction, is_overall FROM (
  SELECT top.id AS user_id, c.a / (c.a + c.q) AS fraction, false AS is_overall, rk
  FROM top LEFT JOIN c ON c.user_id = top.id
  UNION ALL
  SELECT -1, avg(c.a / (c.a + c.q)), true, 100 FROM users u JOIN c ON c.user_id = u.id WHERE u.site = 'stats')
ORDER BY rk
"""

TOP_USERS_BY_REPUTATION_SQL = """
SELECT * FROM (
  SELECT site, CAST(row_number() OVER (PARTITION BY site ORDER BY reputation DESC, id) AS INTEGER) AS rank,
         id AS user_id, reputation, display_name
  FROM users WHERE reputation IS NOT NULL) WHERE rank <= 100
"""

FIRST_QUESTION_TIMES_SQL = """
SELECT owner_user_id, min(creation_date) AS first_question_at, count(*) AS n_questions
FROM posts WHERE post_type_id = 1 AND owner_user_id IS NOT NULL AND creation_date IS NOT NULL GROUP BY owner_user_id
"""

FIRST_QUESTION_ROWS_SQL = """
SELECT id AS post_id, owner_user_id, creation_date, score, view_count, answer_count, favorite_count FROM (
  SELECT *, min(creation_date) OVER (PARTITION BY owner_user_id) AS first_at FROM posts
  WHERE post_type_id = 1 AND owner_user_id IS NOT NULL AND creation_date IS NOT NULL) WHERE creation_date = first_at
"""

DAYS_TO_FIRST_QUESTION_SQL = """
WITH f AS (
  SELECT owner_user_id, min(creation_date) AS first_at FROM posts
  WHERE site = 'stats' AND post_type_id = 1 AND owner_user_id IS NOT NULL AND creation_date IS NOT NULL
  GROUP BY owner_user_id)
SELECT u.id AS user_id, u.reputation,
       CAST(floor((floor(epoch(f.first_at)) - floor(epoch(u.creation_date))) / 86400) AS BIGINT) AS days
FROM users u JOIN f ON f.owner_user_id = u.id
WHERE u.site = 'stats' AND u.reputation IS NOT NULL AND u.creation_date IS NOT NULL
ORDER BY u.reputation DESC, u.id LIMIT 100
"""

FIRST_ANSWER_DELAY_SQL = """
WITH a AS (
  SELECT parent_id, id, creation_date,
         row_number() OVER (PARTITION BY parent_id ORDER BY creation_date, id) AS rn
  FROM posts WHERE post_type_id = 2 AND parent_id IS NOT NULL AND creation_date IS NOT NULL)
SELECT q.id AS question_id, q.site, a.id AS first_answer_id,
       CAST(floor(epoch(a.creation_date)) - floor(epoch(q.creation_date)) AS BIGINT) AS seconds
FROM posts q JOIN a ON a.parent_id = q.id AND a.rn = 1
WHERE q.post_type_id = 1 AND q.creation_date IS NOT NULL
"""

UNANSWERED_SHARE_MONTHLY_SQL = """
WITH answered AS (
  SELECT DISTINCT parent_id FROM posts WHERE post_type_id = 2 AND parent_id IS NOT NULL AND creation_date IS NOT NULL)
SELECT q.site, strftime(q.creation_date, '%Y-%m') AS month, count(*) AS questions,
       count_if(answered.parent_id IS NULL) AS unanswered, count_if(answered.parent_id IS NULL) / count(*) AS share
FROM posts q LEFT JOIN answered ON answered.parent_id = q.id
WHERE q.post_type_id = 1 AND q.creation_date IS NOT NULL GROUP BY 1, 2
"""

REPUTATION_BAND_ANSWER_SHARE_SQL = """
WITH c AS (
  SELECT owner_user_id AS user_id, count_if(post_type_id = 2) AS a, count_if(post_type_id = 1) AS q
  FROM posts WHERE owner_user_id IS NOT NULL AND post_type_id IN (1, 2) GROUP BY owner_user_id),
u AS (
  SELECT id, site, reputation,
         CAST(floor(10 * (row_number() OVER (PARTITION BY site ORDER BY reputation, id) - 1)
                    / count(*) OVER (PARTITION BY site)) + 1 AS INTEGER) AS band
  FROM users WHERE reputation IS NOT NULL)
SELECT u.site, u.band, count(*) AS users, min(reputation) AS min_reputation, max(reputation) AS max_reputation,
       sum(coalesce(a, 0)) AS answers, sum(coalesce(q, 0)) AS questions,
       CASE WHEN sum(coalesce(a, 0) + coalesce(q, 0)) > 0 THEN sum(coalesce(a, 0)) / sum(coalesce(a, 0) + coalesce(q, 0)) END
         AS pooled_fraction,
       avg(a / (a + q)) AS mean_fraction
FROM u LEFT JOIN c ON c.user_id = u.id GROUP BY 1, 2
"""

FIRST_COMMENT_DELAY_SQL = """
WITH c AS (
  SELECT post_id, id, creation_date, row_number() OVER (PARTITION BY post_id ORDER BY creation_date, id) AS rn
  FROM comments WHERE post_id IS NOT NULL AND creation_date IS NOT NULL)
SELECT p.id AS post_id, p.site, p.post_type_id, c.id AS first_comment_id,
       CAST(floor(epoch(c.creation_date)) - floor(epoch(p.creation_date)) AS BIGINT) AS seconds
FROM posts p JOIN c ON c.post_id = p.id AND c.rn = 1 WHERE p.creation_date IS NOT NULL
"""

ACCEPTED_SHARE_BY_TAG_SQL = """
WITH q AS (
  SELECT DISTINCT q.id, q.site, lower(t) AS tag, a.id IS NOT NULL AS accepted
  FROM (SELECT id, site, accepted_answer_id, unnest(tag_list) AS t FROM posts WHERE post_type_id = 1 AND tag_list IS NOT NULL) q
  LEFT JOIN posts a ON a.id = q.accepted_answer_id AND a.post_type_id = 2)
SELECT site, tag, count(*) AS questions, count_if(accepted) AS accepted, count_if(accepted) / count(*) AS share
FROM q GROUP BY 1, 2
"""

ANSWER_WAIT_CURVE_SQL = f"""
WITH q AS (
  SELECT q.site, a.seconds IS NOT NULL AS done, greatest(0, CAST(floor(coalesce(a.seconds,
    epoch(TIMESTAMP '2016-06-01') - floor(epoch(q.creation_date))) / 86400) AS BIGINT)) AS day
  FROM posts q LEFT JOIN ({FIRST_ANSWER_DELAY_SQL}) a ON a.question_id = q.id WHERE q.post_type_id = 1 AND q.creation_date IS NOT NULL),
d AS (SELECT site, day, (SELECT count(*) FROM q r WHERE r.site = q.site AND r.day >= q.day) AS at_risk, count(*) AS answered
      FROM q WHERE done GROUP BY 1, 2)
SELECT site, day, at_risk, answered, (SELECT product(1 - e.answered / e.at_risk) FROM d e WHERE e.site = d.site AND e.day <= d.day) AS share_waiting
FROM d
"""

ACCEPTED_ANSWER_DELAY_SQL = """
SELECT q.id AS question_id, a.id AS accepted_answer_id, q.site,
  CAST(floor(epoch(a.creation_date)) - floor(epoch(q.creation_date)) AS BIGINT) AS seconds,
  NOT EXISTS (SELECT 1 FROM posts b WHERE b.post_type_id = 2 AND b.parent_id = q.id AND b.creation_date < a.creation_date) AS is_first
FROM posts q JOIN posts a ON a.id = q.accepted_answer_id AND a.post_type_id = 2 AND a.creation_date IS NOT NULL
WHERE q.post_type_id = 1 AND q.creation_date IS NOT NULL
"""
