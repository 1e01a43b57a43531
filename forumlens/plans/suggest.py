"""Suggestions for questions: likely tags from the text, and users who may answer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.plans.dump import Dump
from forumlens.sources.shared import fresh_folder, kept, written

SUGGESTIONS = 5
#: Weight of a word's overall frequency in its frequency under a tag, in questions.
PRIOR_QUESTIONS = 2.0
#: A word speaks for a tag when it is this many times as frequent under it as overall.
LEAST_LIFT = 1.5
#: Busiest users of a tag that are looked at first, and how many times as many in each further step.
FIRST_DEPTH = 16
DEEPER = 4
NO_TAGS = "tag string, score double"


# -- tags from a question's text -----------------------------------------------------------

def body_words(body: Column) -> Column:
    """The distinct words of an HTML body, in lower case, without markup and character references."""
    text = F.regexp_replace(F.lower(body), "<[^>]*>|&[a-z0-9#]+;", " ")
    return F.array_distinct(F.filter(F.split(text, r"[^\p{L}\p{N}_]+"), lambda word: F.length(word) > 1))


def fit_tag_words(train: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """What each word says for each tag, read from ``folder`` when saved there, else learned and saved.

    ``train`` has ``body`` and ``tag_list``. Returns the tags with their ``score``, the
    logarithm of their share of the questions, and (``word``, ``tag``, ``weight``):
    the logarithm of how many times as frequent the word is under the tag as overall.
    Pairs below ``LEAST_LIFT`` say nothing and aren't kept, so the model grows with the
    words that tell tags apart, not with words times tags. A fit that was stopped
    halfway needs a new folder.
    """
    spark = train.sparkSession
    tags_path, words_path = f"{folder.rstrip('/')}/tags", f"{folder.rstrip('/')}/words"
    if not written(spark, words_path):
        questions = kept(
            train.select(body_words(F.col("body")).alias("words"), F.array_distinct(F.transform("tag_list", F.lower)).alias("tags")),
            "tagged-questions",
        )
        n = F.lit(float(max(questions.count(), 1)))
        tags = questions.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("with_tag"))
        tags.select("tag", "with_tag", F.log(F.col("with_tag") / n).alias("score")).write.parquet(tags_path)
        words = questions.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("with_word"))
        pairs = questions.select("words", F.explode("tags").alias("tag")).select("tag", F.explode("words").alias("word")).groupBy(
            "word", "tag").agg(F.count(F.lit(1)).alias("with_both"))
        share = F.col("with_word") / n
        lift = (F.col("with_both") + PRIOR_QUESTIONS * share) / (F.col("with_tag") + PRIOR_QUESTIONS) / share
        pairs.join(words, "word").join(spark.read.parquet(tags_path), "tag").where(lift >= LEAST_LIFT).select(
            "word", "tag", F.log(lift).alias("weight")
        ).write.parquet(words_path)
    return spark.read.parquet(tags_path).select("tag", "score"), spark.read.parquet(words_path)


def suggest_tags(questions: DataFrame, tags: DataFrame, words: DataFrame, count: int = SUGGESTIONS) -> DataFrame:
    """The ``count`` likeliest tags for each of ``questions`` (``id``, ``body``), likeliest first.

    A tag's score is the logarithm of its share of all questions, plus the weights of
    the question's words for it. The most frequent tags are always candidates, so a
    question without telling words gets suggestions too.
    """
    spoken = questions.select("id", F.explode(body_words(F.col("body"))).alias("word")).join(words, "word").select("id", "tag", "weight")
    frequent = [r.tag for r in tags.orderBy(F.desc("score"), "tag").limit(count).collect()]
    always = questions.select("id", F.explode(F.array(*map(F.lit, frequent)).cast("array<string>")).alias("tag"), F.lit(0.0).alias("weight"))
    scored = spoken.union(always).groupBy("id", "tag").agg(F.sum("weight").alias("weight")).join(tags, "tag").select(
        "id", "tag", (F.col("weight") + F.col("score")).alias("score")
    )
    best = Window.partitionBy("id").orderBy(F.desc("score"), "tag")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("id", "rank", "tag", "score")


def suggest_tags_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Five tags for each test question of the tagged extracts, from its body alone.

    ``folder`` keeps what was learned from the training questions; a new one by default.
    """
    questions = kept(
        Dump(spark, root).tagged(["post_type_id", "body", "tags"]).where((F.col("post_type_id") == 1) & F.col("body").isNotNull()),
        "extracts",
    )
    train = questions.where((F.col("split") == "train") & F.col("tag_list").isNotNull())
    tags, words = fit_tag_words(train, folder or fresh_folder(spark, "tag-words"))
    return suggest_tags(questions.where(F.col("split") == "test").select("id", "body"), tags, words)


# -- users for an open question ------------------------------------------------------------

def _tag_set() -> Column:
    return F.array_sort(F.array_distinct(F.transform("tag_list", F.lower))).alias("tags")


def answers_per_tag(posts: DataFrame, users: DataFrame) -> DataFrame:
    """``site``, ``tag``, ``user_id`` and how many answers the user gave to questions with the tag."""
    tagged = posts.where((F.col("post_type_id") == 1) & F.col("tag_list").isNotNull()).select(
        F.col("id").alias("parent_id"), "site", _tag_set()
    )
    # A user's answers to one question count together, before they are multiplied by its tags.
    given = posts.where((F.col("post_type_id") == 2) & F.col("owner_user_id").isNotNull()).groupBy(
        "parent_id", F.col("owner_user_id").alias("user_id")).agg(F.count(F.lit(1)).alias("n"))
    known = given.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    return known.join(tagged, "parent_id").select("site", F.explode("tags").alias("tag"), "user_id", "n").groupBy(
        "site", "tag", "user_id").agg(F.sum("n").alias("n"))


def _best_of_busiest(single: DataFrame, given: DataFrame, depth: int, count: int) -> DataFrame:
    """The ``count`` best users of each tag set among the ``depth`` busiest of its tags; ``sure`` if nobody else can be better.

    ``single`` has ``set_id``, ``site`` and ``tag``. Somebody missing from the lists has at most the
    answers of the last one listed under each tag, and if just as many, a greater Id.
    """
    busiest = Window.partitionBy("site", "tag").orderBy(F.desc("n"), "user_id")
    # One more than needed shows whether a list is cut off.
    listed = given.withColumn("place", F.row_number().over(busiest)).where(F.col("place") <= depth + 1)
    last = F.max(F.when(F.col("place") == depth, F.struct("n", "user_id")))
    lists = listed.groupBy("site", "tag").agg(
        F.collect_list(F.when(F.col("place") <= depth, F.col("user_id"))).alias("users"),
        F.when(F.max("place") > depth, last).alias("last"),
    )
    held = single.join(lists, ["site", "tag"])
    unlisted = held.groupBy("set_id").agg(F.coalesce(F.sum("last.n"), F.lit(0)).alias("most"), F.max("last.user_id").alias("after"))
    candidates = held.select("set_id", F.explode("users").alias("user_id")).distinct()
    points = candidates.join(single, "set_id").join(given, ["site", "tag", "user_id"]).groupBy("set_id", "user_id").agg(F.sum("n").alias("points"))
    best = Window.partitionBy("set_id").orderBy(F.desc("points"), "user_id")
    ranked = points.withColumn("place", F.row_number().over(best)).where(F.col("place") <= count).groupBy("set_id").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("points")).alias("down"), "user_id", "points"))).alias("ranked")
    )
    worst = F.element_at("ranked", -1)
    beaten = (F.size("ranked") == count) & (
        (worst["points"] > F.col("most")) | ((worst["points"] == F.col("most")) & (worst["user_id"] <= F.col("after")))
    )
    return ranked.join(unlisted, "set_id").select("set_id", "ranked", ((F.col("most") == 0) | beaten).alias("sure"))


def best_for_tag_sets(asked: DataFrame, given: DataFrame, count: int) -> DataFrame:
    """For each (``site``, ``tags``) of ``asked``, ``ranked``: the ``count`` users with the most answers under its tags.

    Only the busiest users of each tag are looked at first. Where somebody further down
    could still be among the best, the lists are made longer, for those tag sets alone. So the
    long tail of a common tag doesn't meet all of its questions.
    """
    sets = kept(asked.select(F.monotonically_increasing_id().alias("set_id"), "site", "tags"), "tag-sets")
    single, depth, found = sets.select("set_id", "site", F.explode("tags").alias("tag")), FIRST_DEPTH, None
    while True:
        ranked = kept(_best_of_busiest(single, given, depth, count), "best-of-busiest")
        sure = ranked.where("sure").drop("sure")
        found = sure if found is None else found.unionByName(sure)
        unsure = ranked.where("NOT sure").select("set_id")
        if unsure.isEmpty():
            return sets.join(found, "set_id").drop("set_id")
        single, depth = single.join(unsure, "set_id", "left_semi"), depth * DEEPER


def suggest_answerers(posts: DataFrame, users: DataFrame, count: int = SUGGESTIONS) -> DataFrame:
    """For each open question without an answer, the ``count`` users who answered most under its tags.

    Questions with the same tags share one ranking. It has a place more than needed,
    because the owner of a question isn't suggested.
    """
    answered = posts.where((F.col("post_type_id") == 2) & F.col("parent_id").isNotNull()).select(F.col("parent_id").alias("id")).distinct()
    still_open = posts.where((F.col("post_type_id") == 1) & F.col("closed_date").isNull() & (F.size("tag_list") > 0)).join(
        answered, "id", "left_anti").select("id", "site", "owner_user_id", _tag_set())
    given = kept(answers_per_tag(posts, users), "answers-per-tag")
    ranked = best_for_tag_sets(still_open.select("site", "tags").distinct(), given, count + 1)
    others = F.filter("ranked", lambda user: ~F.equal_null(user["user_id"], F.col("owner_user_id")))
    return still_open.join(ranked, ["site", "tags"]).select(
        F.col("id").alias("question_id"), "site", F.posexplode(F.slice(others, 1, count)).alias("at", "user")
    ).select("question_id", "site", (F.col("at") + 1).alias("rank"), "user.user_id", "user.points")


def suggest_answerers_job(spark: SparkSession, root: str) -> DataFrame:
    dump = Dump(spark, root)
    posts = kept(dump.posts(["post_type_id", "parent_id", "owner_user_id", "closed_date", "tags"]), "posts")
    return suggest_answerers(posts, dump.users([]))


# -- SQL statement of the same result over typed tables, used to test the job ---------------

SUGGEST_ANSWERERS_SQL = """
WITH qt AS (SELECT DISTINCT id, site, lower(t) AS tag
            FROM (SELECT id, site, unnest(tag_list) AS t FROM posts WHERE post_type_id = 1 AND tag_list IS NOT NULL)),
open_questions AS (SELECT * FROM posts q WHERE post_type_id = 1 AND closed_date IS NULL
                   AND NOT EXISTS (SELECT 1 FROM posts a WHERE a.post_type_id = 2 AND a.parent_id = q.id)),
given AS (SELECT qt.site, qt.tag, a.owner_user_id AS user_id, count(*) AS n FROM posts a JOIN qt ON qt.id = a.parent_id
          WHERE a.post_type_id = 2 AND a.owner_user_id IN (SELECT id FROM users) GROUP BY 1, 2, 3),
points AS (SELECT q.id AS question_id, q.site, g.user_id, CAST(sum(g.n) AS BIGINT) AS points
           FROM open_questions q JOIN qt ON qt.id = q.id JOIN given g ON g.site = q.site AND g.tag = qt.tag
           WHERE g.user_id IS DISTINCT FROM q.owner_user_id GROUP BY 1, 2, 3)
SELECT question_id, site, rank, user_id, points FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY question_id ORDER BY points DESC, user_id) AS INTEGER) AS rank FROM points)
WHERE rank <= 5
"""
