"""Posts put together again: question threads as nested documents, and texts after every edit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.plans.dump import Dump
from forumlens.sources.shared import fresh_folder

#: Post-history types that set each field: first version, edit, rollback.
FIELD_TYPES = {"title": (1, 4, 7), "body": (2, 5, 8), "tags": (3, 6, 9)}
COMMENT = "struct<id: bigint, user_id: bigint, text: string>"


def question_threads(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Each question with its answers and all comments, one row for each question.

    The accepted answer comes first, then the others by falling score. Every
    post's comments are gathered once, before posts meet their questions.
    """
    said = comments.where(F.col("post_id").isNotNull()).groupBy(F.col("post_id").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct("id", "user_id", "text"))).alias("comments")
    )
    none = F.array().cast(f"array<{COMMENT}>")
    posts = posts.where(F.col("post_type_id").isin(1, 2)).join(said, "id", "left").withColumn(
        "comments", F.coalesce("comments", none)
    )
    questions = posts.where(F.col("post_type_id") == 1)
    accepted = questions.select(F.col("id").alias("parent_id"), F.col("accepted_answer_id"))
    is_accepted = F.coalesce(F.col("id") == F.col("accepted_answer_id"), F.lit(False))
    # Structs sort by their fields in turn; a null score sorts before all others and so comes last when turned round.
    answer = F.struct(
        (~is_accepted).alias("later"), F.col("score").isNull().alias("unscored"), (-F.col("score")).alias("down"), "id",
        is_accepted.alias("is_accepted"), "score", "owner_user_id", "body", "comments",
    )
    answers = (
        posts.where(F.col("post_type_id") == 2).drop("accepted_answer_id").join(accepted, "parent_id")
        .groupBy(F.col("parent_id").alias("id")).agg(F.array_sort(F.collect_list(answer)).alias("answers"))
    )
    shown = ("id", "is_accepted", "score", "owner_user_id", "body", "comments")
    empty = F.array().cast(
        f"array<struct<id: bigint, is_accepted: boolean, score: bigint, owner_user_id: bigint, body: string, comments: array<{COMMENT}>>>"
    )
    return questions.join(answers, "id", "left").select(
        F.col("id").alias("question_id"), "site", "title", "body", F.col("tag_list").alias("tags"), "owner_user_id", "comments",
        F.coalesce(F.transform("answers", lambda a: F.struct(*(a[c].alias(c) for c in shown))), empty).alias("answers"),
    )


def question_threads_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Writes every question thread as one JSON line to ``folder`` (a new one by default) and reads them back."""
    dump = Dump(spark, root)
    posts = dump.posts(["post_type_id", "parent_id", "accepted_answer_id", "score", "owner_user_id", "title", "body", "tags"])
    threads = question_threads(posts, dump.comments(["post_id", "user_id", "text"]))
    folder = folder or fresh_folder(spark, "question-threads")
    threads.write.json(folder)
    return spark.read.schema(threads.schema).json(folder)


def revision_texts(history: DataFrame) -> DataFrame:
    """Title, body and tags of every post as they stood after each of its revisions.

    A revision sets some fields and leaves the others as they were. A field that was
    set to nothing stays empty until it is set again.
    """
    kind = F.col("post_history_type_id")
    edits = history.where(
        F.col("post_id").isNotNull() & kind.between(1, 9) & F.col("revision_guid").isNotNull() & F.col("creation_date").isNotNull()
    )
    changes = edits.groupBy("post_id", "revision_guid").agg(
        F.min("creation_date").alias("created_at"), F.min("id").alias("_first"), F.min_by("user_id", "id").alias("user_id"),
        *(F.max_by(F.when(kind.isin(*types), F.struct("text")), F.when(kind.isin(*types), F.col("id"))).alias(field)
          for field, types in FIELD_TYPES.items()),
    )
    order = Window.partitionBy("post_id").orderBy("created_at", "_first")
    return changes.select(
        "post_id", F.row_number().over(order).alias("revision"), "revision_guid", "created_at", "user_id",
        *(F.last(field, ignorenulls=True).over(order)["text"].alias(field) for field in FIELD_TYPES),
    )


def revision_texts_job(spark: SparkSession, root: str) -> DataFrame:
    columns = ["post_id", "post_history_type_id", "revision_guid", "creation_date", "user_id", "text"]
    return revision_texts(Dump(spark, root).post_history(columns))


# -- SQL statements of the same results over typed tables, used to test the jobs ----------

REVISION_TEXTS_SQL = """
WITH h AS (SELECT *, CASE WHEN post_history_type_id IN (1, 4, 7) THEN 'title' WHEN post_history_type_id IN (2, 5, 8) THEN 'body' ELSE 'tags' END AS field
           FROM post_history WHERE post_id IS NOT NULL AND post_history_type_id BETWEEN 1 AND 9
             AND revision_guid IS NOT NULL AND creation_date IS NOT NULL),
r AS (SELECT post_id, revision_guid, min(creation_date) AS created_at, min(id) AS first_id FROM h GROUP BY 1, 2),
n AS (SELECT *, CAST(row_number() OVER (PARTITION BY post_id ORDER BY created_at, first_id) AS INTEGER) AS revision FROM r),
s AS (SELECT h.post_id, h.field, h.text, n.revision, h.id FROM h JOIN n USING (post_id, revision_guid))
SELECT n.post_id, n.revision, n.revision_guid, n.created_at, (SELECT user_id FROM h WHERE h.id = n.first_id) AS user_id,
  (SELECT text FROM s WHERE s.post_id = n.post_id AND field = 'title' AND s.revision <= n.revision ORDER BY s.revision DESC, s.id DESC LIMIT 1) AS title,
  (SELECT text FROM s WHERE s.post_id = n.post_id AND field = 'body' AND s.revision <= n.revision ORDER BY s.revision DESC, s.id DESC LIMIT 1) AS body,
  (SELECT text FROM s WHERE s.post_id = n.post_id AND field = 'tags' AND s.revision <= n.revision ORDER BY s.revision DESC, s.id DESC LIMIT 1) AS tags
FROM n
"""
