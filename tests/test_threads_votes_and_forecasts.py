"""Question threads, voter lists, suggestions and forecasts against plain Python over separately parsed tables."""

import json
import math
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

import brute
from forumlens.plans import predict, suggest, threads
from forumlens.plans.dump import Dump


def whole(value):
    """A number of a pandas frame as an integer, or None."""
    return None if value is None or value != value else int(value)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_question_threads(spark, data_dir, tmp_path, scale):
    root = str(data_dir / scale)
    tables = brute.tables(root)
    posts, comments = tables["posts"], tables["comments"]
    said = defaultdict(list)
    for c in comments.sort_values("id").itertuples():
        said[whole(c.post_id)].append((whole(c.id), whole(c.user_id), c.text))
    answers = defaultdict(list)
    for a in posts[posts.post_type_id == 2].itertuples():
        answers[whole(a.parent_id)].append(a)
    want = {}
    for q in posts[posts.post_type_id == 1].itertuples():
        named = whole(q.accepted_answer_id)
        held = sorted(answers[q.id], key=lambda a: (a.id != named, whole(a.score) is None, -(whole(a.score) or 0), a.id))
        want[q.id] = (q.site, q.title, q.body, q.tag_list, whole(q.owner_user_id), said[q.id], [
            (a.id, a.id == named, whole(a.score), whole(a.owner_user_id), a.body, said[a.id]) for a in held
        ])
    got = threads.question_threads_job(spark, root, str(tmp_path / "threads")).collect()

    def plain(r):
        return (r.site, r.title, r.body, r.tags, r.owner_user_id, [tuple(c) for c in r.comments],
                [(a.id, a.is_accepted, a.score, a.owner_user_id, a.body, [tuple(c) for c in a.comments]) for a in r.answers])

    assert {r.question_id: plain(r) for r in got} == want and len(got) == len(want)
    lines = [json.loads(line) for part in (tmp_path / "threads").glob("part-*") for line in part.read_text().splitlines()]
    assert {line["question_id"] for line in lines} == set(want)


def auc(rows):
    """Chance that a random veteran is ranked above a random other user."""
    good, bad = ([r.probability for r in rows if r.is_veteran == x] for x in (1, 0))
    return sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))


def test_veterans_are_predicted_from_what_was_known(spark, data_dir, tmp_path):
    root, folder = str(data_dir / "sf0.1"), str(tmp_path / "model")
    rows = predict.predict_veterans_job(spark, root, folder).collect()
    tables = brute.tables(root)
    users, posts = tables["users"], tables["posts"]
    joined = {u.id: u.creation_date.replace(microsecond=0) for u in users[users.creation_date.notna()].itertuples()}
    late = set()
    for p in posts[posts.owner_user_id.notna() & posts.creation_date.notna()].itertuples():
        if p.owner_user_id in joined:
            days = (p.creation_date.replace(microsecond=0) - joined[p.owner_user_id]).total_seconds() / 86400
            if 100 <= days <= 150:
                late.add(int(p.owner_user_id))
    expected = {i: int(i in late) for i, at in joined.items() if i % 5 == 0 and (datetime(2016, 6, 1) - at).total_seconds() >= 150 * 86400}
    assert {r.user_id: r.is_veteran for r in rows} == expected and len(rows) == len(expected)
    assert auc(rows) >= 0.65 and all(0 <= r.probability <= 1 for r in rows)
    again = {r.user_id: r.probability for r in predict.predict_veterans_job(spark, root, folder).collect()}
    assert all(math.isclose(r.probability, again[r.user_id]) for r in rows)


def test_later_acts_change_no_feature(spark):
    """Acts on day 100 or later aren't known yet; those before the account count as its first day."""
    def at(*days):
        return [(7, 1, int(day * 86400)) for day in days]

    def timed(rows):
        return spark.createDataFrame(rows, "owner_user_id long, post_type_id long, t long").select(
            "owner_user_id", "post_type_id", F.timestamp_seconds(F.col("t") + 1_300_000_000).cast("timestamp_ntz").alias("creation_date"))

    accounts = timed([(7, 0, 0), (8, 0, 0)]).select(F.col("owner_user_id").alias("user_id"), F.col("creation_date").alias("joined"))
    comments = timed([]).select(F.col("owner_user_id").alias("user_id"), "creation_date")

    def features(*days):
        activity = predict.early_activity(accounts, timed(at(*days)), comments)
        return sorted(map(tuple, predict.known_by_day_100(accounts, activity).collect()))

    assert features(0, 5, 99.999) == features(0, 5, 99.999, 100, 101, 120, 400)
    assert features(0, 5) != features(5) and features(-30, 5) == features(0, 5)


def test_suggested_tags_fit_the_text(spark, data_dir, tmp_path):
    root, folder = str(data_dir / "sf0.1"), str(tmp_path / "words")
    rows = suggest.suggest_tags_job(spark, root, folder).collect()
    tagged = Dump(spark, root).tagged(["post_type_id", "tags", "body"]).where("post_type_id = 1 AND body IS NOT NULL").collect()
    own = {r.id: {t.lower() for t in r.tag_list} for r in tagged if r.split == "test" and r.tag_list is not None}
    by_question = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.id, r.rank)):
        by_question[r.id].append(r)
    assert by_question.keys() == {r.id for r in tagged if r.split == "test"}
    for held in by_question.values():
        assert [r.rank for r in held] == [1, 2, 3, 4, 5] and len({r.tag for r in held}) == 5
        assert [r.score for r in held] == sorted((r.score for r in held), reverse=True)
    assert sum(bool(tags & {r.tag for r in by_question[i]}) for i, tags in own.items()) >= 0.5 * len(own)
    assert sorted(suggest.suggest_tags_job(spark, root, folder).collect()) == sorted(rows)
    empty = spark.createDataFrame([(1, ""), (2, "<p>?</p>")], "id long, body string")
    assert suggest.suggest_tags(empty, *suggest.fit_tag_words(empty, folder)).count() == 10


def test_busy_tags_with_many_ties(spark):
    """Every user answered under a common tag; the best for a set of tags need not be the best for any one."""
    posts, n = [], 0
    for user in range(1, 60):
        for tag in range(3):
            for _ in range((user * (tag + 3)) % 7 + (user % 11 == tag)):
                n += 1
                posts += [(n, 1, None, 999, None, [f"T{tag}", "all", "all"]), (10_000 + n, 2, n, user, None, None)]
    asked = [(20_000 + i, 1, None, i, None, tags) for i, tags in enumerate([["t0", "t1", "t2"], ["t0"], ["all", "t2"], [], ["new"]])]
    rows = [(i, k, parent, owner, closed, tags, "s") for i, k, parent, owner, closed, tags in [*posts, *asked]]
    schema = "id long, post_type_id long, parent_id long, owner_user_id long, closed_date date, tag_list array<string>, site string"
    users = spark.range(0, 50)
    got = suggest.suggest_answerers(spark.createDataFrame(rows, schema), users).collect()
    points = defaultdict(int)
    held = {i: {t.lower() for t in tags} for i, _, _, _, _, tags in posts if tags}
    for _, k, parent, user, _, _ in posts:
        for q, _, _, owner, _, tags in asked:
            if k == 2 and user < 50 and user != owner and held[parent] & set(tags):
                points[q, user] += len(held[parent] & set(tags))
    want = []
    for q, *_ in asked:
        ranked = sorted((-p, user) for (i, user), p in points.items() if i == q)[:5]
        want += [(q, "s", rank, user, -p) for rank, (p, user) in enumerate(ranked, 1)]
    assert sorted(map(tuple, got)) == want
