"""Versions and merges of dumps, and the jobs that keep what they have written."""

from forumlens.plans import classify


def test_a_tuned_fit_is_kept_and_read_again(spark, small_root, tmp_path):
    folder = str(tmp_path / "fit")
    predictions = classify.top_tag_tuned_job(spark, small_root, folder).collect()
    scores = spark.read.parquet(f"{folder}/scores")
    assert scores.count() == 4 and scores.where("is_best").count() == 1
    assert classify.tuning_report_job(spark, small_root, folder).exceptAll(scores).isEmpty()
    assert classify.top_tag_tuned_job(spark, small_root, folder).collect() == predictions
    assert {r.prediction for r in predictions} <= {0, 1} and len({r.id for r in predictions}) == len(predictions)
