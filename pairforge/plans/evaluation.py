"""Whether fine-tuning helped: students and their base models against the teacher."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairforge.functions.audit import summary_lines

RESAMPLES = 1000


def latest_outputs(replies: DataFrame) -> DataFrame:
    """``(model, path, output)``: each model's latest answer on each file; replays don't matter."""
    latest = F.max(F.struct("answered_at", "reply_id", "output")).alias("latest")
    return replies.groupBy("model", "path").agg(latest).select("model", "path", "latest.output")


def line_overlap(one: str, other: str) -> Column:
    """Distinct lines that both texts hold, as a share of those either holds; 0 without lines."""
    lines = [F.coalesce(summary_lines(x), F.array().cast("array<string>")) for x in (one, other)]
    either = F.size(F.array_union(*lines))
    return F.when(either > 0, F.size(F.array_intersect(*lines)) / either).otherwise(F.lit(0.0))


def unseen_file_scores(runs: DataFrame, run_pairs: DataFrame, replies: DataFrame, documents: DataFrame, summaries: DataFrame) -> DataFrame:
    """``(run_id, path, student_overlap, base_overlap)`` on files the run was not trained on.

    ``documents`` is (doc_id, document) of the corpus and ``summaries`` the
    teacher's (doc_id, document, summary). A file counts as seen if its document
    equals that of any file in the run's pairs, so copies under other paths are
    left out too. Documents are compared by their digests.
    """
    digest = F.sha2("document", 256).alias("text_id")
    teacher = summaries.select(F.col("doc_id").alias("path"), "summary", digest)
    scores = latest_outputs(replies).join(teacher, "path").select(
        "model", "path", "text_id", line_overlap("output", "summary").alias("overlap")
    )
    students = scores.withColumnRenamed("overlap", "student_overlap")
    bases = scores.select(F.col("model").alias("base_model"), "path", F.col("overlap").alias("base_overlap"))
    compared = runs.select("run_id", "model", "base_model", "pairs_path").join(students, "model")
    compared = compared.join(bases, ["base_model", "path"])
    trained = run_pairs.select("pairs_path", "path").distinct()
    seen = trained.join(documents.select(F.col("doc_id").alias("path"), digest), "path").select("pairs_path", "text_id")
    unseen = compared.join(seen.distinct(), ["pairs_path", "text_id"], "left_anti")
    return unseen.select("run_id", "path", "student_overlap", "base_overlap")


def poisson_weight(draw: Column) -> Column:
    """The Poisson(1) count at a uniform draw from [0, 1): the least w with P(X <= w) > draw."""
    upto = accumulate(math.exp(-1) / math.factorial(k) for k in range(16))
    return sum((F.when(draw >= x, 1).otherwise(0) for x in upto), F.lit(0))


def finetune_gain(runs: DataFrame, scores: DataFrame, resamples: int = RESAMPLES, seed: int = 42) -> DataFrame:
    """Per run: files, mean overlaps, and the student's mean gain with a 95% interval.

    The interval comes from a Poisson bootstrap: in each resample a file counts
    as often as a hash of its path says, so no row has to know any other, and
    the result doesn't depend on order or partitioning. A file's weights are
    drawn once for all runs.
    """
    gain = F.col("student_overlap") - F.col("base_overlap")
    means = scores.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.avg("student_overlap").alias("student_overlap"),
        F.avg("base_overlap").alias("base_overlap"),
        F.avg(gain).alias("gain"),
    )
    by_file = scores.groupBy("path").agg(F.collect_list(F.struct("run_id", gain.alias("gain"))).alias("runs"))
    drawn = by_file.select("*", F.explode(F.sequence(F.lit(0), F.lit(resamples - 1))).alias("resample"))
    key = F.md5(F.concat(F.lit(f"{seed}:"), F.col("resample").cast("string"), F.lit(":"), F.col("path")))
    drawn = drawn.withColumn("draw", F.conv(F.substring(key, 1, 8), 16, 10).cast("double") / 2**32)
    weighted = drawn.select("resample", "runs", poisson_weight(F.col("draw")).alias("weight")).where("weight > 0")
    weighted = weighted.select("resample", "weight", F.inline("runs"))
    resampled = weighted.groupBy("run_id", "resample").agg(
        (F.sum(F.col("weight") * F.col("gain")) / F.sum("weight")).alias("gain")
    )
    # At most ``resamples`` numbers for each run.
    ends = resampled.groupBy("run_id").agg(F.sort_array(F.collect_list("gain")).alias("gains"))
    tail = F.ceil(F.size("gains") / 40).cast("int")
    ends = ends.select(
        "run_id", F.element_at("gains", tail).alias("gain_low"), F.element_at("gains", -tail).alias("gain_high")
    )
    found = runs.select("run_id").join(means, "run_id", "left").join(ends, "run_id", "left")
    measures = ("student_overlap", "base_overlap", "gain", "gain_low", "gain_high")
    return found.select(
        "run_id", F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"), *[F.round(x, 6).alias(x) for x in measures]
    )
