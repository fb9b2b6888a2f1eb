"""Ranks and running minima over chunks, against plain Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from pairforge.operators.ranges import with_earlier_minimum, with_rank
from pairforge.plans import catalog


def made_up_rows(spark):
    """One key with most of the rows, a null key, null values and ties."""
    draw = random.Random(1)
    rows = [(draw.choice(["hot"] * 8 + ["b", None]), i, draw.choice([None, 1.0, draw.random()])) for i in range(3000)]
    draw.shuffle(rows)
    return rows, spark.createDataFrame(rows, "key string, place int, value double").repartition(7)


def test_rank_over_all_rows(spark):
    rows, table = made_up_rows(spark)
    found = {r["place"]: r["rank"] for r in with_rank(table, F.desc("place")).collect()}
    assert found == {i: 3000 - i for _, i, _ in rows}


def test_earlier_minimum(spark):
    rows, table = made_up_rows(spark)
    found = {r["place"]: (r["earlier"], r["least"]) for r in with_earlier_minimum(table, "key", F.col("value"), "place").collect()}
    best, want = {}, {}
    for key, place, value in sorted(rows, key=lambda r: r[1]):
        want[place] = best.get(key)
        if value is not None:
            best[key] = min(value, best.get(key, value))
    assert found == {place: (want[place], best[key]) for key, place, _ in rows}


def test_fourth_example_is_shown(spark, tmp_dir):
    templates = spark.createDataFrame([(1, "Sum up: {document}", True)], "template_id bigint, template string, is_default boolean")
    templates.write.parquet(f"{tmp_dir}/prompt_templates.parquet")
    # Made-up pairs.
    for n, shown in ((0, 0), (3, 0), (4, 1), (9, 1)):
        base = f"{tmp_dir}/{n}"
        spark.createDataFrame([(f"d{i}", f"s{i}") for i in range(n)], "document string, summary string").write.parquet(
            f"{base}/summary_pairs.parquet"
        )
        templates.write.parquet(f"{base}/prompt_templates.parquet")
        texts = sorted((r["pair_id"], r["text"]) for r in catalog.sft_text(spark, base).collect())
        assert [tuple(r) for r in catalog.example_preview(spark, base).collect()] == texts[3:4]
        assert len(texts[3:4]) == shown
