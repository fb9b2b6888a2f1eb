"""Which fine-tuned student to ship: loss, agreement with the teacher and format, per run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairforge.plans.agreement import FLAGS


def run_scorecard(best_models: DataFrame, agreement: DataFrame) -> DataFrame:
    """One row per run of ``best_models`` (run_id, model, best_step, best_loss).

    ``agreement`` compares each request's student answer with the teacher's.
    Runs that share a model name each count all of its rows.
    """
    compared = F.col("status") == "compared"
    well_formed = compared
    for flag in FLAGS:
        well_formed = well_formed & F.col(f"student_{flag}")
    per_model = agreement.groupBy("model").agg(
        F.count_if(F.col("status") == "no_student").alias("n_failed"),
        F.count_if(compared).alias("n_compared"),
        F.avg(F.when(compared, F.col("line_overlap"))).alias("mean_overlap"),
        F.count_if(well_formed).alias("n_well_formed"),
    )
    rows = best_models.select("run_id", "model", "best_step", "best_loss").join(per_model, "model", "left")
    rows = rows.fillna(0, ["n_failed", "n_compared", "n_well_formed"])
    return rows.select(
        "run_id", "model", "best_step", "best_loss", "n_failed", "n_compared", "mean_overlap", "n_well_formed"
    )
