"""Student answers compared with the teacher's summaries of the same requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairforge.functions.audit import summary_lines, with_format_flags
from pairforge.plans.call_log import latest_answers
from pairforge.sources.corpus import scan_requests

FLAGS = ("three_lines", "dash_led", "short_lines", "no_markdown")


def teacher_student_agreement(
    requests: DataFrame, student_calls: DataFrame, teacher_calls: DataFrame, templates: DataFrame
) -> DataFrame:
    """Per valid request file: lines that both latest answers share, and the format flags of each.

    status is 'no_student' or 'no_teacher' where that answer is missing, else
    'compared'; the measures are null unless compared. line_overlap is the
    share of distinct lines found in both, null if neither has a line.
    """
    scanned = scan_requests(requests.select("path", "body"))
    docs = scanned.where(F.col("status") == "ok").select("doc_id", "document")

    def answers(calls: DataFrame, who: str) -> DataFrame:
        rows = latest_answers(docs, calls, templates).select("doc_id", "model", "output")
        flagged = with_format_flags(rows, "output").withColumn("lines", summary_lines("output"))
        return flagged.select(
            "doc_id",
            F.col("model").alias(f"{who}_model"),
            F.col("lines").alias(f"{who}_lines"),
            *[F.col(x).alias(f"{who}_{x}") for x in FLAGS],
        )

    both = docs.select("doc_id").join(answers(student_calls, "student"), "doc_id", "left")
    both = both.join(answers(teacher_calls, "teacher"), "doc_id", "left")
    status = F.when(F.col("student_lines").isNull(), "no_student").when(F.col("teacher_lines").isNull(), "no_teacher")
    status = status.otherwise("compared")
    common = F.size(F.array_intersect("student_lines", "teacher_lines"))
    either = F.size(F.array_union("student_lines", "teacher_lines"))
    measures = {"common_lines": common, "line_overlap": F.when(either > 0, common / either)}
    measures |= {f"{who}_{x}": F.col(f"{who}_{x}") for who in ("student", "teacher") for x in FLAGS}
    return both.select(
        "doc_id",
        F.col("student_model").alias("model"),
        status.alias("status"),
        *[F.when(status == "compared", value).alias(name) for name, value in measures.items()],
    )
