"""The jobs against their SQL statements run by DuckDB over the same tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from pairforge.operators.calls import CALL_OUTCOMES_BY_MODEL_SQL, LATEST_TEACHER_REPLY_SQL, TEACHER_RETRIES_SQL
from pairforge.operators.checkpoints import (
    BEST_MODEL_PER_RUN_SQL,
    EVENTS_RUNNING_BEST_SQL,
    RUNNING_BEST_CHECKPOINT_SQL,
    TRAIN_LOG_LATEST_SQL,
)
from pairforge.operators.conversations import CHAT_RENDER_SQL
from pairforge.operators.pairs import CONFLICTING_PAIRS_SQL, PAIR_IDS_SQL
from pairforge.operators.split import PAIR_SPLIT_SQL, SPLIT_LEAKAGE_SQL
from pairforge.operators.profiles import LANDING_DELAY_BY_FOLDER_SQL
from pairforge.plans import catalog

CASES = [
    (catalog.latest_reply_per_file, LATEST_TEACHER_REPLY_SQL),
    (catalog.call_outcome_report, CALL_OUTCOMES_BY_MODEL_SQL),
    (catalog.retry_report, TEACHER_RETRIES_SQL),
    (catalog.landing_delay_report, LANDING_DELAY_BY_FOLDER_SQL),
    (catalog.best_checkpoint, RUNNING_BEST_CHECKPOINT_SQL),
    (catalog.best_checkpoint_events, EVENTS_RUNNING_BEST_SQL),
    (catalog.train_log_dedupe, TRAIN_LOG_LATEST_SQL),
    (catalog.pair_row_ids, PAIR_IDS_SQL),
    (catalog.train_valid_split, PAIR_SPLIT_SQL),
    (catalog.chat_render, CHAT_RENDER_SQL),
    (catalog.conflicting_pairs, CONFLICTING_PAIRS_SQL),
    (catalog.best_model_per_run, BEST_MODEL_PER_RUN_SQL),
    (catalog.split_leakage, SPLIT_LEAKAGE_SQL),
]
TABLES = ("model_calls", "report_files", "train_log", "events", "summary_pairs", "conversations", "train_runs")


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    return v


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    expected = sorted((tuple(_norm(v) for v in row) for row in rel.fetchall()), key=repr)
    df = job(spark, base)
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)
    assert got == expected
