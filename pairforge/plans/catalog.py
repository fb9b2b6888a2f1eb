"""Jobs over a folder of named Parquet tables, one function per job.

Each function takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns the job's result as a DataFrame. Jobs that write
files put them in a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairforge.operators.gate import n_tokens
from pairforge.operators.generate import Lead3, whole_output
from pairforge.operators.prompts import Prompt
from pairforge.operators.templates import template_parts, validate_templates
from pairforge.plans.examples import examples_from_summaries, table_examples
from pairforge.plans.summarize import gated_prompts, generate_to, outcome, summarize_job
from pairforge.session import scratch_dir
from pairforge.sources.corpus import scan_corpus, scan_requests, validate_corpus
from pairforge.sources.tables import read_table
from pairforge.functions.once import with_computed
from pairforge.functions.templates import render
from pairforge.functions.audit import FLAG_NAMES, numbers, with_format_flags
from pairforge.functions.text import strip_ws
from pairforge.operators import calls as call_ops
from pairforge.operators import profiles
from pairforge.operators.reports import drop_report as outcome_report
from pairforge.operators.spread import join_totals
from pairforge.plans import agreement, call_log, clean_train, evaluation, long_documents, retrain, run_history, scorecard
from pairforge.operators import batches as batch_ops
from pairforge.operators import bigram
from pairforge.operators import checkpoints
from pairforge.operators import pairs as pair_ops
from pairforge.plans import train as train_plan


def _files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "report_files")


def _templates(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "prompt_templates")


def _tasks(spark: SparkSession) -> int:
    """Tasks that model calls are dealt to, however few files a table has."""
    return spark.sparkContext.defaultParallelism


def _valid(files: DataFrame) -> DataFrame:
    return scan_corpus(files.select("path", "body")).where(F.col("status") == "ok").select("doc_id", "document")


def _valid_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return _valid(_files(spark, base_dir))


def _spread_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid documents, dealt out before they are parsed."""
    return _valid(_files(spark, base_dir).select("path", "body").repartition(_tasks(spark), "path"))


# ---- corpus files -------------------------------------------------------------


def json_corpus_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per corpus file: its paragraph and a parse status."""
    return scan_corpus(_files(spark, base_dir).select("path", "body"))


def corpus_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files per status with bytes and an example path (report mode)."""
    return validate_corpus(_files(spark, base_dir), mode="report")


def inference_doc_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per inference request file: its document and a parse status."""
    return scan_requests(read_table(spark, base_dir, "infer_files").select("path", "body"))


def template_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Syntax, slot names and slot count of each prompt template."""
    return validate_templates(_templates(spark, base_dir)).select("template_id", "status", "n_slots")


# ---- gate and prompts ---------------------------------------------------------


def token_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of each valid document as the input gate sees them (plus BOS)."""
    return _valid_docs(spark, base_dir).select("doc_id", n_tokens(F.col("document")).alias("n_tokens"))


def token_budget_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid documents within the 2000-token input limit."""
    docs = with_computed(_valid_docs(spark, base_dir), n_tokens=n_tokens(F.col("document")))
    return docs.where(F.col("n_tokens") <= 2000).select("doc_id", "document", "n_tokens")


def generation_budget(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token room left for the answer of each gated document."""
    rows = gated_prompts(_valid_docs(spark, base_dir), Prompt.load(_templates(spark, base_dir)))
    rows = rows.where(F.col("n_tokens") <= 2000)
    return rows.select(
        "doc_id",
        (F.lit(2000) - F.col("max_new_tokens")).cast("int").alias("prompt_tokens"),
        "max_new_tokens",
        F.when(F.col("max_new_tokens") <= 0, F.lit("no_room")).otherwise(F.lit("ok")).alias("status"),
    )


def prompt_render(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid document inserted into the default template."""
    parts = template_parts(_templates(spark, base_dir))
    return _valid_docs(spark, base_dir).select("doc_id", render(parts, F.col("document")).alias("prompt"))


# ---- summarize ---------------------------------------------------------------


def summarize_job_result(spark: SparkSession, base_dir: str) -> DataFrame:
    """The summarize job with the lead-3 stand-in teacher: one row per valid file."""
    out = summarize_job(
        _files(spark, base_dir),
        _templates(spark, base_dir),
        Lead3(),
        scratch_dir(spark, "summarize"),
        generation_partitions=_tasks(spark),
    )
    return out.result.select("doc_id", "n_tokens", "status", "summary")


def summarize_keep_echo(spark: SparkSession, base_dir: str) -> DataFrame:
    """The summarize job with the teacher's whole output, prompt included, as the summary."""
    out = summarize_job(
        _files(spark, base_dir),
        _templates(spark, base_dir),
        Lead3(),
        scratch_dir(spark, "summarize_echo"),
        generation_partitions=_tasks(spark),
        keep_prompt_echo=True,
    )
    return out.result.select("doc_id", "n_tokens", "status", "summary")


def corpus_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which fine-tuning examples the corpus yields: gate, teacher, text and split.

    The same steps as the summarize job (room check included), without its
    side outputs: the generations are written once and the split reads them.
    """
    prompt = Prompt.load(_templates(spark, base_dir))
    rows = gated_prompts(_spread_docs(spark, base_dir), prompt)
    stored = generate_to(rows, Lead3(), prompt, f"{scratch_dir(spark, 'examples')}/generations")
    status, summary = outcome()
    result = stored.select("doc_id", "n_tokens", "document", status.alias("status"), summary.alias("summary"))
    return examples_from_summaries(result, prompt).select("doc_id", "n_tokens", "summary", "text", "split")


def documents_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """The example slice over the shared ``documents`` table (no room check)."""
    docs = read_table(spark, base_dir, "documents").where(F.col("text").isNotNull())
    ex = table_examples(
        docs.select("doc_id", F.col("text").alias("document")).repartition(_tasks(spark), "doc_id"),
        _templates(spark, base_dir),
        Lead3(),
        scratch_dir(spark, "documents_examples"),
    )
    return ex.select("doc_id", "n_tokens", "summary", "text_sft", "split")


def long_summarize_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summaries of the files that are too long for one call, made in rounds."""
    return _long_summaries(spark, base_dir).result


def _long_summaries(spark: SparkSession, base_dir: str) -> long_documents.LongSummaries:
    out = scratch_dir(spark, "long_summaries")
    return long_documents.long_summarize_job(
        _files(spark, base_dir), _templates(spark, base_dir), Lead3(), out, partitions=_tasks(spark)
    )


# ---- call log ----------------------------------------------------------------



def _calls(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "model_calls")


def _all_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corpus and request files scanned together: every file a call may name."""
    corpus = scan_corpus(_files(spark, base_dir).select("path", "body"))
    requests = scan_requests(read_table(spark, base_dir, "infer_files").select("path", "body"))
    return corpus.unionByName(requests)


def _extracted(spark: SparkSession, base_dir: str) -> DataFrame:
    return call_ops.completion_extract(
        _calls(spark, base_dir), _all_documents(spark, base_dir), _templates(spark, base_dir)
    )


def completion_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged outputs with the prompt echo cut off by length and stripped."""
    return _extracted(spark, base_dir).select("call_id", "path", "completion", "echo_matches")


def echo_mismatch_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged outputs that do not start with their prompt, and where they differ."""
    return call_ops.echo_mismatch_audit(_extracted(spark, base_dir))


def pair_nonempty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Teacher calls whose extracted summary is non-empty, with the file's document."""
    ex = _extracted(spark, base_dir).where((F.col("model") == call_ops.TEACHER) & (F.length("completion") > 0))
    return ex.select("call_id", "path", "document", F.col("completion").alias("summary"))


def summary_format_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Format-rule flags of every extracted completion."""
    return with_format_flags(_extracted(spark, base_dir), "completion").select("call_id", *FLAG_NAMES)


def summary_number_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct numbers of every logged completion, and those its document lacks."""
    found = _extracted(spark, base_dir).select("call_id", numbers("completion").alias("said"), numbers("document").alias("known"))
    unsupported = F.array_sort(F.array_except("said", "known")).alias("unsupported")
    return found.select("call_id", F.size("said").alias("n_numbers"), unsupported)


def format_audit_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model: audited outputs and how many meet each format rule."""
    flags = with_format_flags(_extracted(spark, base_dir).select("model", "completion"), "completion")
    names = ("three_lines", "dash_led", "short_lines", "no_markdown", "passes")
    return flags.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(c)).alias(f"n_{c}") for c in names]
    )


def latest_reply_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current teacher reply per corpus file."""
    return call_ops.latest_reply_per_file(_calls(spark, base_dir)).select(
        "path", "call_id", "attempt", "started_at", "generated", "error", "status"
    )


def call_outcome_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model and outcome: calls, files, total call time and unfinished calls."""
    return call_ops.call_outcome_report(_calls(spark, base_dir))


def call_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate call-duration percentiles per model."""
    return call_ops.call_latency_quantiles(_calls(spark, base_dir))


def retry_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corpus files the teacher was called on more than once."""
    return call_ops.retry_report(_calls(spark, base_dir))


def call_log_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per valid corpus file: the logged teacher outcome and summary."""
    return call_log.call_log_pairs(_files(spark, base_dir), _calls(spark, base_dir), _templates(spark, base_dir))


def drop_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents and tokens per outcome of the logged summarize run."""
    return outcome_report(call_log_pairs(spark, base_dir))


def committee_drop_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome counts of the logged summarize run per committee."""
    rows = call_log.call_log_pairs(
        _files(spark, base_dir), _calls(spark, base_dir), _templates(spark, base_dir), string_keys=("committee",)
    )
    return outcome_report(rows, by=("committee",)).select("committee", "status", "n_docs", "sum_tokens")


def pending_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gated corpus files that still need a teacher call, with the reason."""
    return call_log.pending_files(_files(spark, base_dir), _calls(spark, base_dir), _templates(spark, base_dir))


def infer_log_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inference results rebuilt from the logged student calls."""
    return call_log.infer_log_results(
        read_table(spark, base_dir, "infer_files"), _calls(spark, base_dir), _templates(spark, base_dir)
    )


def teacher_student_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per request file, the student's answer against the teacher's."""
    requests, teacher_calls = (read_table(spark, base_dir, x) for x in ("infer_files", "reference_calls"))
    return agreement.teacher_student_agreement(
        requests, _calls(spark, base_dir), teacher_calls, _templates(spark, base_dir)
    )


def summarize_run_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls, failures, model time and repeated work of each summarize run."""
    runs, call_runs = (read_table(spark, base_dir, x) for x in ("summarize_runs", "call_runs"))
    return run_history.summarize_run_report(runs, call_runs, _calls(spark, base_dir))


def pair_table_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of the merged pair table, as the calls that changed each file."""
    runs, call_runs = (read_table(spark, base_dir, x) for x in ("summarize_runs", "call_runs"))
    docs = scan_corpus(_files(spark, base_dir).select("path", "body"))
    updates = call_log.teacher_updates(_calls(spark, base_dir), docs, _templates(spark, base_dir))
    return run_history.pair_table_history(updates.drop("document"), call_runs, runs)


# ---- corpus profiles -----------------------------------------------------------


def _counted(spark: SparkSession, base_dir: str, with_committee: bool = False) -> DataFrame:
    keys = ("committee",) if with_committee else ()
    scanned = scan_corpus(_files(spark, base_dir).select("path", "body"), string_keys=keys)
    valid = scanned.where(F.col("status") == "ok")
    return valid.select("doc_id", n_tokens(F.col("document")).alias("n_tokens"), *keys)


def token_length_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Document token counts in 250-token bins."""
    return profiles.token_length_histogram(_counted(spark, base_dir))


def token_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate token-count percentiles per committee."""
    return profiles.token_length_quantiles(_counted(spark, base_dir, True))


def gate_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents and tokens kept at each candidate input limit."""
    return profiles.gate_sweep(_counted(spark, base_dir))


def committee_token_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per committee: documents, tokens and documents over the gate."""
    return profiles.committee_token_profile(_counted(spark, base_dir, True))


def duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Document texts held by more than one corpus file."""
    return profiles.duplicate_documents(_valid_docs(spark, base_dir))


def distinct_documents_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct document texts."""
    return profiles.distinct_documents_approx(_valid_docs(spark, base_dir))


def landing_delay_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late corpus files land after modification, per committee folder."""
    return profiles.landing_delay_report(_files(spark, base_dir))


def template_room_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prompt tokens and no-room documents per usable template."""
    from pairforge.operators.templates import template_room_report as room

    docs = token_budget_filter(spark, base_dir).select("doc_id", "document")
    return room(docs, _templates(spark, base_dir))


# ---- pairs and training data ----------------------------------------------------------



def _pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "summary_pairs").select("document", "summary")


def pair_row_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stable ids for key-less pair rows."""
    return pair_ops.pair_row_ids(_pairs(spark, base_dir))


def legacy_pair_echo_strip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legacy summaries without the prompt that some of them repeat."""
    parts = template_parts(_templates(spark, base_dir), template_id=1)
    fixed = pair_ops.strip_prompt_echo(pair_row_ids(spark, base_dir), parts)
    return fixed.select("pair_id", "echo", "summary_fixed")


def answer_truncation_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each training answer the 2048-token limit cuts off."""
    templates = _templates(spark, base_dir)
    return pair_ops.answer_truncation(
        pair_row_ids(spark, base_dir), template_parts(templates), template_parts(templates, template_id=1)
    )


def chat_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each pair's training message list: user turn, then model turn."""
    return pair_ops.chat_messages(pair_row_ids(spark, base_dir), template_parts(_templates(spark, base_dir)))


def sft_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each complete pair rendered as chat training text."""
    rows = pair_ops.sft_text(pair_row_ids(spark, base_dir), template_parts(_templates(spark, base_dir)))
    return rows.select("pair_id", "document", "summary", "text")


def tokenize_truncate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training text tokens cut to 2048, with a truncation flag."""
    return pair_ops.tokenize_truncate(sft_text(spark, base_dir)).select("pair_id", "tokens", "n_tokens", "truncated")


def _examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training examples of the legacy pair table, materialized once per call."""
    path = scratch_dir(spark, "examples")
    train_plan.training_examples(_pairs(spark, base_dir), _templates(spark, base_dir)).write.parquet(path)
    return spark.read.parquet(path)


def train_valid_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded 80/20 split of the pair examples."""
    rows = pair_ops.sft_text(pair_row_ids(spark, base_dir), template_parts(_templates(spark, base_dir)))
    from pairforge.operators.split import train_valid_split as split

    return split(rows.select("pair_id"), "pair_id")


def example_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fourth training text in id order, or nothing with fewer than four."""
    return sft_text(spark, base_dir).orderBy("pair_id").offset(3).limit(1).select("pair_id", "text")


def batch_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reshuffled fixed-size batches of the train split per epoch."""
    ex = _examples(spark, base_dir)
    return batch_ops.batch_plan(ex.where(F.col("split") == "train"))


def batch_pad(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planned training batches padded to their longest member."""
    ex = _examples(spark, base_dir)
    train = ex.where(F.col("split") == "train")
    padded = batch_ops.batch_pad(batch_ops.batch_plan(train), train)
    return padded.select("epoch", "pair_id", "batch", "width", "padded", "mask")


def eval_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out evaluation batches of four in id order."""
    valid = _examples(spark, base_dir).where(F.col("split") == "valid")
    return batch_ops.eval_batches(valid, valid)


def padding_waste_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Padding cost per epoch of the training batch plan."""
    ex = _examples(spark, base_dir)
    train = ex.where(F.col("split") == "train")
    return batch_ops.padding_waste_report(batch_ops.batch_pad(batch_ops.batch_plan(train), train))


def split_leakage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out examples whose document also appears in train."""
    # Digests stand for the texts, so no document is shuffled.
    ex = _examples(spark, base_dir).select("pair_id", "split", F.sha2("document", 256).alias("text_id"))
    copies = ex.where(F.col("split") == "train").groupBy("text_id").agg(F.count(F.lit(1)).alias("n_train_copies"))
    found = join_totals(ex.where(F.col("split") == "valid"), copies, "text_id", spread_by="pair_id", how="inner")
    return found.select("pair_id", "n_train_copies")


def split_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Examples, kept tokens, truncated examples and longest example per split."""
    return _examples(spark, base_dir).groupBy("split").agg(
        F.count(F.lit(1)).alias("n_examples"),
        F.sum("n_tokens").cast("bigint").alias("n_tokens"),
        F.count_if("truncated").alias("n_truncated"),
        F.max("n_tokens").cast("int").alias("max_tokens"),
    )


def student_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The bigram baseline fitted on the train split."""
    return bigram.fit_bigram(_examples(spark, base_dir).where(F.col("split") == "train"))


def _counted_pairs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Stored pair counts of the train split, and the held-out examples."""
    ex = _examples(spark, base_dir)
    path = scratch_dir(spark, "bigram")
    bigram.count_pairs(ex.where(F.col("split") == "train")).write.parquet(path)
    return spark.read.parquet(path), ex.where(F.col("split") == "valid")


def heldout_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out loss of the bigram baseline."""
    counts, valid = _counted_pairs(spark, base_dir)
    return bigram.heldout_loss(counts, valid)


def heldout_loss_per_doc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out examples with their own baseline loss."""
    counts, valid = _counted_pairs(spark, base_dir)
    return bigram.heldout_loss_per_example(counts, valid)


def documents_baseline_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out loss of the baseline trained on the documents example slice."""
    ex = documents_examples(spark, base_dir)
    tok = pair_ops.tokenize_truncate(ex, "text_sft")
    path = scratch_dir(spark, "documents_tokens")
    tok.select("doc_id", "split", "tokens").write.parquet(path)
    tok = spark.read.parquet(path)
    train = tok.where(F.col("split") == "train")
    valid = tok.where(F.col("split") == "valid")
    counts_path = scratch_dir(spark, "documents_bigram")
    bigram.count_pairs(train).write.parquet(counts_path)
    loss = bigram.heldout_loss(spark.read.parquet(counts_path), valid)
    n_train = train.select(F.count(F.lit(1))).scalar()
    n_valid = valid.select(F.count(F.lit(1))).scalar()
    return loss.select(n_train.alias("n_train"), n_valid.alias("n_valid"), "n_pairs", "loss")


def train_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The train job on the legacy pair table written as the pair CSV."""
    from pairforge.sources.pairs_csv import write_pairs_csv

    out = scratch_dir(spark, "train")
    write_pairs_csv(_pairs(spark, base_dir), f"{out}/pairs_csv")
    res = train_plan.train_job(spark, f"{out}/pairs_csv", _templates(spark, base_dir), out)
    return res.examples.select("pair_id", "split", "n_tokens", "truncated")


def retrain_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The next fine-tuning set, from repaired legacy pairs and the call log's replies."""
    templates = _templates(spark, base_dir)
    legacy = pair_ops.strip_prompt_echo(pair_row_ids(spark, base_dir), template_parts(templates, template_id=1))
    return retrain.retrain_job(legacy, pairs_upsert(spark, base_dir), templates, scratch_dir(spark, "retrain"))


def training_set_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per training run, how many of its files have a new, an equal or no summary by now."""
    # Digests stand for the summaries from here on, so the later joins move no text.
    said = _extracted(spark, base_dir).where("completion <> ''").select("call_id", F.sha2("completion", 256).alias("said"))
    path = scratch_dir(spark, "said")
    said.write.parquet(path)
    said = spark.read.parquet(path)
    runs, run_pairs = (read_table(spark, base_dir, x) for x in ("train_runs", "run_pairs"))
    corpus_calls = _calls(spark, base_dir).join(_files(spark, base_dir).select("path"), "path", "left_semi")
    return retrain.training_set_drift(runs, run_pairs, said, corpus_calls)


def _clean_train(spark: SparkSession, base_dir: str, out: str) -> DataFrame:
    templates = _templates(spark, base_dir)
    legacy = pair_ops.strip_prompt_echo(pair_row_ids(spark, base_dir), template_parts(templates, template_id=1))
    pairs = retrain.training_pairs(legacy, pairs_upsert(spark, base_dir))
    long = _long_summaries(spark, base_dir)
    long_pairs = long.documents.join(long.result.where("status = 'ok'").select("doc_id", "summary"), "doc_id")
    return clean_train.clean_train_job(clean_train.with_long_pairs(pairs, long_pairs), templates, out)


def clean_train_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A fine-tuning set with whole answers, long documents and no document on both sides."""
    return _clean_train(spark, base_dir, scratch_dir(spark, "clean_train"))


def length_batch_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batches of similar length over the train side of the clean fine-tuning set."""
    out = scratch_dir(spark, "clean_train")
    _clean_train(spark, base_dir, out)
    return spark.read.parquet(f"{out}/batch_plan")


# ---- trainer logs ----------------------------------------------------------------


def best_checkpoint(spark: SparkSession, base_dir: str) -> DataFrame:
    """Improving evaluations per run, with the best one marked."""
    return checkpoints.best_checkpoint(read_table(spark, base_dir, "train_log"))


def best_checkpoint_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The running-best rule on the shared events table."""
    return checkpoints.best_checkpoint_events(read_table(spark, base_dir, "events"))


def best_model_per_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per training run with its best evaluation."""
    return checkpoints.best_model_per_run(
        read_table(spark, base_dir, "train_log"), read_table(spark, base_dir, "train_runs")
    )


def run_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out loss, agreement with the teacher and answer format of each training run."""
    return scorecard.run_scorecard(best_model_per_run(spark, base_dir), teacher_student_agreement(spark, base_dir))


def train_log_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trainer log without replays, latest entry per step."""
    return checkpoints.train_log_dedupe(read_table(spark, base_dir, "train_log"))


def unseen_file_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students and base models against the teacher on files outside the run's training documents."""
    runs, run_pairs, replies = (read_table(spark, base_dir, x) for x in ("train_runs", "run_pairs", "eval_replies"))
    summaries = pairs_upsert(spark, base_dir)
    return evaluation.unseen_file_scores(runs, run_pairs, replies, _valid_docs(spark, base_dir), summaries)


def finetune_gain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, how much closer its student comes to the teacher than the base model."""
    path = scratch_dir(spark, "unseen_scores")
    unseen_file_scores(spark, base_dir).write.parquet(path)
    return evaluation.finetune_gain(read_table(spark, base_dir, "train_runs"), spark.read.parquet(path))


# ---- shared tables -----------------------------------------------------------------


def conversation_reply_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The summary format rules applied to assistant replies in conversations."""
    conv = read_table(spark, base_dir, "conversations")
    rows = conv.where((F.col("role") == "assistant") & F.col("text").isNotNull()).select("conv_id", "turn", "text")
    rows = rows.dropDuplicates(["conv_id", "turn", "text"]).withColumn("_stripped", strip_ws(F.col("text")))
    return with_format_flags(rows, "_stripped").select("conv_id", "turn", "text", *FLAG_NAMES)


# ---- generation and inference ----------------------------------------------------


def chat_render(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversations serialized in the chat format, or rejected."""
    from pairforge.operators.conversations import chat_render as render_chats

    return render_chats(read_table(spark, base_dir, "conversations"))


def teacher_generate(spark: SparkSession, base_dir: str) -> DataFrame:
    """One sampled teacher reply per gated document, with status and error per row."""
    prompt = Prompt.load(_templates(spark, base_dir))
    rows = gated_prompts(_spread_docs(spark, base_dir), prompt).where(F.col("pre_status").isNull())
    stored = generate_to(rows, Lead3(), prompt, f"{scratch_dir(spark, 'teacher')}/generations")
    status = F.when(F.col("reply").isNull(), F.lit("error")).otherwise(F.lit("ok"))
    return stored.select(
        "doc_id",
        "seed",
        "max_new_tokens",
        whole_output(prompt.column(F.col("document"))).alias("generated"),
        status.alias("status"),
        F.col("gen_error").alias("error"),
    )


def infer_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inference request files answered by the student (lead-3 stand-in)."""
    from pairforge.plans.infer import infer_job as run_infer

    requests = read_table(spark, base_dir, "infer_files")
    out = run_infer(requests, _templates(spark, base_dir), Lead3(), scratch_dir(spark, "infer"))
    return out.results


def inference_result_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inference results stored as JSON records and read back."""
    from pairforge.plans.infer import infer_job as run_infer

    out = run_infer(
        read_table(spark, base_dir, "infer_files"),
        _templates(spark, base_dir),
        Lead3(),
        scratch_dir(spark, "infer_sink"),
        result_format="json",
    )
    return out.results


def student_infer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests answered by the most recent fine-tuned student, in its own template.

    As in the infer job there is no length gate and a backend error fails the
    job. status is 'empty' when the reply is only the echo, else 'ok'.
    """
    from pairforge.plans.infer import answer

    runs = read_table(spark, base_dir, "train_runs")
    latest = runs.orderBy(F.col("started_at").desc(), F.col("run_id").desc()).limit(1)
    templates = _templates(spark, base_dir)
    default_id = templates.where(F.col("is_default")).select("template_id").scalar()
    run = latest.select("model", F.coalesce(F.col("template_id"), default_id).alias("template_id")).first()
    prompt = Prompt.load(templates, run["template_id"])
    scanned = scan_requests(read_table(spark, base_dir, "infer_files").select("path", "body"))
    valid = scanned.where(F.col("status") == "ok").select("doc_id", "document")
    answered = answer(valid, Lead3(), prompt)
    status = F.when(F.col("output") == "", F.lit("empty")).otherwise(F.lit("ok"))
    path = scratch_dir(spark, "student_infer")
    answered.select(
        "doc_id", F.lit(run["model"]).alias("model"), F.col("document").alias("input"), "output", status.alias("status")
    ).write.parquet(path)
    return spark.read.parquet(path)


def benchmark_infer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inference over the shared benchmark items as request documents."""
    from pairforge.plans.infer import answer

    items = read_table(spark, base_dir, "benchmark").where(F.col("text").isNotNull()).dropDuplicates(["item_id", "text"])
    rows = items.select(F.col("item_id").alias("doc_id"), F.col("text").alias("document"))
    path = scratch_dir(spark, "benchmark_infer")
    answer(rows, Lead3(), Prompt.load(_templates(spark, base_dir))).select(
        F.col("doc_id").alias("item_id"), F.col("document").alias("input"), "output"
    ).write.parquet(path)
    return spark.read.parquet(path)


# ---- pair files -----------------------------------------------------------------------


def pairs_csv_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """The legacy pair table written as the pair CSV and read back."""
    from pairforge.sources.pairs_csv import read_pairs_csv, write_pairs_csv

    path = scratch_dir(spark, "pairs_csv")
    write_pairs_csv(_pairs(spark, base_dir), path)
    return read_pairs_csv(spark, path)


def pairs_csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pair CSV of the legacy pair table read into two string columns."""
    return pairs_csv_sink(spark, base_dir)


def pairs_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Teacher replies merged into a pair table keyed by file, in two batches and a replay."""
    from pairforge.sources.versioned import commit, read_current

    updates = call_log.teacher_updates(
        _calls(spark, base_dir), scan_corpus(_files(spark, base_dir).select("path", "body")), _templates(spark, base_dir)
    )
    root = scratch_dir(spark, "pair_table")
    updates_path = f"{root}_updates"
    updates.write.option("compression", "zstd").parquet(updates_path)
    updates = spark.read.parquet(updates_path)
    retries = updates.where(F.col("attempt") > 1)
    first_tries = updates.where(F.col("attempt") <= 1)
    for batch in (retries, first_tries, retries):
        current = read_current(spark, root)
        # A replay has nothing newer, so the table isn't written once more.
        if current is None or call_log.changes_pairs(current, batch):
            commit(call_log.merge_pairs(current, batch), root)
    return read_current(spark, root).select("doc_id", "document", "summary", "call_id")


def summarize_resume(spark: SparkSession, base_dir: str) -> DataFrame:
    """A restart of the summarize job that only calls the teacher for pending files."""
    from pairforge.plans.resume import summarize_resume as resume

    return resume(
        _files(spark, base_dir), _calls(spark, base_dir), _templates(spark, base_dir), Lead3(), scratch_dir(spark, "resume")
    )


def conflicting_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legacy pair documents that come with more than one distinct summary."""
    return pair_ops.conflicting_pairs(_pairs(spark, base_dir))


def subword_token_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Document token counts with a SentencePiece vocabulary, and the 2000-token gate."""
    from pairforge.functions.subword import SentencePiece, subword_count
    from pairforge.session import bound_batches, ship_package

    ship_package(spark)
    bound_batches(spark)
    tokenizer = SentencePiece(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, base_dir, "documents").where(F.col("text").isNotNull())
    counted = docs.select("doc_id", subword_count(F.col("text"), tokenizer).alias("n_tokens"))
    return counted.withColumn("too_long", F.col("n_tokens") > 2000)
