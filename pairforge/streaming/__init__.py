"""Structured Streaming jobs: corpus ingest, summarize and infer as files land,
live call outcome counts and the live best checkpoint per training run.

Every job keeps a checkpoint, so a restart resumes where it stopped. Sinks are
idempotent: micro-batch outputs go to a folder named by the batch id and are
overwritten if the batch is replayed, and small aggregate tables are replaced
through a commit log (:mod:`pairforge.sources.versioned`).
"""
