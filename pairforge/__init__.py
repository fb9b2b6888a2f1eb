"""pairforge: Spark jobs that turn document corpora into fine-tuning data.

The package reads and validates JSON corpora, gates documents by token budget,
renders prompts and chat transcripts, runs batch generation through a pluggable
model backend, builds reproducible train/held-out splits and padded batches,
and scores the results with format checks, a count-based baseline model and
checkpoint selection. Every step is a DataFrame -> DataFrame (or Column ->
Column) function, so Catalyst plans the whole chain.
"""

__version__ = "0.1.0"
