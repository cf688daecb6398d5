"""Structured Streaming jobs over topics.

Every job reads a topic as an unbounded table, keeps its progress in a
checkpoint folder (so a restart resumes without loss or repeats), and
writes through an idempotent sink: Spark's file sink, or ``foreachBatch``
writes keyed by micro-batch id, which a replayed batch overwrites.
``run_resumable`` runs a job on its checkpoint, by default until the data
available at start is processed.
"""

from farebox.streaming.runner import idempotent_batch_writer, run_resumable, topic_stream_sink

__all__ = ["idempotent_batch_writer", "run_resumable", "topic_stream_sink"]
