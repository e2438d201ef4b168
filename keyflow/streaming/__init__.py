"""Structured Streaming forms of the jobs.

Each ``start_*`` function takes a streaming DataFrame of log records (from
``log_stream`` over a landing folder, or ``keyflow.sources.logs.kafka_scan``)
plus a checkpoint folder and an output folder, and returns the running
``StreamingQuery``.  Progress and operator state live in the checkpoint, so a
stopped or crashed query resumes where it left off; sinks are idempotent per
micro-batch, so a replayed batch does not duplicate output.
"""
