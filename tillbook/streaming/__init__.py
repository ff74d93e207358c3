"""Structured Streaming jobs that update warehouse tables as invoice lines and workbooks arrive.

Lines can arrive months late and be redelivered at any time, so no watermark could expire state without
changing results. The jobs therefore do not use Spark's state store. Their state is kept in warehouse tables
and committed in the same version as each micro-batch's output. This makes replaying a batch idempotent, whether
after a restart or the loss of the stream's checkpoint. The state tables are partitioned by day or month, or
sorted by key, so that each batch reads only the data relevant to its own lines.
"""
