"""forumlens: batch and streaming analytics for forum activity, text corpora and
directed graphs, written as Spark DataFrame jobs.

Layout:
  functions/  column expressions (tokenizers, validators, id matching)
  sources/    readers for the raw line formats, versioned tables and text sinks
  operators/  DataFrame -> DataFrame building blocks for each domain
  plans/      jobs that read the named input tables under a data folder
  streaming/  Structured Streaming versions of the incremental jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
