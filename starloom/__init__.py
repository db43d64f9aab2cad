"""starloom: build and query a dimensional (star) model with Spark DataFrames.

The package turns normalised operational tables into denormalised dimensions, a
date dimension and a fact table with repeatable surrogate keys, checks declared
integrity rules before publishing, and answers analytical questions over the
result. Every job is a Spark DataFrame plan: no table data passes through the
Python driver.

Layout:
  functions/  column-level helpers (date parts, strict text parsing, text normalisation)
  operators/  schema-independent building blocks (keys, dimensions, lookups, checks, merges)
  sources/    reading extracts under declared schemas and the versioned table store
  plans/      the lending star model and the jobs and reports built on it
  streaming/  Structured Streaming versions of the loan jobs
"""

__all__ = ["session"]
