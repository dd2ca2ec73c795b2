"""Structured Streaming versions of the landing and scoring jobs.

Every job keeps its progress in a checkpoint folder and can be stopped and restarted without losing or
repeating a row:

* row outputs are written per micro-batch into ``epoch=<id>`` folders, replaced as a whole when Spark
  replays an epoch after a failure, so a replay never duplicates rows;
* running aggregates keep their state in Spark's state store and publish each micro-batch's changes the
  same way; readers take each key's value from its newest epoch;
* the merged product table gains one folder per micro-batch and is resolved by an idempotent max per id.
"""
