"""Purchase prediction for online shopping sessions, as Spark DataFrame jobs.

The package turns an online shop's orders, reviews and click stream into
point-in-time customer, product, seller and session features, builds training
tables with as-of joins and seeded sampling, keeps live session state with
Structured Streaming, trains and applies a gradient-boosted classifier with
MLlib, and monitors feature drift and serving traffic.

Layout:

* ``functions``  column expressions shared by many operators (time parsing,
  seeded uniforms, rounding).
* ``sources``    readers and writers: raw tables, warehouse tables, the click
  topic, reports.
* ``operators``  ``DataFrame -> DataFrame`` building blocks.
* ``streaming``  Structured Streaming queries built from the same operators.
* ``plans``      jobs of ``(spark, raw_dir)`` composing the operators over a
  folder of raw tables.
"""

from cartsight.schemas import FEATURE_COLUMNS, LABEL_COLUMN

__all__ = ["FEATURE_COLUMNS", "LABEL_COLUMN"]
