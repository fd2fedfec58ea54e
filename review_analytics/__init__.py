"""Spark-native ingest and analysis of business-review data.

The library unpacks delivered archives of JSON-lines files on Spark executors,
loads the five record tables (business, review, user, tip, checkin) into
primary-keyed stores that are safe to re-run, and answers questions about
cities, businesses and reviewers as lazy DataFrame plans.

Sub-packages:

* ``sources``   -- archive listing and extraction, JSON-lines parsing, the
  keyed store and the JSON-lines store.
* ``operators`` -- reusable DataFrame operators: key de-duplication, set
  columns, surrogate keys, bounded top-k per group, data-quality reports,
  graph algorithms and sketches.
* ``functions`` -- column expressions shared by the operators.
* ``plans``     -- the questions and the ingest pipelines built from them.
* ``streaming`` -- Structured Streaming versions of the ingest and answers.
"""

__version__ = "0.1.0"
