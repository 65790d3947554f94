"""lexirank: text analytics and ranked retrieval over news feeds, on Spark.

Every job is a plain DataFrame -> DataFrame function made of built-in Spark
expressions, so Catalyst prunes, pushes down and code-generates the work.
Sub-packages:

* ``functions``  column expressions for white-space words, tokens and case
* ``sources``    declared-schema readers for tables and plain text files
* ``operators``  corpus, lexicon, index, search, statistics and quality jobs
* ``plans``      end-to-end jobs that write their results and can resume
* ``streaming``  Structured Streaming versions of the ingest and index jobs
"""

__version__ = "0.1.0"
