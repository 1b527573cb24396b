"""paceline: fitness-activity analytics on Apache Spark.

The package lands athlete profiles, totals documents, activity listings and
comments from a paged activity service, converts activities from metric to
imperial units with Python-compatible rounding, keeps a current activities
table per athlete, and reports on it as batch jobs or Structured Streaming
queries.

Layout:

* ``functions``  Column -> Column helpers (unit conversions, exact rounding).
* ``sources``    table and JSON zone readers and writers, remote fetching.
* ``operators``  DataFrame -> DataFrame building blocks and reports.
* ``plans``      end-to-end jobs and the named queries over a table folder.
* ``streaming``  incremental and streaming versions of the jobs.
"""

__version__ = "0.1.0"
