"""campusflow: academic-records analytics on Spark.

Catalogue search, transcripts, rosters, weighted grades, GPA and department, course and teacher
statistics as DataFrame operators over a whole institution, plus batch and streaming application of
write requests (enrolment, withdrawal, grade submission, administration) with one outcome per
request, and table-wide data-quality checks.

Layout:

- ``sources``: declared schemas, table loading, request parsing, JDBC import, JSON export and the
  validated snapshot loader.
- ``functions``: Column expressions (weighted totals, grade points, text matching, semester labels).
- ``operators``: DataFrame-to-DataFrame operators (views, catalogue, statistics, grading, quality,
  request application, merges and seed-data generators).
- ``streaming``: Structured Streaming jobs for enrolment, grades and the activity log.
- ``plans``: ready-to-run jobs of ``(spark, tables_dir)`` that load the tables and run an operator.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
