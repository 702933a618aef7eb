"""Staff reporting on Spark.

rosterflow turns an ERP's HR tables, or its staged state-reporting copies, into
the 15-column staff extract, and turns teacher-section association records into
the Staff interchange documents a state submission expects.  Every step is a
DataFrame transformation, so the same code runs on a laptop and on a cluster.

Layout:

* ``functions`` - column expressions: trimming, code decoding, number and date
  parsing.
* ``sources`` - table readers with explicit schemas, association record parsing,
  tab-delimited and XML sinks and sources.
* ``operators`` - reusable relational building blocks (sole row per key, last
  row wins, distributed dense sequence, staff records, connected components).
* ``plans`` - the jobs: extracts, interchange builds, association reports and
  data quality reports.  Each job is a function of ``(spark, table_dir)``.
* ``streaming`` - Structured Streaming versions of the association jobs.
"""

__version__ = "0.1.0"
