"""learnlytics: the analytics back end of an online-learning site, on PySpark.

Batch side: raw JSON logs become cleaned tables (``dwd_*``), wide tables
(``dws_*``) and daily reports (``ads_*``).  Streaming side: registration,
answer, page-view and video-playback topics feed serving tables.

Layout
------
``functions``  column expressions (lenient JSON typing, masking, bands, ...)
``sources``    readers for raw logs, message topics and written tables
``sinks``      partitioned, bucketed and published writes
``operators``  DataFrame -> DataFrame building blocks (joins, reports, history)
``streaming``  Structured Streaming jobs and their idempotent sinks
``plans``      runnable jobs: one function per table or report, taking
               ``(spark, data_dir)``
"""

__version__ = "0.1.0"
