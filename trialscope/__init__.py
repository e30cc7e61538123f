"""trialscope: free-trial conversion analytics on Spark.

Turns raw signup, viewing and engagement tables of a video-course subscription
service into per-user features, cohort reports, time series, text and graph
signals, and conversion and clustering models. Every operator is a
``DataFrame -> DataFrame`` function that composes with ``df.transform``;
``trialscope.plans`` holds the end-to-end jobs that read the raw tables.
"""

__version__ = "0.1.0"
