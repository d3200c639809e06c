"""Workforce reward analytics on Spark.

Clean roster metrics, score and tier every line, flag anomalies, compare lines within
k-means peer groups, and produce the reports, exports, scorecards, account jobs, activity
analytics and streaming refreshes built on that analysis. Start with
`meritspark.plans.queries` (one function per job) or `meritspark.plans.analysis`.
"""

__version__ = "0.1.0"
