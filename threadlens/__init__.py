"""threadlens: engagement and retention analytics for threaded discussions on Spark.

From a raw comment dump the package builds one record per author (first
comment, the replies it drew, later activity) and, on top of that, sampling,
features, cohort reports, distinctive-language analysis, sentiment scoring
and retention models. Every step is a Spark DataFrame, SQL or MLlib job.
"""

__version__ = "0.1.0"
