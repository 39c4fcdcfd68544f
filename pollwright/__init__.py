"""pollwright: REST polling, crawling and extraction as Spark jobs.

Descriptors of REST endpoints, their saved poll state and an archive of
recorded exchanges are DataFrames.  The operators select what is due,
advance cursors, follow parent-to-child URL templates, pull metric values out
of JSON bodies and land records and monitoring metrics for Spark SQL.
"""

__version__ = "0.1.0"
