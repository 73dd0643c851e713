"""grantlake: patent-grant analytics on Spark.

Cleans raw grant, inventor, assignee, location and classification extracts
into a validated seven-table Parquet warehouse, then answers leaderboard,
trend, ranking, classification and text-analytics questions over it.
Every operator is a plain ``DataFrame -> DataFrame`` function so that
Catalyst plans the whole job; nothing is collected to the driver.
"""

__version__ = "0.1.0"
