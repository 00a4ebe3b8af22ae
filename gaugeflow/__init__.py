"""gaugeflow: Spark jobs for high-rate water-gauge time series.

Loggers write text logs of ``date time level`` lines.  The library parses
those logs, cleans outliers, keeps a readings store up to date, computes
bucket statistics from one second to one year, marks gaps, thins series
for plotting and exports them.  Every operator is a ``DataFrame ->
DataFrame`` function built from Spark SQL expressions, so it composes with
``df.transform`` and scales with the cluster.
"""

from gaugeflow.config import FLOOR_MS, session

__all__ = ["FLOOR_MS", "session"]
