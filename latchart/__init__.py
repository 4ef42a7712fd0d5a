"""latchart: statistical process control of page-latency logs on Spark.

The library turns raw screen-access logs into a screen registry, descriptive
statistics and Shewhart control limits, computed for every screen in one
DataFrame plan.  Every public function takes and returns Spark DataFrames (or
paths), so the work runs on the cluster and scales with the data.
"""

from latchart.schema import KEYS, LOG_COLUMNS, PAGE_LOAD_COLUMNS, TIME_MEASURES

__all__ = ["KEYS", "LOG_COLUMNS", "PAGE_LOAD_COLUMNS", "TIME_MEASURES"]
