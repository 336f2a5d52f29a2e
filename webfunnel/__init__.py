"""Web funnel and conversion analytics on Spark.

Reads a date-sharded, nested clickstream export, folds hits into sessions,
attributes each session to its entry page, tracking id and declared intent,
and produces daily traffic, progression and conversion reports, plus the
data-quality audits, report-table maintenance and analyses built around them.
"""

from webfunnel.config import DEFAULT_CONFIG, FunnelConfig

__all__ = ["DEFAULT_CONFIG", "FunnelConfig"]
