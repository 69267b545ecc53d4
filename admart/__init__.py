"""admart: an ad-delivery analytics warehouse on PySpark.

From the session log (one row per funnel stage a delivery session reached)
and the action log (one row per user action), it builds day-partitioned
tables of target customers and exposures, demographic segments from JSON
payloads, exact distinct-device counts by channel and over a six-column cube,
exposure rates, and daily user loyalty tiers, plus reports, quality checks,
backfills and streaming variants of the same jobs.
"""

__version__ = "0.1.0"
