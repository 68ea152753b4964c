"""orderflow: order-line analytics on Spark.

Turns raw daily order feeds into a deduplicated, enriched order-line fact, summarises
it, loads it into a warehouse with repeatable upserts, checks and audits each batch,
and answers the shop's reporting questions - all as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
