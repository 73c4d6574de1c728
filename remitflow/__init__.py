"""remitflow: money-transfer analytics on Spark.

The library turns retail invoice lines into priced cross-border transfers,
scores senders by recency, frequency and monetary value, measures how
concentrated volume is, summarises corridors and calendar patterns, and checks
the results with data-quality and reconciliation rules.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so Catalyst can prune, push down and fuse them.
Global rankings are computed without funnelling rows through one partition
(see :mod:`remitflow.operators.ranking`).
"""

__version__ = "0.1.0"
