"""tagwatch: data-quality audits and channel conversion for web-analytics events on Spark.

The library checks a stored table of tagged web events against a fixed set of
quality rules, keeps an append-only log of verdicts with sample offenders,
measures marketing-channel conversion on clean rows and on all rows, and
reports how much bad data there is per day, channel and currency. Everything
is expressed with DataFrame operations so that Catalyst plans the work and the
same code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
