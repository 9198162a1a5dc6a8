"""eventlens: product analytics over user event logs, written as Spark DataFrame jobs.

From a log of who did what and when, the package cleans and stages events,
computes user summaries, daily activity, funnels, cohort retention and headline
KPIs, maintains date-partitioned staging and reporting tables, and checks their
data quality.  Every operator is a function from DataFrames to DataFrames built
from Spark's own expressions, so Catalyst can prune, push down and plan it.
"""

__version__ = "0.1.0"
