"""marketlens: marketplace order analytics on Spark.

Loads history exports and streamed order events into typed tables, cleans
and unifies them into staging models, computes revenue, activity, cohort,
funnel and category marts, and checks every refresh with data rules.
"""

__version__ = "0.1.0"
