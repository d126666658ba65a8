"""cardwatch: card-fraud analytics on Spark.

Batch and streaming jobs over landed card payments: enrichment with cardholder
and terminal profiles, geometric reach of terminals, rule-based fraud labels,
data-quality reports, the eleven-column training table, a random-forest fraud
model with its metrics, and validation and scoring of scoring-service calls.

Operators are plain functions from DataFrames to DataFrames built on Spark's
DataFrame API; jobs in ``cardwatch.plans`` and ``cardwatch.streaming`` read the
landed tables from a root folder and compose the operators.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
