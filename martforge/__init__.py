"""martforge: a Spark-native retail ELT engine.

Landing tables (order lines, returns, complaints, stores and daily exchange-rate
documents) are checked against data-quality suites, refined through Bronze and
Silver tables, copied into all-text RAW tables and modelled into a star schema
with Type 2 history. A Structured Streaming job turns order messages into a
streaming Silver table with a dead-letter output.

Everything is expressed with the DataFrame API so that Catalyst and Tungsten
plan the work; see ``martforge.plans.jobs`` for the ready-made jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
