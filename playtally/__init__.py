"""Listening analytics for a music service, built on Spark.

Every analysis comes in two forms. A *plan* transforms input DataFrames into a result DataFrame. A
*job* takes ``(spark, data)``, reads its input tables, runs the plan and writes any required output.
"""

__version__ = "0.1.0"
