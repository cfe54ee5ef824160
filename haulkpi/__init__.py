"""haulkpi: a Spark-native KPI warehouse for truck-scale and bulk-hauling operations.

Layers:

* ``sources``   - readers for landed tables, API page files and schema snapshots.
* ``functions`` - column expressions: JSON field extraction, strict conversions,
  clock-boundary durations and fixed-decimal text.
* ``operators`` - DataFrame -> DataFrame building blocks (silver normalisation,
  KPI marts, alerts, dashboard datasets, schema drift, data quality).
* ``plans``     - jobs that read a table folder, compose operators and write sinks.
* ``streaming`` - Structured Streaming variants of page landing and silver tickets.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
