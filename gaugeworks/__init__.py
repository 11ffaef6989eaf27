"""gaugeworks: sensor telemetry analytics on Spark.

Pure DataFrame -> DataFrame operators (``operators``), column expressions
(``functions``), readers and writers (``sources``), composed batch jobs over a
folder of tables (``plans``) and Structured Streaming drivers (``streaming``).
"""

__version__ = "0.1.0"
