"""meterlens: anomaly analytics for hourly utility-meter readings on Spark.

The package is a set of DataFrame-to-DataFrame operators that chain with
``DataFrame.transform``: ingest and canonicalize raw exports, profile and
clean readings, build per-meter series features, screen and rank features,
make leakage-safe splits, and fit, apply and evaluate anomaly detectors.

Modules:

* ``meterlens.sources``    readers, schema conformance and sinks
* ``meterlens.functions``  reusable column expressions
* ``meterlens.operators``  the analytic operators
* ``meterlens.plans``      end-to-end jobs over a data folder
* ``meterlens.streaming``  Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
