"""Case analytics for a patient assistance program, on Apache Spark.

Audited loads of vendor extracts, forecast-versus-actual reporting, fraud detectors and risk scoring.
"""

__version__ = "0.1.0"
