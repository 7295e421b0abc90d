"""Trip telematics analytics on Spark.

From raw phone GPS, accelerometer and gyroscope readings the package derives
calibrated per-reading signals, per-trip features and fixed-length sequences,
profiles them against trip labels, trains and applies driving-risk models and
evaluates scores with exact ROC/AUC. Every step is a DataFrame transformation
or a Spark ML stage, so the same code runs on a laptop and on a cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
