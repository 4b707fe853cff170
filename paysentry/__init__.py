"""paysentry: payment-risk analytics on Spark.

From tables of registered users and their card payment attempts, paysentry builds
per-user and per-attempt risk features, profiles them against the fraud label, trains
cross-validated boosted-tree classifiers with an F1-tuned decision threshold, and
explains them with tree Shapley attributions and a readable rule tree.  A raw text feed
of later attempts is parsed, validated, de-duplicated and merged into the attempt table,
in batch or as a stream.

Every job is a function from DataFrames (or a data folder) to a DataFrame, so Catalyst
plans the work and the same code runs on a laptop or a large cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
