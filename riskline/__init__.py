"""riskline: train, evaluate and serve binary risk classifiers on Spark.

The library turns labelled survey rows, CSV exports and JSON message topics
into DataFrame jobs: curation, exact stratified splits and folds, feature
scaling, MLlib model comparison, decision-threshold tuning, evaluation,
saved model bundles, and checkpointed scoring of message streams.
"""

__version__ = "0.1.0"
