"""Training, evaluation and drift monitoring of tabular classifiers on Apache Spark."""
