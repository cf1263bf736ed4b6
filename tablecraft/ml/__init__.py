"""Pipeline stages, estimators, evaluation and model selection, built on Spark ML."""
