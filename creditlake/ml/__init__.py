"""Default-model training, evaluation, model bank and batch scoring on Spark ML."""
