"""Machine learning jobs built on Spark ML.

Supervised jobs train on data before a cutoff date, score with the saved model, and write
evaluation metrics for the data after the cutoff.
"""
