"""Predictive models that are fitted on Spark and score rows with native column expressions."""
