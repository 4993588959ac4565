"""Predictive models trained with MLlib on the full training set.

A fitted model's `predict` method adds a `predicted` column.
"""
