"""Taxi-time prediction models, hyperparameter tuning and evaluation.

Every fitted model has a ``predict`` method that adds a ``prediction`` column. Most trainers accept an integer grouping
column, ``by``, and train one model (a *fit*) per value, such as a horizon or a backtest fold.
"""
