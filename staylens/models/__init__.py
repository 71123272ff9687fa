"""Fitted models. Each provides ``fit``, transforms DataFrames, and can be saved and loaded.

State that grows with the data (client history, comment index) is kept in tables. Fixed-size state
(vocabulary, coefficients, centroids) is held in memory and sent to the tasks.
"""
