"""NumPy kernels that run in a Spark task on a single daily series, which has at most one row per day.

Every ``fit_*`` function takes a feature matrix, a target and a list of hyperparameter sets, and returns
one model per set, so that the trials of a search can share common computation.
"""
