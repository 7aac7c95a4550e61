"""NumPy kernels that run on a single Arrow batch within a Spark task.

Kernels implement only the computations that have no built-in Spark expression. Spatial joins,
limiting the work per task and merging results are handled by `homeground.operators`.
"""
