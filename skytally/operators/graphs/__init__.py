"""Graph algorithms over a DataFrame of edges from ``source`` to ``target``.

Each algorithm iterates until convergence and checkpoints every iteration to shared storage, so
losing an executor costs at most one iteration.
"""
