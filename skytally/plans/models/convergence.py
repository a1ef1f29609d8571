"""Warn when a model fit reaches its iteration limit without converging."""

import warnings


class ConvergenceWarning(UserWarning):
    """A model reached its iteration limit before converging."""


def warn_if_not_converged(method: str, iterations: int, max_iterations: int) -> None:
    if iterations >= max_iterations:
        message = f"{method} did not converge within {max_iterations} iterations; raise max_iterations"
        warnings.warn(message, ConvergenceWarning, stacklevel=3)
