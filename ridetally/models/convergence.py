"""Iteration limit for model fitting. A fit that does not reach its tolerance raises an error."""

GIVE_UP_AFTER = 10_000


class NotConvergedError(RuntimeError):
    """Raised when an iterative fit reaches the iteration limit without converging."""


def require_convergence(model_name: str, iterations: int) -> None:
    if iterations >= GIVE_UP_AFTER:
        raise NotConvergedError(
            f"{model_name} did not converge in {iterations} iterations"
        )
