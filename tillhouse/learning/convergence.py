"""Convergence warnings for model fits that reach their iteration limit."""

import logging

log = logging.getLogger(__name__)


def warn_if_max_iterations_reached(
    model_name: str, iterations: int, max_iterations: int
) -> None:
    if iterations >= max_iterations:
        log.warning(
            "The fit of %s stopped at its limit of %d iterations; consider raising it",
            model_name,
            max_iterations,
        )
