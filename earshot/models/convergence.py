"""Helpers for training models to a convergence tolerance rather than for a fixed number of iterations."""

from __future__ import annotations

import logging

UNTIL_CONVERGED = 2**31 - 1


def report_iterations(model_name: str, iterations: int) -> None:
    logging.getLogger(__name__).info(
        "%s converged after %d iterations", model_name, iterations
    )
