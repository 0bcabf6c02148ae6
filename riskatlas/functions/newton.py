"""Find the minimum of a small convex function, or tell that there is none."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: A solution beyond this counts as running off to infinity; inputs lie between 0 and 1,
#: and results are logarithms.
LARGEST = 25.0


def minimum(function: Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]],
            size: int) -> np.ndarray | None:
    """The point where a convex function is smallest, by damped Newton steps.

    ``function`` returns its value, first and second derivatives.  If it keeps
    falling towards infinity, there is no such point, and the result is None.
    """
    at = np.zeros(size)
    value, slope, bend = function(at)
    for _ in range(200):
        step = np.linalg.lstsq(bend, -slope, rcond=1e-13)[0]
        if np.abs(step).max() < 1e-9:
            return at + step
        part = 1.0
        while True:
            new = function(at + part * step)
            if new[0] <= value + 1e-4 * part * (slope @ step) or part < 1e-6:
                break
            part /= 2
        at = at + part * step
        value, slope, bend = new
        if np.abs(at).max() > LARGEST:
            return None
    return None
