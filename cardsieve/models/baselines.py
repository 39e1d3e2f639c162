"""A baseline model that needs no training and illustrates the interface ``CustomModel`` expects."""

from dataclasses import dataclass

import numpy as np

from cardsieve.schema import COMPONENTS


@dataclass(frozen=True)
class ComponentEnergy:
    """Scores transactions by distance from the component-space origin, where normal ones cluster.

    The fraud probability is s / (s + ``midpoint``), where s is the sum of the squared components.
    """

    midpoint: float = 100.0
    feature_names: tuple[str, ...] = COMPONENTS

    def predict_proba(self, features: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            energy = np.minimum(np.nansum(features**2, axis=1), 1e300)
        return energy / (energy + self.midpoint)
