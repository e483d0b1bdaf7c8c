"""Formulas for derived planetary properties. Undefined or non-finite results are null.

Radius, mass, gravity and flux are in Earth units, luminosity in solar units, distance in au, density in g/cm3
and temperature in K.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import mul

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import sqrt, try_divide

from terrasift.functions.numeric import finite, nan_to_null, safe_divide

# Earth's density, mass in 10^24 kg, and equilibrium and surface temperatures.
EARTH_DENSITY = 5.51
EARTH_MASS_1E24_KG = 5.972
EARTH_EQUILIBRIUM_TEMPERATURE = 255.0
EARTH_SURFACE_TEMPERATURE = 288.0

# Earth Similarity Index terms (Schulze-Makuch et al., 2011), as (Earth reference value, weight exponent).
SIMILARITY_TERMS = {
    "radius": (1.0, 0.57),
    "density": (EARTH_DENSITY, 1.07),
    "gravity": (1.0, 0.70),
    "temperature": (EARTH_SURFACE_TEMPERATURE, 5.58),
}


def linear_luminosity(log_luminosity: Column) -> Column:
    return finite(F.pow(10.0, log_luminosity))


def flux_at(distance: Column, luminosity: Column) -> Column:
    return safe_divide(luminosity, distance * distance)


def distance_for_flux(flux: Column, luminosity: Column) -> Column:
    return finite(sqrt(try_divide(luminosity, flux)))


def distance_for_temperature(temperature: Column, luminosity: Column) -> Column:
    return distance_for_flux(
        F.pow(temperature / EARTH_EQUILIBRIUM_TEMPERATURE, 4.0), luminosity
    )


def equilibrium_temperature(flux: Column) -> Column:
    return nan_to_null(EARTH_EQUILIBRIUM_TEMPERATURE * F.pow(flux, 0.25))


def surface_gravity(mass: Column, radius: Column) -> Column:
    return safe_divide(mass, radius * radius)


def density_from_mass(mass: Column, radius: Column) -> Column:
    return safe_divide(EARTH_DENSITY * mass, F.pow(radius, 3.0))


def mass_from_density(density: Column, radius: Column) -> Column:
    return finite(density / EARTH_DENSITY * F.pow(radius, 3.0))


def mass_from_gravity(gravity: Column, radius: Column) -> Column:
    return finite(gravity * (radius * radius))


def mass_in_1e24_kg(mass: Column) -> Column:
    return finite(mass * EARTH_MASS_1E24_KG)


def rock_score(density: Column, radius: Column) -> Column:
    """Return density divided by radius cubed, which is high for small, dense planets."""
    return safe_divide(density, F.pow(radius, 3.0))


def similarity_components(
    radius: Column, density: Column, gravity: Column, temperature: Column
) -> dict[str, Column]:
    """Score each property's similarity to Earth: 1 if equal, near 0 if very different, negative for negative input."""
    properties = {
        "radius": radius,
        "density": density,
        "gravity": gravity,
        "temperature": temperature,
    }
    return {
        name: 1.0
        - F.abs(
            try_divide(properties[name] - earth_value, properties[name] + earth_value)
        )
        for name, (earth_value, _) in SIMILARITY_TERMS.items()
    }


def similarity_index(components: Mapping[str, Column]) -> Column:
    """Return the weighted geometric mean of the components (0 to 1), or null if any is null or negative."""
    weighted_terms = (
        F.pow(components[name], exponent)
        for name, (_, exponent) in SIMILARITY_TERMS.items()
    )
    return nan_to_null(F.pow(reduce(mul, weighted_terms), 1.0 / len(SIMILARITY_TERMS)))
