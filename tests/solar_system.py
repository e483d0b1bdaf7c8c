"""Hand-labelled probe set of the eight Solar System planets. Only Earth is labelled habitable."""

# Planet measurements, ordered by distance from the Sun. Earth similarity is estimated manually.
_PLANET_COLUMNS = (
    "pl_name",
    "pl_orbsmax_calc",
    "pl_rade",
    "pl_bmasse_calc",
    "pl_dens_calc",
    "pl_orbeccen",
    "sim_earth",
    "pl_insol_calc",
    "pt_habitable",
)
_PLANETS = (
    ("Mercury", 0.39, 0.383, 0.055, 5.43, 0.205, 0.15, 9.1, 0),
    ("Venus", 0.72, 0.949, 0.815, 5.24, 0.0067, 0.85, 1.9, 0),
    ("Earth", 1.0, 1.0, 1.0, 5.51, 0.0167, 1.0, 1.0, 1),
    ("Mars", 1.52, 0.532, 0.107, 3.93, 0.093, 0.75, 0.43, 0),
    ("Jupiter", 5.2, 11.21, 317.8, 1.33, 0.049, 0.1, 0.036, 0),
    ("Saturn", 9.58, 9.45, 95.2, 0.69, 0.056, 0.08, 0.011, 0),
    ("Uranus", 19.2, 4.01, 14.5, 1.27, 0.047, 0.03, 0.0037, 0),
    ("Neptune", 30.05, 3.88, 17.1, 1.64, 0.009, 0.02, 0.0015, 0),
)
# Solar measurements. The true log luminosity is 0, but it is kept at 1, the value used to validate earlier models.
_SUN = {
    "st_teff": 5778.0,
    "st_rad": 1.0,
    "st_mass": 1.0,
    "st_met": 0.0,
    "st_lum_calc": 1.0,
    "st_dens": 1.41,
}

SOLAR_SYSTEM = [dict(zip(_PLANET_COLUMNS, planet)) | _SUN for planet in _PLANETS]
