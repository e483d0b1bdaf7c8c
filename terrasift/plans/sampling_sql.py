"""DuckDB reference queries for the ``sampling`` results that do not involve randomness."""

CLASS_WEIGHTS = """
SELECT row_id, pt_habitable,
    count(*) OVER () / (count(DISTINCT pt_habitable) OVER () * count(*) OVER (PARTITION BY pt_habitable))
        AS balanced_weight,
    if(pt_habitable = 1, 50, 1)::DOUBLE AS positive_weight
FROM planet_export
"""
