"""Planet-catalogue enrichment, habitability models and reporting on Apache Spark."""
