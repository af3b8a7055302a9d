"""A dimensional warehouse for a film-rental chain, built from Spark DataFrame jobs."""
