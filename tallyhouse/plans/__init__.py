"""Load jobs that validate and enrich incoming files and write the results to tables."""
