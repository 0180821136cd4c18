"""Cohort pipeline: assign ids, classify, link, then select and summarise one row per patient."""
