"""Data quality checks for the registers, record linkage and diagnosis rules behind a cohort."""
