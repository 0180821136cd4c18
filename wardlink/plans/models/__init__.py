"""Models fitted to the cohort and to the ICU register."""
