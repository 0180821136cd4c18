"""Patient pathways across hospital admissions, before and after intensive care."""
