"""Jobs covering all intensive-care stays: variables, outcomes, transfers and bed occupancy."""
