"""Reading the registers and storing results."""
