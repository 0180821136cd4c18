"""Jobs that maintain stored tables: loading deliveries, publishing and refreshing the study."""
