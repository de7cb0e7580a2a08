"""Jobs that maintain the warehouse. They take dates and run times as arguments and can be rerun."""
