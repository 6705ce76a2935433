"""DataFrame-to-DataFrame operators, grouped by area. None of them collects data to the driver."""
