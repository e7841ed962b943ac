"""Identity resolution: reports and tables built from the user id links created by identify calls."""
