"""Product analytics over the events table. Every function takes the events as a DataFrame."""
