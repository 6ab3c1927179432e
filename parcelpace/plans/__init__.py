"""Plans that transform the raw sources into the merged, cleaned and dashboard tables."""
