"""Reports. Unless noted otherwise, each takes the cleaned fact table and returns a DataFrame."""
