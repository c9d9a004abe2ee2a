"""MLlib model wrappers: least squares, forests, boosting and k-means."""
