"""Column-level functions: geometry, reprojection, lenient parsing, scores."""
