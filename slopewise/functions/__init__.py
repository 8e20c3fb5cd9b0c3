"""Row-level expressions, all evaluated natively by Spark without Python workers."""
