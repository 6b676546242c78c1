"""Model preparation, fitting and evaluation on MLlib's DataFrame API."""
