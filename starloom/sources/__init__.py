"""Reading source extracts and the versioned table store."""
