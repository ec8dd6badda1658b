"""Storage readers and writers for event files, the store, result tables and CSV reports."""
