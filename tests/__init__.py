"""Library tests. Sample datasets are read from the directory set in ``TEST_DATA_DIR``."""
