"""Library tests. Set TEST_DATA_DIR to the directory containing the sample registers."""
