"""DataFrame operators: decoding, correlation, windows, the cascade and reports."""
