"""Text renderings of results and their file layouts."""
