"""End-to-end jobs. Each takes its input and an output directory, writes its results there and returns them."""
