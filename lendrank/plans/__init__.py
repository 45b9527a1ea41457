"""Jobs that connect operators and models to input and output directories."""
