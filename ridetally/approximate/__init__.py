"""Low-cost approximate analytics using sketches and sampling, each with a known error."""
