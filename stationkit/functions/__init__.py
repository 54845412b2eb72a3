"""Column-level helpers: parsing raw text, colour scales and seasonal terms."""
