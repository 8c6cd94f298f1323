"""Reading the raw feeds and the layered table store."""
