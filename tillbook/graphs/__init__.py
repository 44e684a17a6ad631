"""Graph analysis of product relationships and linked accounts."""
