"""Analysis of star, follow and fork relationships between repositories and accounts."""
