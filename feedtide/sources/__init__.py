"""Input table readers and normalisation into members, counters and resources."""
