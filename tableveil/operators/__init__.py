"""DataFrame-to-DataFrame operators: numbering, pseudonyms, mapping, shifts, buckets."""
