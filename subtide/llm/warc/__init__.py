"""Web archives in the Zstandard WARC format: a shared dictionary followed by one compressed frame per record."""
