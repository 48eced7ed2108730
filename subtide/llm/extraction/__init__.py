"""Main-text extraction from web pages by per-host consensus."""
