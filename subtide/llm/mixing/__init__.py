"""Corpus sampling to match target token shares per source, language and topic."""
