"""Exact token counting using a tokenizer compiled into a finite-state transducer."""
