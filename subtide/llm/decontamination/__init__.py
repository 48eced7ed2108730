"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval."""
