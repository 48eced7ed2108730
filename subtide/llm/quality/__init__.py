"""Quality classifier: a small calibrated neural network over random-indexing word vectors pooled per document."""
