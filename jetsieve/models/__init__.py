"""Review classifiers: regression on pooled word vectors, and recurrent neural networks."""
