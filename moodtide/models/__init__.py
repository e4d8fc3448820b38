"""Models trained on the cluster: sentiment classifiers and word embeddings."""
