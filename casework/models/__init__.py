"""Models for case data: k-means clustering, a verdict classifier, and their evaluation."""
