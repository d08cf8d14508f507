"""Text classifiers that store their vocabulary and weights as tables to scale to any size."""
