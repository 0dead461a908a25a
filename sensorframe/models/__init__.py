"""Classifiers for sample tables: tree ensembles, a perceptron and the fusion network."""
