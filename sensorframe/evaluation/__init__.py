"""Classifier evaluation. Operators take predictions (label ``y`` and ``score``) and grouping columns ``by``."""
