"""Tip-model features, training, evaluation, explanation and scoring."""
