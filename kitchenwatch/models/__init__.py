"""Classifiers for critical findings: training sets, learners, experiments and model persistence."""
