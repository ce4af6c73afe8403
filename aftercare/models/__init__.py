"""Fitting, packaging, serving and tracking the readmission models."""
