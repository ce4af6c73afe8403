"""Exploratory analysis of the encounter table and the factors associated with early readmission."""
