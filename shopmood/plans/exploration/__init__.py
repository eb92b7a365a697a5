"""Exploratory analysis jobs for the master table's distributions and correlations."""
