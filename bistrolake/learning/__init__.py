"""Models for imputing listing attributes, predicting closures and clustering restaurants."""
