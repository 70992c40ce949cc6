"""Applying drop files to the model as they arrive."""
